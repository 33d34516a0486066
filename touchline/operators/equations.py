"""Solve rating equations by fixed-point iteration, where each node's value depends on its neighbours' values.

    Value(node) = update(node, Pulled(node))
    Pulled(node) = the sum of Weight * Value(Source) over the node's incoming edges

`nodes` has the columns (keys..., Node, numeric attributes...) and `edges` has (keys..., Node, Source,
Weight). Each key combination is an independent system. The iteration must converge when all values
are initialised to 1.

Plain fixed-point iteration needs hundreds of sweeps (updates of every node) when leagues are sparsely
connected. After each cycle of a few sweeps, the solver therefore extrapolates to the combination of iterates
with the smallest residual (reduced rank extrapolation), which cuts the number of sweeps by about 75%.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from touchline.operators.groups import (
    ROWS_PER_TASK,
    GroupSizes,
    cogroup_by_keys,
    register_module_by_value,
)
from touchline.operators.skew import join_lookup
from touchline.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from touchline.sources.storage import checkpoint

register_module_by_value(__name__)

# A system has converged when the largest change in a sweep is below this threshold.
TOLERANCE = 1e-10
SWEEPS_PER_CYCLE = 8
MAX_CYCLES = 2_000
# Extrapolation can overshoot far from the solution, so corrections are clipped to this magnitude.
MAX_EXTRAPOLATION = 1.0

# Buckets are hash-partitioned, so the load is only balanced with several buckets per task.
BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Equation:
    """Update rule that computes a node's value from its attributes and the weighted sum of its sources."""

    update: Callable[[Any, Any], Any]
    """Function of `node["Attribute"]` and the weighted sum. Arithmetic only, to support Spark columns and arrays."""

    positive: bool = False
    """Treat values as positive and extrapolate in log space. Required for two offsetting factors to converge."""


def solve_by_group(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    equation: Equation,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Solve each system and return the nodes with their converged `Value` and `Pulled` columns.

    Systems with up to `rows_per_task` edges are batched and solved in memory, at the cost of one
    shuffle. Larger ones use the distributed solver. Both inputs are read more than once.
    """
    sizes = GroupSizes.measure(edges, keys, rows_per_task)
    num_buckets = BUCKETS_PER_TASK * _get_num_partitions(
        nodes.sparkSession, sizes.total_rows, rows_per_task
    )
    solved = _solve_in_buckets(
        sizes.fitting(nodes), sizes.fitting(edges), keys, equation, num_buckets
    )
    if not sizes.oversized_rows:
        return solved
    return solved.unionByName(
        solve_distributed(
            sizes.oversized(nodes),
            sizes.oversized(edges),
            keys,
            equation,
            rows_per_task,
        )
    )


def _get_num_partitions(
    spark: SparkSession, edge_count: int, rows_per_task: int
) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(edge_count / rows_per_task)
    )


def _extrapolation_coefficients(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the coefficients of a cycle's deltas that move its last iterate to the minimum-residual estimate."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-13 * np.eye(len(norms)), 1 / norms) / norms
    return (weights - weights.cumsum()) / weights.sum()


def _solve_in_buckets(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    equation: Equation,
    num_buckets: int,
) -> DataFrame:
    """Hash whole systems into buckets and solve each bucket as one sparse system in NumPy."""

    def solve_bucket(nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        index = pd.Index(nodes_pdf["NodeID"])
        targets = index.get_indexer(edges_pdf["NodeID"])
        sources = index.get_indexer(edges_pdf["SourceID"])
        attributes = {name: column.to_numpy() for name, column in nodes_pdf.items()}
        weights = edges_pdf["Weight"].to_numpy(float)

        def sum_messages(values: np.ndarray) -> np.ndarray:
            return np.bincount(targets, weights * values[sources], len(index))

        values = _find_fixed_point(
            lambda values: equation.update(attributes, sum_messages(values)),
            len(index),
            equation.positive,
        )
        return nodes_pdf.assign(Value=values, Pulled=sum_messages(values))

    bucket = pmod(xxhash64(*keys), lit(num_buckets)).alias("Pack")
    # Shuffle edges with 64-bit hashes instead of names. A hash collision within a bucket makes pandas raise an error.
    node_id, source_id = (
        xxhash64(*keys, endpoint).alias(f"{endpoint}ID")
        for endpoint in ("Node", "Source")
    )
    bucketed_nodes = nodes.select("*", bucket, node_id)
    bucketed_edges = edges.select(bucket, node_id, source_id, "Weight")
    schema = (
        f"{bucketed_nodes.schema.toNullable().toDDL()}, Value double, Pulled double"
    )
    return (
        cogroup_by_keys(bucketed_nodes, bucketed_edges, "Pack")
        .applyInPandas(solve_bucket, schema)
        .drop("Pack", "NodeID")
    )


def _find_fixed_point(
    update: Callable[[np.ndarray], np.ndarray], size: int, positive: bool
) -> np.ndarray:
    values = np.ones(size)
    for _ in range(MAX_CYCLES):
        iterates = [values]
        for _ in range(SWEEPS_PER_CYCLE):
            iterates.append(update(iterates[-1]))
        deltas = np.diff(np.log(iterates) if positive else iterates, axis=0)
        if np.abs(deltas[-1]).max() < TOLERANCE:
            return iterates[-1]
        correction = (_extrapolation_coefficients(deltas @ deltas.T) @ deltas).clip(
            -MAX_EXTRAPOLATION, MAX_EXTRAPOLATION
        )
        values = (
            iterates[-1] * np.exp(correction) if positive else iterates[-1] + correction
        )
    raise ArithmeticError("The rating equations did not converge.")


def solve_distributed(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    equation: Equation,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Like `solve_by_group`, for systems of any size. Each sweep is a join and aggregation; each cycle is one query.

    Edges are partitioned by Source once and cached, so only node values are shuffled. Sources with
    more than `rows_per_task` edges are salted across several partitions.
    """
    source_keys = [*keys, "Source"]
    out_degrees = checkpoint(edges.groupBy(*source_keys).agg(count("*").alias("Links")))
    edge_count, max_out_degree = out_degrees.agg(
        zeroifnull(F.sum("Links")), zeroifnull(F.max("Links"))
    ).first()
    # Null-weight self-loops preserve each node's own columns, so a sweep reads the previous state only once.
    edges = edges.unionByName(
        nodes.selectExpr(*keys, "Node", "Node AS Source"), allowMissingColumns=True
    )
    if max_out_degree > rows_per_task:
        salt_counts = out_degrees.select(
            *source_keys, ceil(col("Links") / rows_per_task).alias("Salts")
        ).where("Salts > 1")
        nodes = join_lookup(
            nodes,
            salt_counts.withColumnRenamed("Source", "Node"),
            [*keys, "Node"],
            "left",
        )
        salt = zeroifnull(pmod(xxhash64("Node"), "Salts"))
        edges = (
            join_lookup(edges, salt_counts, source_keys, "left")
            .withColumn("Salt", salt)
            .drop("Salts")
        )
        source_keys.append("Salt")

    # Size the shuffle for this input, so dozens of small sweeps don't use a partition count meant for the largest table.
    spark = nodes.sparkSession
    num_partitions = min(
        _get_num_partitions(spark, edge_count, rows_per_task),
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions}):
        cached_edges = edges.repartition(*source_keys).persist()
        try:
            return _sweep_until_converged(nodes, cached_edges, keys, equation).drop(
                "Salts"
            )
        finally:
            cached_edges.unpersist()


def _sweep_until_converged(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], equation: Equation
) -> DataFrame:
    last_value_col = f"Value{SWEEPS_PER_CYCLE}"
    delta_template = (
        "ln(Value{} / Value{})" if equation.positive else "(Value{} - Value{})"
    )
    delta_exprs = [
        delta_template.format(sweep + 1, sweep) for sweep in range(SWEEPS_PER_CYCLE)
    ]
    state = checkpoint(nodes.withColumn("Value0", lit(1.0)))
    for _ in range(MAX_CYCLES):
        for sweep in range(SWEEPS_PER_CYCLE):
            state = _aggregate_messages(state, edges, keys, f"Value{sweep}")
            state = state.withColumn(
                f"Value{sweep + 1}", equation.update(state, state["Pulled"])
            )
        state = checkpoint(state)
        max_delta, gram_matrix = _measure_steps(state, delta_exprs)
        if max_delta < TOLERANCE:
            return state.selectExpr(
                *nodes.columns, f"{last_value_col} AS Value", "Pulled"
            )
        terms = (
            f"{coefficient:.17e} * {delta}"
            for coefficient, delta in zip(
                _extrapolation_coefficients(gram_matrix), delta_exprs
            )
        )
        correction = f"least(greatest({' + '.join(terms)}, -{MAX_EXTRAPOLATION}D), {MAX_EXTRAPOLATION}D)"
        extrapolated = (
            f"{last_value_col} * exp({correction})"
            if equation.positive
            else f"{last_value_col} + {correction}"
        )
        state = state.selectExpr(*nodes.columns, f"{extrapolated} AS Value0")
    raise ArithmeticError("The rating equations did not converge.")


def _aggregate_messages(
    state: DataFrame, edges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    passthrough_cols = [
        name for name in state.columns if name not in (*keys, "Node", "Pulled")
    ]
    senders = state.selectExpr(*keys, "Node AS Source", *passthrough_cols)
    join_keys = [*keys, "Source"]
    if "Salt" in edges.columns:
        senders = senders.selectExpr(
            "*", "explode(sequence(0, coalesce(Salts, 1) - 1)) AS Salt"
        )
        join_keys.append("Salt")
    passthrough_aggs = [
        expr(f"max(if(Weight IS NULL, {name}, NULL)) AS {name}")
        for name in passthrough_cols
    ]
    weighted_sum = expr(f"zeroifnull(sum(Weight * {value_col})) AS Pulled")
    return (
        edges.join(senders.hint("shuffle_hash"), join_keys)
        .groupBy(*keys, "Node")
        .agg(*passthrough_aggs, weighted_sum)
    )


def _measure_steps(
    state: DataFrame, delta_exprs: Sequence[str]
) -> tuple[float, np.ndarray]:
    """Return the last sweep's largest absolute delta and the Gram matrix of all sweeps' deltas."""
    rows, columns = np.triu_indices(len(delta_exprs))
    inner_products = [
        f"sum(Step{row} * Step{column})" for row, column in zip(rows, columns)
    ]
    deltas = state.selectExpr(
        *[f"{delta} AS Step{sweep}" for sweep, delta in enumerate(delta_exprs)]
    )
    max_delta, *upper_triangle = deltas.selectExpr(
        f"max(abs(Step{len(delta_exprs) - 1}))", *inner_products
    ).first()
    gram_matrix = np.zeros((len(delta_exprs), len(delta_exprs)))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = upper_triangle
    return max_delta or 0.0, gram_matrix

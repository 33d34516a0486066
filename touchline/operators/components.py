"""Connected components of graphs whose nodes are teams and whose edges are matches."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.operators.groups import (
    ROWS_PER_TASK,
    GroupSizes,
    register_module_by_value,
)
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint, materialize

register_module_by_value(__name__)


def connected_components(
    edges: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return (keys..., Node, Root) for every node in the edge list (keys..., Low, High), where Low < High.

    Each key combination is a separate graph, and Root is the smallest node in the connected component.
    Graphs with up to `rows_per_task` edges are processed in a single task; larger ones use distributed joins.
    """

    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            pd.concat([edges_pdf["Low"], edges_pdf["High"]]), sort=True
        )
        roots = find_component_roots(*np.split(codes, 2), len(nodes))
        return pd.DataFrame(
            {**edges_pdf[list(keys)].iloc[0], "Node": nodes, "Root": nodes[roots]}
        )

    edges = checkpoint(edges.select(*keys, "Low", "High").distinct())
    sizes = GroupSizes.measure(edges, keys, rows_per_task)
    components = (
        sizes.fitting(edges)
        .groupBy(*keys)
        .applyInPandas(label_components, edges.toDF(*keys, "Node", "Root").schema)
    )
    if not sizes.oversized_rows:
        return components
    return components.unionByName(contract_to_stars(sizes.oversized(edges), keys))


def find_component_roots(
    low: np.ndarray, high: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorised union-find with path compression."""
    roots = np.arange(node_count)
    while (roots[low] != roots[high]).any():
        endpoint_roots = roots[low], roots[high]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def contract_to_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014) until each component is a star.

    The number of iterations grows logarithmically with the graph's size, regardless of its diameter.
    Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back.
    """
    while not _is_star_forest(edges, keys):
        # Unlike a checkpoint, writing a table resets Spark's size estimate, which self-joins inflate.
        edges = materialize(_small_star(_large_star(edges, keys), keys))
    members = edges.selectExpr(
        *keys, "explode(array(Low, High)) AS Node", "Low AS Root"
    )
    return members.distinct()


def _smallest_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return checkpoint(edges.groupBy(*keys, "High").agg(F.min("Low").alias("Smallest")))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges, keys).withColumnRenamed("High", "Low")
    joined = join_lookup(edges, min_neighbours, [*keys, "Low"], "left")
    return joined.selectExpr(*keys, "coalesce(Smallest, Low) AS Low", "High")


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _smallest_neighbours(edges, keys), [*keys, "High"])
    return joined.selectExpr(
        *keys, "Smallest AS Low", "if(Low = Smallest, High, Low) AS High"
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        *keys, "posexplode(array(Low, High)) AS (IsHigh, Node)"
    )
    degrees = endpoints.groupBy(*keys, "Node").agg(
        F.max("IsHigh").alias("IsHigh"), count("*").alias("Edges")
    )
    return degrees.where("IsHigh = 1 AND Edges > 1").isEmpty()

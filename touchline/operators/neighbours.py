"""Exact k-nearest-neighbour search for low-dimensional points.

Points are partitioned into cells of roughly equal size by splitting each axis in turn at its quantiles.
Each point is first queried against its own cell to get a search radius, and then only against the
other cells within that radius. The cost per point does not grow with the number of points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from touchline.operators.groups import cogroup_by_keys, register_module_by_value
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint

register_module_by_value(__name__)

CELL_POINTS = 2_000
_MIN_FAN_OUT = 4
_QUERIES_PER_BLOCK = 64
_ROUNDING_TOLERANCE = 1e-6

# Maximum offset applied when assigning points to cells, so that identical points can be split across cells.
# Neighbours whose distances differ by less than this are treated as tied.
_JITTER = 1e-10


def find_nearest_neighbours(
    points: DataFrame,
    id_cols: Sequence[str],
    coordinate_cols: Sequence[str],
    k: int,
    owner_col: str,
    points_per_cell: int = CELL_POINTS,
) -> DataFrame:
    """Return (Point, Neighbour, Distance, Place) for the `k` nearest neighbours of each point.

    Point and Neighbour are structs of `id_cols`, which uniquely identify a point. Pairs with the same
    `owner_col` value are excluded. Distance is Euclidean, and Place is the 1-based rank.
    """
    jitter = f"(xxhash64({', '.join(id_cols)}) / power(2, 63)) * {_JITTER}D"
    points = checkpoint(
        points.selectExpr(
            f"struct({', '.join(id_cols)}) AS Point",
            f"{owner_col} AS Owner",
            f"array({', '.join(coordinate_cols)}) AS Position",
            f"array({', '.join(f'{name} + {jitter}' for name in coordinate_cols)}) AS FiledAt",
            "0L AS Cell",
        )
    )
    indexed_points, splits_by_axis = _partition_into_cells(
        points, len(coordinate_cols), math.ceil(points.count() / points_per_cell)
    )
    neighbours = _search_cells(
        indexed_points.withColumn("Radius", lit(math.inf)), indexed_points, k
    )
    if splits_by_axis:
        neighbours = checkpoint(neighbours)
        neighbours = neighbours.unionByName(
            _search_cells(
                _replicate_to_nearby_cells(
                    indexed_points, neighbours, splits_by_axis, k
                ),
                indexed_points,
                k,
            )
        )
    distance_window = Window.partitionBy("Point").orderBy("Distance", "Neighbour")
    ranked = neighbours.withColumn("Place", row_number().over(distance_window)).filter(
        col("Place") <= k
    )
    return ranked.withColumn("Place", col("Place").cast("long"))


def _partition_into_cells(
    points: DataFrame, num_dimensions: int, target_cells: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their final Cell, and each split axis's boundaries (`Cuts`) per parent cell."""
    depth = (
        min(num_dimensions, math.ceil(math.log(target_cells, _MIN_FAN_OUT)))
        if target_cells > 1
        else 0
    )
    splits_by_axis, num_cells = [], 1
    for axis in range(depth):
        fan_out = max(2, math.ceil((target_cells / num_cells) ** (1 / (depth - axis))))
        quantiles = [i / fan_out for i in range(1, fan_out)]
        splits = points.groupBy("Cell").agg(
            percentile_approx(col("FiledAt")[axis], quantiles).alias("Cuts")
        )
        splits_by_axis.append(checkpoint(splits))
        child_index = f"size(filter(Cuts, cut -> cut < FiledAt[{axis}]))"
        points = _assign_child_cell(
            join_lookup(points, splits_by_axis[-1], ["Cell"]).withColumn(
                "Part", expr(child_index)
            )
        )
        points = checkpoint(points)
        num_cells = num_cells * fan_out
    return points, splits_by_axis


def _assign_child_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("Cell", expr("Cell * (size(Cuts) + 1) + Part")).drop(
        "Cuts", "Part"
    )


def _replicate_to_nearby_cells(
    points: DataFrame,
    local_neighbours: DataFrame,
    splits_by_axis: list[DataFrame],
    k: int,
) -> DataFrame:
    """Replicate each point to every other cell within its search radius."""
    radii = local_neighbours.groupBy("Point").agg(
        when(count("*") == k, F.max("Distance")).alias("Radius")
    )
    queries = points.join(radii, "Point", "left").selectExpr(
        "* EXCEPT (Cell, Radius)",
        "coalesce(Radius, double('inf')) AS Radius",
        "Cell AS HomeCell",
        "0L AS Cell",
        "0D AS SquaredGap",
    )
    for axis, splits in enumerate(splits_by_axis):
        axis_distance = f"greatest(0D, get(Cuts, Part - 1) - FiledAt[{axis}], FiledAt[{axis}] - get(Cuts, Part))"
        queries = _assign_child_cell(
            join_lookup(queries, splits, ["Cell"])
            .withColumn("Part", expr("explode(sequence(0, size(Cuts)))"))
            .withColumn("SquaredGap", expr(f"SquaredGap + power({axis_distance}, 2)"))
            .filter("SquaredGap < Radius * Radius")
        )
    return queries.filter("Cell != HomeCell")


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find up to `k` nearest candidates within each query point's assigned cell and search radius."""

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        query_indices, candidate_indices, distances = _nearest_in_cell(
            cell_queries, cell_candidates, k
        )
        point = cell_queries["Point"].take(query_indices)
        neighbour = cell_candidates["Point"].take(candidate_indices)
        return pa.table({"Point": point, "Neighbour": neighbour, "Distance": distances})

    point_type = candidates.schema["Point"].dataType
    schema = (
        StructType()
        .add("Point", point_type)
        .add("Neighbour", point_type)
        .add("Distance", DoubleType())
    )
    columns = ["Cell", "Point", "Owner", "Position"]
    cells = cogroup_by_keys(
        queries.select(*columns, "Radius"), candidates.select(*columns), "Cell"
    )
    return cells.applyInArrow(search_cell, schema)


def _nearest_in_cell(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices of the queries and their nearest candidates, and the distances between them."""
    if not (queries.num_rows and candidates.num_rows):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    query_coords, candidate_coords = (
        pc.list_flatten(table["Position"]).to_numpy().reshape(table.num_rows, -1)
        for table in (queries, candidates)
    )
    owners = pc.unique(candidates["Owner"])
    query_owners, candidate_owners = (
        pc.index_in(table["Owner"], owners).fill_null(-1).to_numpy()
        for table in (queries, candidates)
    )
    effective_k = min(k, len(candidate_coords))
    radii = queries["Radius"].to_numpy()
    # The ranking score is half the squared distance, minus a term that depends only on the query.
    half_squared_norms = (candidate_coords**2).sum(axis=1) / 2
    score_thresholds = (
        radii**2 - (query_coords**2).sum(axis=1)
    ) / 2 + _ROUNDING_TOLERANCE

    query_indices, candidate_indices = [], []
    for block in np.array_split(
        np.arange(len(query_coords)), math.ceil(len(query_coords) / _QUERIES_PER_BLOCK)
    ):
        scores = half_squared_norms - query_coords[block] @ candidate_coords.T
        # Most queries from other cells have no candidate within their radius, so skip ranking them.
        has_candidates = scores.min(axis=1) < score_thresholds[block]
        block = block[has_candidates]
        scores = scores[has_candidates]
        scores[query_owners[block, None] == candidate_owners] = np.inf
        query_indices.append(np.repeat(block, effective_k))
        candidate_indices.append(
            np.argpartition(scores, effective_k - 1, axis=1)[:, :effective_k].ravel()
        )

    query_indices = np.concatenate(query_indices)
    candidate_indices = np.concatenate(candidate_indices)
    distances = np.linalg.norm(
        query_coords[query_indices] - candidate_coords[candidate_indices], axis=1
    )
    is_valid = (query_owners[query_indices] != candidate_owners[candidate_indices]) & (
        distances < radii[query_indices]
    )
    return query_indices[is_valid], candidate_indices[is_valid], distances[is_valid]

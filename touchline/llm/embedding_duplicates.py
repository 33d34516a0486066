"""Cluster near-duplicate embeddings: lattice LSH generates candidate pairs, and exact cosine similarity verifies them.

Identical vectors are deduplicated first. Each distinct vector is assigned to its home and probe cells in every hash
table, represented only by a short sketch. Full vectors are joined in only for entries that pass the sketch filter,
and are compared in double precision. Pairs are never materialized: a task emits each vector's link count and a
spanning forest. Oversized cells are split into tiles of bounded size that together cover all of their comparisons.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.arrays import rebatch_by_group
from touchline.llm.lattice import LatticeHash, Projections, sketch_radius
from touchline.llm.links import SpanningForest, find_components
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint, materialize

_TILE_KEYS = ["cell", "tile"]
_SKETCH_FALSE_NEGATIVE_RATE = 1e-4
_VECTOR_BATCH_SIZE = 2048


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    probes: int = 3,
    cell_rows: int = 512,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id) for every row of `embeddings` (vec_id, embedding).

    `n_links` counts the other vectors found with a cosine similarity of at least `min_cosine`, and `component_id` is
    the smallest id in the connected component. Pairs below the threshold are never linked. A pair at the threshold
    is found with probability `recall`, a closer pair with higher probability, and identical vectors always. The
    number of hash tables grows with the input to maintain this recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. A row with a null id has no links and no component. Duplicate rows count once and get
    the same result. Other columns are ignored, and empty input produces empty output.

    `probes` is the number of neighbouring cells probed per table, `cell_rows` is the expected number of unrelated
    vectors per cell, and `tile_rows` is the target number of rows on each side of a tile.
    """
    embedding = col("embedding")
    digest = struct(
        xxhash64(embedding).alias("first"), xxhash64(lit(1), embedding).alias("second")
    )
    hashed_df = embeddings.select(
        "vec_id",
        "embedding",
        when(_is_valid_embedding(embedding), digest).alias("digest"),
    )
    valid_df = hashed_df.filter(col("digest").isNotNull())
    deduplicated_df = valid_df.groupBy("digest", "embedding").agg(
        F.min("vec_id").cast("long").alias("node"),
        count_distinct("vec_id").alias("copies"),
    )
    vectors_df = materialize(deduplicated_df)

    family = LatticeHash.tuned(
        vectors_df.count(), min_cosine, recall, cell_rows, probes
    )
    search = _SimilaritySearch(
        family, min_cosine, sketch_radius(min_cosine, _SKETCH_FALSE_NEGATIVE_RATE)
    )
    entry_schema = "node long, table int, cell long, home boolean"
    entries_df = vectors_df.select("node", "embedding").mapInArrow(
        search.enter_cells, f"{entry_schema}, front long, back long"
    )
    candidates_df = (
        _partition_into_tiles(materialize(entries_df), tile_rows)
        .mapInArrow(search.compare_sketches, entry_schema)
        .distinct()
    )
    tiled_df = _partition_into_tiles(
        checkpoint(candidates_df),
        tile_rows,
        vectors_df.select("node", "copies", "embedding"),
    )
    partial_links_df = tiled_df.mapInArrow(
        search.compare_vectors, "node long, parent long, links long"
    )
    links_df = checkpoint(
        partial_links_df.groupBy("node", "parent").agg(F.sum("links").alias("links"))
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = vectors_df.join(link_counts_df, "node", "left").join(
        find_components(links_df), "node", "left"
    )
    n_links = zeroifnull("links") + col("copies") - 1
    components_df = nodes_df.select(
        "digest",
        n_links.alias("n_links"),
        coalesce("component_id", "node").alias("root"),
    )
    result_df = join_lookup(
        hashed_df, checkpoint(components_df.filter("n_links > 0")), ["digest"], "left"
    )
    component_id = coalesce("root", col("vec_id").cast("long"))
    return result_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
    )


def _is_valid_embedding(embedding: Column) -> Column:
    all_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return (
        col("vec_id").isNotNull()
        & all_finite
        & exists(embedding, lambda value: value != 0)
    )


def _partition_into_tiles(
    entries: DataFrame, tile_rows: int, payload: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort entries by tile, so that each (resident, visitor) pair in a cell shares exactly one tile.

    `resident` marks entries in their home cell, while `visitor` covers all entries in the cell. Both sides are hashed
    into blocks of about `tile_rows`, and a tile pairs one block from each. `payload` adds columns, joined on `node`.
    """
    cell_sizes_df = entries.groupBy("cell").agg(
        count_if("home").alias("homes"), count("*").alias("rows")
    )
    oversized_cells_df = cell_sizes_df.filter(col("rows") > tile_rows).select(
        "cell",
        ceil(col("homes") / tile_rows).alias("down"),
        ceil(col("rows") / tile_rows).alias("across"),
    )
    joined_df = join_lookup(entries, checkpoint(oversized_cells_df), ["cell"], "left")
    if payload is not None:
        joined_df = joined_df.join(payload, "node")

    grid_rows = greatest("down", lit(1))
    grid_cols = greatest("across", lit(1))
    row = pmod(xxhash64("node"), grid_rows)
    column = pmod(xxhash64("node"), grid_cols)
    column_tiles = sequence(column, (grid_rows - 1) * grid_cols + column, grid_cols)
    row_tiles = sequence(row * grid_cols, (row + 1) * grid_cols - 1)
    tiles = when(col("home"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tile = col("tile")
    side_flags = {
        "resident": col("home") & (floor(tile / grid_cols) == row),
        "visitor": tile % grid_cols == column,
    }
    tiled_df = (
        joined_df.withColumn("tile", explode(tiles))
        .withColumns(side_flags)
        .drop("down", "across")
    )
    return tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


@dataclass(frozen=True)
class _SimilaritySearch:
    """The three executor-side steps: cell assignment, sketch filtering and exact vector comparison."""

    family: LatticeHash
    min_cosine: float
    sketch_radius: int
    projections_by_length: dict[int, Projections] = field(default_factory=dict)

    def enter_cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths).tolist():
                vectors = batch.filter(lengths == length)
                for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                    yield from self._entries(
                        vectors.slice(start, _VECTOR_BATCH_SIZE),
                        self._projections(length),
                    )

    def compare_sketches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries, offsets in rebatch_by_group(batches, _TILE_KEYS):
            sketch_front, sketch_back = (
                entries[name].to_numpy().view(np.uint64) for name in ("front", "back")
            )
            is_candidate = np.zeros(len(entries), bool)
            for left_idx, right_idx in _iter_tiles(entries, offsets):
                hamming_distances = np.bitwise_count(
                    sketch_front[left_idx, None] ^ sketch_front[right_idx]
                )
                hamming_distances += np.bitwise_count(
                    sketch_back[left_idx, None] ^ sketch_back[right_idx]
                )
                in_radius = (hamming_distances <= self.sketch_radius) & (
                    left_idx[:, None] != right_idx
                )
                is_candidate[left_idx[in_radius.any(axis=1)]] = is_candidate[
                    right_idx[in_radius.any(axis=0)]
                ] = True
            yield entries.select(["node", "table", "cell", "home"]).filter(is_candidate)

    def compare_vectors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries, offsets in rebatch_by_group(batches, _TILE_KEYS):
            nodes, copies, tables = (
                entries[name].to_numpy() for name in ("node", "copies", "table")
            )
            forest = SpanningForest(nodes)
            link_counts = np.zeros(len(entries), np.int64)
            for left_idx, right_idx in _iter_tiles(entries, offsets):
                left, right = (
                    _to_scaled_matrix(entries["embedding"].take(idx))
                    for idx in (left_idx, right_idx)
                )
                is_linked = self._new_links(
                    left, right, nodes[left_idx], nodes[right_idx], tables[left_idx[0]]
                )
                if is_linked.any():
                    link_counts[left_idx] += is_linked @ copies[right_idx]
                    link_counts[right_idx] += copies[left_idx] @ is_linked
                    rows, columns = np.nonzero(is_linked)
                    forest.link(left_idx[rows], right_idx[columns])
            yield pa.record_batch(
                {"node": nodes, "parent": forest.smallest_ids(), "links": link_counts}
            ).filter(link_counts > 0)

    def _entries(
        self, vectors: pa.RecordBatch, projections: Projections
    ) -> Iterator[pa.RecordBatch]:
        unit_vectors = _normalize_rows(_to_scaled_matrix(vectors["embedding"]))
        cells_per_table = 1 + self.family.probes
        nodes = np.repeat(vectors["node"].to_numpy(), cells_per_table)
        sketch_front, sketch_back = np.repeat(
            projections.sketches(unit_vectors).T, cells_per_table, axis=1
        )
        is_home = np.arange(len(nodes)) % cells_per_table == 0
        for table in range(self.family.tables):
            cell_cols = {
                "table": np.full(len(nodes), table, np.int32),
                "cell": projections.cells(unit_vectors, table).ravel(),
            }
            yield pa.record_batch(
                {
                    "node": nodes,
                    **cell_cols,
                    "home": is_home,
                    "front": sketch_front,
                    "back": sketch_back,
                }
            )

    def _new_links(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        table: int,
    ) -> np.ndarray:
        """Return a mask of the (left, right) pairs that meet the cosine threshold and must be counted in this tile.

        A pair may collide many times, so it is counted only in the first table where it collides. If it collides in
        both home cells of that table, the smaller id's cell is used. A task determines this by rehashing both vectors.
        """
        cosines = left @ right.T / np.outer(_row_norms(left), _row_norms(right))
        is_linked = (cosines >= self.min_cosine) & (left_ids[:, None] != right_ids)
        projections = self._projections(left.shape[1])
        unit_vectors = _normalize_rows(np.vstack([left, right]))
        for table_index in range(table + 1):
            if not is_linked.any():
                break
            cells = projections.cells(unit_vectors, table_index)
            left_cells = cells[: len(left)]
            right_cells = cells[len(left) :]
            in_right_home_cell = _probes_home_cell(left_cells, right_cells[:, 0])
            if table_index < table:
                is_linked &= ~(
                    in_right_home_cell
                    | _probes_home_cell(right_cells, left_cells[:, 0]).T
                )
            else:
                is_linked &= ~in_right_home_cell | (left_ids[:, None] < right_ids)
        return is_linked

    def _projections(self, length: int) -> Projections:
        if length not in self.projections_by_length:
            self.projections_by_length[length] = Projections(self.family, length)
        return self.projections_by_length[length]


def _iter_tiles(
    entries: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left (`resident`) and right (`visitor`) row indices of each tile that has a pair to compare."""
    left_idx, right_idx = (
        np.flatnonzero(entries[side]) for side in ("resident", "visitor")
    )
    left_offsets = np.searchsorted(left_idx, offsets)
    right_offsets = np.searchsorted(right_idx, offsets)
    has_pair = (
        (np.diff(offsets) > 1)
        & (np.diff(left_offsets) > 0)
        & (np.diff(right_offsets) > 0)
    )
    for tile in np.flatnonzero(has_pair):
        yield (
            left_idx[left_offsets[tile] : left_offsets[tile + 1]],
            right_idx[right_offsets[tile] : right_offsets[tile + 1]],
        )


def _probes_home_cell(cells: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose (i, j) entry is true if `cells[i]` contains `home_cells[j]`."""
    return (cells.T[:, :, None] == home_cells).any(axis=0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two to avoid norm overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_norms(matrix)[:, None]

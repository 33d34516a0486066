"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from touchline.operators import sizing
from touchline.session import SHUFFLE_PARTITIONS_KEY

# Maximum estimated size of a table to broadcast.
BROADCAST_BYTES = 64 * 2**20
# Keys with this many rows or fewer are never worth splitting.
MIN_HOT_ROWS = 20_000

_MIN_BINS = 2**14
_BINS_PER_PARTITION = 8


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys exceeding half an average shuffle partition or the per-task row target, or None.

    The number of hot keys is bounded by the larger of twice the partition count and the required task count. Rows are
    first counted in a bounded number of hash bins, so each task shuffles one count per bin instead of one per key.
    Per-key counts are computed only for bins above the threshold, and only if any of those contains multiple keys.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    num_bins = max(_MIN_BINS, _BINS_PER_PARTITION * num_partitions)
    hashed = rows.selectExpr(f"{key_hash} AS KeyHash").withColumn(
        "Bin", pmod("KeyHash", lit(num_bins))
    )
    has_multiple_keys = (F.min("KeyHash") < F.max("KeyHash")).alias("Mixed")
    bin_counts = hashed.groupBy("Bin").agg(
        count("*").alias("Rows"), has_multiple_keys, F.min("KeyHash").alias("KeyHash")
    )
    half_partition_rows = bin_counts.agg(F.sum("Rows")).scalar() / (2 * num_partitions)
    threshold = greatest(
        least(half_partition_rows, lit(sizing.ROWS_PER_TASK)), lit(MIN_HOT_ROWS)
    )
    hot_counts = (
        bin_counts.withColumn("Limit", threshold).filter("Rows > Limit").collect()
    )
    if any(row.Mixed for row in hot_counts):
        candidates = hashed.filter(col("Bin").isin([row.Bin for row in hot_counts]))
        hot_counts = (
            candidates.groupBy("KeyHash")
            .count()
            .filter(col("count") > hot_counts[0].Limit)
            .collect()
        )
    hot_hashes = ", ".join(f"{row.KeyHash}L" for row in hot_counts)
    return expr(f"{key_hash} IN ({hot_hashes})") if hot_counts else None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a `lookup` with at most one row per key. `how` must be `inner` or a left join.

    The lookup is scanned first to estimate its size, so it should be cheap to re-read. A small lookup is broadcast.
    Otherwise only its hot-key rows are broadcast, and the remaining keys use a sort-merge join, with `tasks`
    partitions if given. Join keys must have the same types in both tables.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    is_hot_key = detect_hot_keys(rows, keys)
    # Without the merge hint, Spark would broadcast `rows` if its source files are small, even after a large explode.
    hinted_lookup = sizing.repartition_if_needed(lookup, tasks, *keys).hint("merge")
    if is_hot_key is None:
        return sizing.repartition_if_needed(rows, tasks, *keys).join(
            hinted_lookup, keys, how
        )
    hot_joined = rows.filter(is_hot_key).join(
        broadcast(lookup.filter(is_hot_key)), keys, how
    )
    return (
        sizing.repartition_if_needed(rows.filter(~is_hot_key), tasks, *keys)
        .join(hinted_lookup, keys, how)
        .unionByName(hot_joined)
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return True if the lookup is small enough for `join_lookup` to broadcast it and avoid a shuffle."""
    return _size_in_bytes(lookup) <= BROADCAST_BYTES


def _size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size as 8 bytes per row and per value, plus the length of each variable-length value."""
    variable_length_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    lengths = (
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_length_cols
    )
    ((size,),) = rows.agg(F.sum(sum(lengths, lit(8 + 8 * len(rows.columns))))).collect()
    return size or 0

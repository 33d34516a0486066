"""ID sets encoded as bitmaps, so that even a large set can be broadcast to filter a wide table.

Each row encodes a block of 64 consecutive IDs. Sparse IDs take one row each and are joined like any other lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint


def build_id_set(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the distinct values in an integer column."""
    mask = expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS IdMask")
    return checkpoint(df.groupBy(shiftright(key, 6).alias("IdBlock")).agg(mask))


def filter_by_id_set(
    df: DataFrame,
    key: str,
    id_set: DataFrame,
    listed: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Keep rows whose key is in `id_set`, or exclude them if `listed` is False. `tasks` is passed to `join_lookup`."""
    joined = join_lookup(
        df.withColumn("IdBlock", shiftright(key, 6)), id_set, ["IdBlock"], "left", tasks
    )
    is_member = expr(f"bit_get(IdMask, int({key} & 63)) <=> 1")
    return joined.filter(is_member if listed else ~is_member).drop("IdBlock", "IdMask")

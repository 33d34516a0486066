"""Assign row numbers within a few very large groups without sorting a whole group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, zeroifnull

from touchline.llm.columns import all_columns, unique_column_name
from touchline.session import SHUFFLE_PARTITIONS_KEY

_MAX_BUCKET_BITS = 12


def add_row_number(
    df: DataFrame,
    group_col: str,
    order_hash: Column,
    output_col: str,
    *tiebreakers: str
) -> DataFrame:
    """Add `output_col` with consecutive zero-based row numbers per group, ordered by the 64-bit `order_hash`.

    Each group is bucketed by the top bits of the hash. Rows are numbered within their bucket and offset by the total
    size of the preceding buckets, so the result doesn't depend on the number of buckets. The join with the offsets
    and the row number window share one shuffle. `group_col` must not contain nulls.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    bucket_bits = min(num_partitions.bit_length() + 1, _MAX_BUCKET_BITS)
    bucket_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "lane_start")
    bucketed = df.withColumn(bucket_col, shiftright(order_hash, 64 - bucket_bits))

    preceding_buckets = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = bucketed.groupBy(group_col, bucket_col).count()
    offsets = sizes.select(
        group_col,
        bucket_col,
        zeroifnull(F.sum("count").over(preceding_buckets)).alias(offset_col),
    )

    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(order_hash, *tiebreakers)
    )
    joined = bucketed.join(offsets, [group_col, bucket_col], "left")
    return joined.select(
        *all_columns(df.drop(output_col)),
        (col(offset_col) + bucket_row_number - 1).alias(output_col)
    )

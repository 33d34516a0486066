"""Size shuffle partitions by row count.

Spark shuffles into a fixed number of partitions and coalesces them by compressed size, so the data each task must
sort or hash grows with the table. Steps that hold rows in memory therefore count them first to size the shuffle.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from touchline.session import SHUFFLE_PARTITIONS_KEY

# Target average number of rows per task in an explicitly sized shuffle.
ROWS_PER_TASK = 250_000


def partitions_for_row_count(spark: SparkSession, rows: int) -> int | None:
    """Return the number of shuffle partitions for a row count, or None if Spark's default is sufficient."""
    required = math.ceil(rows / ROWS_PER_TASK)
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def estimate_partitions(rows: DataFrame) -> int | None:
    """Return `partitions_for_row_count` for a DataFrame, which should be cheap to count."""
    return partitions_for_row_count(rows.sparkSession, rows.count())


def repartition_if_needed(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions before an aggregation, window or join. No-op if `tasks` is None."""
    return rows.repartition(tasks, *keys) if tasks else rows

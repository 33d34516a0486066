"""Select the latest version of each match by PublishedAt, breaking ties by highest UpdateID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

VERSION_ORDER = ("PublishedAt", "UpdateID")


def get_latest_updates(updates: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest update per MatchID and `partition_cols`, including withdrawals.

    Spark pushes the top-1 window limit below the shuffle, so a match with many updates does not
    cause a skewed partition.
    """
    recency_window = Window.partitionBy("MatchID", *partition_cols).orderBy(
        *map(desc, VERSION_ORDER)
    )
    return (
        updates.withColumn("Recency", row_number().over(recency_window))
        .filter("Recency = 1")
        .drop("Recency")
    )

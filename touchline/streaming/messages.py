"""Deduplicate feed messages, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from touchline.operators.skew import join_lookup
from touchline.sources.partitioned import PartitionedTable
from touchline.sources.storage import checkpoint
from touchline.sources.versioned import VersionedFolder

RECEIVED_MONTH = "trunc(ReceivedAt, 'month')"


def partitioned_by_received_month(
    versions: VersionedFolder, schema: StructType, folders: dict
) -> PartitionedTable:
    """Return a table of updates (or a subset of their columns), partitioned as `deduplicate_updates` expects."""
    return PartitionedTable(
        versions, schema, "ReceivedMonth", expr(RECEIVED_MONTH), folders
    )


def deduplicate_updates(
    batch: DataFrame, processed_updates: PartitionedTable
) -> DataFrame:
    """Return the batch's distinct updates, excluding those already in `processed_updates`.

    Duplicates match on every column, so they are combined map-side before the shuffle, and earlier deliveries can
    only be in the batch's own partitions. Only the IDs are read from those partitions.
    """
    distinct_updates = checkpoint(batch.distinct())
    processed_ids = processed_updates.read(
        processed_updates.partitions_of(distinct_updates)
    ).select("UpdateID")
    duplicate_ids = join_lookup(
        processed_ids, distinct_updates.select("UpdateID"), ["UpdateID"], "left_semi"
    )
    return checkpoint(distinct_updates.join(duplicate_ids, "UpdateID", "left_anti"))

"""Streaming jobs over the match update feed, which contains late, duplicate and out-of-order messages.

Lateness is unbounded, so a watermark could never evict state. State is instead stored in partitioned files
alongside each output table and committed with it. Each batch reads only the partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, trunc

from touchline.sources.partitioned import PartitionedTable
from touchline.sources.warehouse import Warehouse
from touchline.streaming.alerts import ScoreAlerts
from touchline.streaming.job import StreamJob
from touchline.streaming.messages import (
    RECEIVED_MONTH,
    partitioned_by_received_month,
    deduplicate_updates,
)
from touchline.updates.match_table import MatchTable
from touchline.updates.season_stats import SeasonStatsTable

LATE_AFTER_SECONDS = 24 * 60 * 60


def keep_matches_current(
    warehouse: Warehouse, matches: DataFrame, updates: DataFrame
) -> StreamJob:
    """Build a job that merges each batch into the match table. Replaying a batch after a restart is a no-op."""
    table = MatchTable(warehouse, matches)
    return StreamJob(warehouse, table.name, updates, table.merge, table.load_id)


def keep_season_stats_current(
    warehouse: Warehouse, matches: DataFrame, updates: DataFrame
) -> StreamJob:
    """Build a job that applies each batch to the published season statistics, without double-counting replays."""
    table = SeasonStatsTable(warehouse, matches)
    return StreamJob(warehouse, table.name, updates, table.apply, table.load_id)


def alert_on_score_corrections(
    warehouse: Warehouse, matches: DataFrame, updates: DataFrame
) -> StreamJob:
    """Build a job that appends one alert per update that changes or removes a final score in the `matches` snapshot."""
    table = ScoreAlerts(warehouse, matches)
    return StreamJob(warehouse, table.name, updates, table.check)


def archive_updates(
    warehouse: Warehouse, updates: DataFrame, name: str = "update_archive"
) -> StreamJob:
    """Build a job that appends each update exactly once to a Parquet archive partitioned by month received."""
    view = f"SELECT {', '.join(updates.columns)}, {RECEIVED_MONTH} AS ReceivedMonth FROM {{rows}}"

    def load_archive() -> PartitionedTable:
        return partitioned_by_received_month(
            warehouse.versions(name),
            updates.schema,
            warehouse.notes(name).get("archive", {}),
        )

    def commit_archive(archive: PartitionedTable) -> None:
        warehouse.commit(
            name, archive.schema, archive.paths(), view, archive=archive.folders
        )

    def process_batch(batch: DataFrame) -> None:
        archive = load_archive()
        commit_archive(archive.appended(deduplicate_updates(batch, archive)))

    if not warehouse.notes(name):
        commit_archive(load_archive())
    return StreamJob(warehouse, name, updates, process_batch)


def watch_feed_health(
    warehouse: Warehouse, updates: DataFrame, name: str = "feed_health"
) -> StreamJob:
    """Build a job that tracks the feed's volume, withdrawals and delays per league and publication date.

    Each batch is deduplicated and merged into the totals for the affected publication months.
    """
    messages = updates.select(
        "UpdateID", "PublishedAt", "ReceivedAt", "League", "Withdrawn"
    )
    id_schema = messages.select("UpdateID", "ReceivedAt").schema
    totals_schema = _aggregate_health_metrics(_compute_health_metrics(messages)).schema
    view = f"SELECT {', '.join(totals_schema.names)} FROM {{rows}}"

    def load_state() -> tuple[PartitionedTable, PartitionedTable]:
        versions = warehouse.versions(name)
        metadata = warehouse.notes(name)
        month = trunc("PublishedDay", "month")
        totals = PartitionedTable(
            versions, totals_schema, "Month", month, metadata.get("totals", {})
        )
        return totals, partitioned_by_received_month(
            versions, id_schema, metadata.get("counted", {})
        )

    def commit_state(totals: PartitionedTable, processed_ids: PartitionedTable) -> None:
        warehouse.commit(
            name,
            totals.schema,
            totals.paths(),
            view,
            totals=totals.folders,
            counted=processed_ids.folders,
        )

    def process_batch(batch: DataFrame) -> None:
        totals, processed_ids = load_state()
        new_updates = deduplicate_updates(batch, processed_ids)
        if months := totals.partitions_of(_compute_health_metrics(new_updates)):
            updated_totals = _aggregate_health_metrics(
                totals.read(months).unionByName(_compute_health_metrics(new_updates))
            )
            commit_state(
                totals.replaced(months, updated_totals),
                processed_ids.appended(new_updates.select(id_schema.names)),
            )

    if not warehouse.notes(name):
        commit_state(*load_state())
    return StreamJob(warehouse, name, messages, process_batch)


def _compute_health_metrics(messages: DataFrame) -> DataFrame:
    delay_seconds = (col("ReceivedAt") - col("PublishedAt")).cast("decimal(20, 6)")
    metrics = {
        "UpdateCount": lit(1),
        "Withdrawals": col("Withdrawn"),
        "LateUpdates": delay_seconds > LATE_AFTER_SECONDS,
        "MaxDelaySeconds": floor(delay_seconds),
    }
    day = col("PublishedAt").cast("date").alias("PublishedDay")
    return messages.select(
        day,
        "League",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def _aggregate_health_metrics(metrics_df: DataFrame) -> DataFrame:
    counts = [
        F.sum(name).alias(name)
        for name in ("UpdateCount", "Withdrawals", "LateUpdates")
    ]
    return metrics_df.groupBy("PublishedDay", "League").agg(
        *counts, F.max("MaxDelaySeconds").alias("MaxDelaySeconds")
    )

"""Run the streaming jobs over all available input in a data folder. Each call uses its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import read_matches, stream_downloads, stream_updates
from touchline.sources.warehouse import Warehouse
from touchline.streaming import feed, ingest


def stream_ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloads as a stream, and return the lake's rows with their source file and line."""
    job = ingest.keep_lake_current(
        Warehouse.scratch(spark), stream_downloads(spark, data_dir)
    )
    return job.catch_up().drop("ExtraColumns")


def stream_archive_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each update in the feed exactly once, and return the archive."""
    return feed.archive_updates(
        Warehouse.scratch(spark), stream_updates(spark, data_dir)
    ).catch_up()


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the match table, and return the table with each match's latest update."""
    matches = read_matches(spark, data_dir)
    updates = stream_updates(spark, data_dir)
    return (
        feed.keep_matches_current(Warehouse.scratch(spark), matches, updates)
        .catch_up()
        .drop("ChangeType")
    )


def stream_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the season statistics from the feed, and return the totals."""
    matches = read_matches(spark, data_dir)
    updates = stream_updates(spark, data_dir)
    stats = feed.keep_season_stats_current(
        Warehouse.scratch(spark), matches, updates
    ).catch_up()
    return stats.drop("SeasonStartDate", "SeasonEndDate")


def stream_daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's updates, withdrawals and delays per day and league, and return the metrics table."""
    return feed.watch_feed_health(
        Warehouse.scratch(spark), stream_updates(spark, data_dir)
    ).catch_up()


def stream_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each update that changes or removes a stored score, and return the alerts."""
    matches = read_matches(spark, data_dir)
    updates = stream_updates(spark, data_dir)
    return feed.alert_on_score_corrections(
        Warehouse.scratch(spark), matches, updates
    ).catch_up()

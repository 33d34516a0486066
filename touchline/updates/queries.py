"""Update jobs that run on a data directory. Each job that writes uses its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import read_matches, read_updates
from touchline.sources.warehouse import Warehouse
from touchline.updates.history import (
    compute_monthly_season_totals,
    build_version_history,
)
from touchline.updates.match_table import MatchTable
from touchline.updates.season_stats import SeasonStatsTable, compute_pending_changes


def upsert_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matches into a table, merge the updates, and return each row with its change type."""
    table = MatchTable(Warehouse.scratch(spark), read_matches(spark, data_dir))
    table.merge(read_updates(spark, data_dir))
    return table.read().drop("LastUpdateID", "LastPublishedAt")


def incremental_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the season statistics, incrementally update the affected seasons, and return the table."""
    table = SeasonStatsTable(Warehouse.scratch(spark), read_matches(spark, data_dir))
    table.apply(read_updates(spark, data_dir))
    return table.read()


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the team-season totals that the pending updates will change, with their old and new values."""
    return compute_pending_changes(
        read_matches(spark, data_dir), read_updates(spark, data_dir)
    )


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each match with its validity interval, and return the table."""
    history = build_version_history(
        read_matches(spark, data_dir), read_updates(spark, data_dir)
    )
    return Warehouse.scratch(spark).replace("match_history", history)


def season_totals_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season totals as of each monthly run."""
    return compute_monthly_season_totals(
        read_matches(spark, data_dir), read_updates(spark, data_dir)
    )

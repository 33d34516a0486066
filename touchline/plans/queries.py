"""Entry points that run the batch jobs on a data directory. Each call writes to its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import clean_matches
from touchline.operators.totals import Outcomes, team_totals
from touchline.plans.ingest import ingest_downloads
from touchline.plans.refresh import RefreshTargets, full_refresh
from touchline.plans.transform import publish_season_stats
from touchline.schema import MATCH_COLUMNS, MATCH_SCHEMA
from touchline.sources.match_csv import read_match_csv, write_match_csv
from touchline.sources.storage import new_work_folder_path
from touchline.sources.tables import MATCHES, read_downloads, read_matches, table_path
from touchline.sources.versioned import resolve_current_path
from touchline.sources.warehouse import Warehouse


def ingest_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest CSV downloads as typed Parquet and return the matches in the lake."""
    lake_folder = f"{new_work_folder_path(spark)}/lake"
    ingest_downloads(read_downloads(spark, data_dir), lake_folder)
    return spark.read.schema(MATCH_SCHEMA).parquet(
        resolve_current_path(spark, lake_folder)
    )


def monthly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, load and transform on the downloads, and return the published statistics."""
    warehouse = Warehouse.scratch(spark)
    return full_refresh(
        read_downloads(spark, data_dir), warehouse, RefreshTargets.inside(warehouse)
    )


def match_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches as CSV files with a header, then read them back."""
    export_folder = f"{new_work_folder_path(spark)}/export"
    write_match_csv(read_matches(spark, data_dir), export_folder)
    return read_match_csv(spark, export_folder)


def cleaned_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches cleaned for the transform step: kick-off time and odds dropped, nulls filled."""
    return clean_matches(read_matches(spark, data_dir))


def home_away_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals as separate home and away rows that sum to the published totals."""
    return team_totals(read_matches(spark, data_dir), ["Season", "Team", "Side"])

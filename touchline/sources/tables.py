"""Readers for the input tables of a data folder. Each table is a Parquet file or a folder of Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.schema import (
    DOWNLOAD_SCHEMA,
    FILTER_SCHEMA,
    FIXTURE_SCHEMA,
    MATCH_SCHEMA,
    UPDATE_SCHEMA,
)

MATCHES = "match_records"
UPDATES = "match_updates"
DOWNLOADS = "source_files"
FILTERS = "dashboard_filters"
FIXTURES = "local_fixtures"

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one wide row per match, typed but not cleaned. Rows with the same MatchID are exact duplicates."""
    return spark.read.schema(MATCH_SCHEMA).parquet(table_path(data_dir, MATCHES))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new versions and withdrawals of matches. Rows with the same UpdateID are exact duplicates."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(table_path(data_dir, UPDATES))


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per downloaded file, with its full text. A higher FileID means a later download."""
    return spark.read.schema(DOWNLOAD_SCHEMA).parquet(table_path(data_dir, DOWNLOADS))


def read_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard filters, one row per selection of seasons and teams."""
    return spark.read.schema(FILTER_SCHEMA).parquet(table_path(data_dir, FILTERS))


def read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per manually entered district league match. Rows with the same FixtureID are exact duplicates."""
    return spark.read.schema(FIXTURE_SCHEMA).parquet(table_path(data_dir, FIXTURES))


def read_source(
    spark: SparkSession,
    source: str,
    data_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog table by name, or any data source if `data_format` is set, with options such as credentials."""
    reader = spark.read.options(**(options or {}))
    return reader.load(source, data_format) if data_format else reader.table(source)


def stream_updates(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the update feed as a stream that picks up files as they land."""
    return _read_stream(spark, data_dir, UPDATES, UPDATE_SCHEMA, files_per_batch)


def stream_downloads(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the downloads as a stream that picks up files as they land."""
    return _read_stream(spark, data_dir, DOWNLOADS, DOWNLOAD_SCHEMA, files_per_batch)


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    # The file stream source requires a folder or a glob. The braces create a glob that also matches a single file.
    glob = table_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob)
    )

"""Ingest: convert CSV downloads to typed Parquet in the raw data lake."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from touchline.session import temporary_settings
from touchline.sources.csv_lines import check_lines, typed_matches
from touchline.sources.downloads import (
    download_layouts,
    download_lines,
    is_csv,
    latest_downloads,
)
from touchline.sources.landing import (
    UTF_8,
    LandingTextReader,
    list_hidden_files,
    list_landed_files,
)
from touchline.sources.storage import require_disjoint_folders, write_parquet
from touchline.sources.undeclared import undeclared_headers, with_undeclared_columns
from touchline.sources.versioned import replacing

log = logging.getLogger(__name__)

# Lake readers skip folders whose names start with an underscore.
REFUSED_FILES_FOLDER = "_refused_files"

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class IngestReport:
    """Counts of valid lines, invalid lines and rejected files for an ingestion run."""

    good_lines: int = 0
    bad_lines: int = 0
    refused_files: int = 0


def ingest_downloads(downloads: DataFrame, lake_folder: str) -> IngestReport:
    """Atomically overwrite `lake_folder` with the valid lines from the latest download of each CSV file.

    Files not named `*.csv` are rejected and listed in the lake's `_refused_files` folder.
    """
    lines = download_lines(downloads, latest_downloads(downloads))
    return _replace_lake(
        lake_folder, lines, download_layouts(downloads), refused_files(downloads)
    )


def ingest_folder(
    spark: SparkSession, landing_folder: str, lake_folder: str, encoding: str = UTF_8
) -> IngestReport:
    """Ingest files from a landing folder, following the same rules as `ingest_downloads`.

    Lines that cannot be decoded with `encoding` are invalid. Files prefixed with `_` or `.` are also rejected.
    A folder with no CSV files is probably the wrong path, so it raises ValueError and leaves the lake unchanged.
    """
    require_disjoint_folders(spark, landing_folder, lake_folder)
    files = list_landed_files(spark, landing_folder)
    if files.filter(is_csv()).isEmpty():
        raise ValueError(
            f"There is no CSV file in {landing_folder} whose name doesn't start with _ or a dot"
        )
    rejected_files = refused_files(files).unionByName(
        list_hidden_files(spark, landing_folder)
    )
    # Pin the minimum partition count so both scans use the same file splits, even if the executor count changes.
    min_partitions = (
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {_MIN_SPLITS_SETTING: min_partitions}):
        reader = LandingTextReader(spark, landing_folder, encoding)
        return _replace_lake(
            lake_folder, reader.lines(), reader.layouts, rejected_files
        )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the FileID and FileName of each non-CSV file."""
    return files.filter(~is_csv()).select("FileID", "FileName")


def _replace_lake(
    lake_folder: str, lines: DataFrame, layouts: DataFrame, rejected_files: DataFrame
) -> IngestReport:
    def write_lake(matches: DataFrame, rejected_files: DataFrame) -> None:
        with replacing(matches.sparkSession, lake_folder) as staging_folder:
            write_parquet(
                with_undeclared_columns(matches, undeclared_headers(layouts)),
                staging_folder,
            )
            write_parquet(rejected_files, f"{staging_folder}/{REFUSED_FILES_FOLDER}")

    return ingest_lines(lines, rejected_files, write_lake)


def ingest_lines(
    lines: DataFrame,
    rejected_files: DataFrame,
    write: Callable[[DataFrame, DataFrame], None],
) -> IngestReport:
    """Validate and cast the lines, pass the valid rows and `rejected_files` to `write`, and report the counts.

    Counts are collected as observed metrics during the write, avoiding an extra scan.
    """
    line_metrics = Observation()
    file_metrics = Observation()
    validated_lines = check_lines(lines).observe(
        line_metrics,
        count_if(col("Reason").isNull()).alias("good_lines"),
        count("Reason").alias("bad_lines"),
    )
    write(
        typed_matches(validated_lines),
        rejected_files.observe(file_metrics, count("*").alias("refused_files")),
    )

    report = IngestReport(**line_metrics.get, **file_metrics.get)
    log.info("Ingested %d lines", report.good_lines)
    if report.bad_lines:
        log.warning("Skipped %d lines that could not be typed", report.bad_lines)
    if report.refused_files:
        log.warning(
            "Refused %d files that are hidden or not CSV; they are listed with the lake",
            report.refused_files,
        )
    return report

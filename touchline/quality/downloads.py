"""Pre-ingestion data quality checks for downloaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    split,
    when,
)

from touchline.functions.csv_text import (
    DECIMAL_NUMBER,
    INTEGER,
    LINE_END,
    first_line,
    is_date,
    split_fields,
)
from touchline.operators.ordered import OrderedRows
from touchline.schema import SOURCE_HEADERS
from touchline.sources.csv_lines import check_lines
from touchline.sources.downloads import download_lines, is_csv, latest_downloads
from touchline.sources.storage import checkpoint


def audit_files(downloads: DataFrame) -> DataFrame:
    """Report the ingestion status, data line count and header schema drift of each download."""
    is_readable = is_csv() & (col("Content") != "")
    expected_headers = split(lit(",".join(SOURCE_HEADERS.values())), ",")
    data_line_count = regexp_count("Content", lit(rf"\n(?!{LINE_END}|\z)"))
    # Compute metrics before the join to avoid shuffling file contents.
    file_metrics = downloads.withColumn(
        "Header", when(is_readable, split_fields(first_line(col("Content"))))
    ).select(
        "FileID",
        "FileName",
        when(is_readable, data_line_count).cast("long").alias("DataLines"),
        array_size(array_except(expected_headers, "Header"))
        .cast("long")
        .alias("MissingColumns"),
        array_size(
            F.filter("Header", lambda name: ~array_contains(expected_headers, name))
        )
        .cast("long")
        .alias("UnknownColumns"),
    )
    latest_files = latest_downloads(downloads).select(
        "FileID", lit(True).alias("IsLatest")
    )
    status = (
        when(~is_csv(), "not_csv")
        .when(col("IsLatest").isNull(), "superseded")
        .when(col("DataLines").isNull(), "empty")
        .otherwise("current")
    )
    return file_metrics.join(latest_files, "FileID", "left").select(
        "FileID",
        "FileName",
        status.alias("Status"),
        "DataLines",
        "MissingColumns",
        "UnknownColumns",
    )


def bad_lines(downloads: DataFrame) -> DataFrame:
    """Return invalid lines with their location and rejection reason, including those in superseded downloads."""
    invalid_lines = check_lines(download_lines(downloads)).filter("Reason IS NOT NULL")
    return invalid_lines.select(
        "FileID", "LineNumber", "FileName", "Reason", "BadColumn", "RawLine"
    )


def infer_column_types(downloads: DataFrame) -> DataFrame:
    """Infer the column types of each download from its values.

    This shows why ingestion uses an explicit schema: one `15.0` widens a count to double, and one `?` widens
    it to string. Time is always a string. Lines with the wrong field count are skipped.
    """
    value = col("Value")
    fields = (
        download_lines(downloads)
        .filter(size("Fields") == size("Header"))
        .select(
            "FileID", "LineNumber", "Header", posexplode("Fields").alias("At", "Field")
        )
        .select(
            "FileID",
            (col("At") + 1).cast("long").alias("ColumnNumber"),
            get("Header", "At").alias("ColumnName"),
            # Keep the header row with null values so that header-only files still report their columns.
            when(col("LineNumber") > 1, col("Field")).alias("Value"),
        )
    )
    value_type = (
        when(value == "", "empty")
        .when(value.rlike(INTEGER), "bigint")
        .when(value.rlike(DECIMAL_NUMBER), "double")
        .when(is_date(value), "date")
    )
    type_counts = (
        fields.withColumn("Kind", value_type)
        .groupBy("FileID", "ColumnNumber", "ColumnName")
        .agg(
            count_if(value != "").alias("FilledCount"),
            count_if(col("Kind") == "empty").alias("EmptyCount"),
            count_if(col("Kind") == "bigint").alias("Integers"),
            count_if(col("Kind") == "double").alias("Fractions"),
            count_if(col("Kind") == "date").alias("Dates"),
        )
    )
    inferred_type = """
        CASE WHEN ColumnName = 'Time' THEN 'string'
             WHEN FilledCount = 0 THEN 'none'
             WHEN FilledCount = Integers THEN 'bigint'
             WHEN FilledCount = Integers + Fractions THEN 'double'
             WHEN FilledCount = Dates THEN 'date'
             ELSE 'string' END AS InferredType
    """
    return type_counts.selectExpr(
        "FileID",
        "ColumnNumber",
        "ColumnName",
        inferred_type,
        "FilledCount",
        "EmptyCount",
    )


def diff_downloads(downloads: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged matches, by MatchID, between consecutive downloads of a file.

    A match is unchanged if both versions contain the same set of lines for it. Only lines with the same
    field count as the header and an all-digit MatchID are compared.
    """
    header_line = coalesce(first_line(col("Content")), lit(""))
    files = downloads.filter(is_csv()).select(
        "FileID", "FileName", sha2(header_line, 256).alias("HeaderDigest")
    )
    ordered_files = OrderedRows.of(files, ["FileName"], ["FileID"]).with_nearby(
        reach=1,
        columns=lambda window: {
            "PreviousFileID": lag("FileID").over(window),
            "NextFileID": lead("FileID").over(window),
            "HeaderChanged": lag("HeaderDigest").over(window) != col("HeaderDigest"),
        },
    )
    versions = checkpoint(
        ordered_files.rows.filter(
            "PreviousFileID IS NOT NULL OR NextFileID IS NOT NULL"
        )
    )
    lines = download_lines(
        downloads, versions.select("FileID", "FileName", "PreviousFileID", "NextFileID")
    )
    version_pairs = versions.filter("PreviousFileID IS NOT NULL").select(
        "FileID", "PreviousFileID", "FileName", "HeaderChanged"
    )
    return version_pairs.join(_count_match_changes(lines), "FileID", "left").fillna(0)


def _count_match_changes(lines: DataFrame) -> DataFrame:
    """Count match changes per file version. Each line is compared with the previous and next versions, if any."""
    comparison_rows = (
        lines.withColumn(
            "MatchID", expr("get(Fields, int(array_position(Header, 'MatchID')) - 1)")
        )
        .filter((size("Fields") == size("Header")) & col("MatchID").rlike(r"^[0-9]+\z"))
        .selectExpr(
            "MatchID",
            "RawLine",
            "stack(2, if(PreviousFileID IS NULL, NULL, FileID), true, NextFileID, false) AS (NewerFileID, IsNew)",
        )
        .filter("NewerFileID IS NOT NULL")
    )
    line_diffs = comparison_rows.groupBy("NewerFileID", "MatchID", "RawLine").agg(
        bool_or("IsNew").alias("InNew"),
        bool_or(~col("IsNew")).alias("InOld"),
    )
    match_diffs = line_diffs.groupBy("NewerFileID", "MatchID").agg(
        bool_or("InNew").alias("InNew"),
        bool_or("InOld").alias("InOld"),
        expr("bool_and(InNew AND InOld) AS SameLines"),
    )
    return match_diffs.groupBy(col("NewerFileID").alias("FileID")).agg(
        expr("count_if(NOT InOld) AS Added"),
        expr("count_if(NOT InNew) AS Removed"),
        expr("count_if(InOld AND InNew AND NOT SameLines) AS Changed"),
        expr("count_if(SameLines) AS Unchanged"),
    )

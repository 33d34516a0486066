"""Read and write match tables as directories of CSV files with a common header, using Spark's built-in CSV source."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import MATCH_SCHEMA
from touchline.sources.versioned import resolve_current_path, replacing

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_match_csv(
    matches: DataFrame, export_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite a directory with the matches as CSV. Nulls and empty strings are both written as empty fields."""
    with replacing(matches.sparkSession, export_dir) as output_path:
        matches.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
        ).csv(output_path)


def read_match_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV export with the match schema, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(MATCH_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(resolve_current_path(spark, export_dir))

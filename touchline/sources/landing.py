"""Read lines from downloaded files in a landing directory. Files of any size are read in parallel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    raise_error,
    when,
)

from touchline.functions.csv_text import split_fields
from touchline.operators.skew import join_lookup
from touchline.sources.csv_lines import with_fields, with_layout
from touchline.sources.downloads import CSV_SUFFIX
from touchline.sources.storage import checkpoint, has_matching_path, glob_paths

UTF_8 = "UTF-8"
ENCODINGS = (UTF_8, "ISO-8859-1")

# Each path holds only its latest download, so FileID does not need to order versions and can be a hash of the path.
_FILE_METADATA_EXPRS = (
    "xxhash64(_metadata.file_path) AS FileID",
    "_metadata.file_path AS FileName",
)
_BLOCK_KEY = ["FileID", "BlockStart", "BlockLength"]


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return FileID and FileName for the files visible to Spark under a directory, without reading their contents."""
    return spark.read.load(
        landing_dir, "binaryFile", recursiveFileLookup=True
    ).selectExpr(*_FILE_METADATA_EXPRS)


def list_hidden_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return FileID and FileName for files and directories that Spark skips (names starting with `_` or `.`)."""
    paths, dir_pattern = [], landing_dir
    while has_matching_path(spark, f"{dir_pattern}/*"):
        paths += glob_paths(spark, f"{dir_pattern}/[_.]*")
        dir_pattern += "/[!_.]*"
    file_names = spark.range(1).select(
        explode(lit(paths).cast("array<string>")).alias("FileName")
    )
    return file_names.selectExpr("xxhash64(FileName) AS FileID", "FileName")


class LandingTextReader:
    """Reader for the raw text of the CSV files under a landing directory.

    Tasks read file blocks without knowing the file's header or the block's line offset. An initial scan stores both
    in `layouts`, one row per block, so the lines themselves are never copied or shuffled.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, encoding: str = UTF_8):
        if encoding not in ENCODINGS:
            raise ValueError(
                f"The encoding must be one of {', '.join(ENCODINGS)}, not {encoding}"
            )
        text = spark.read.text(
            landing_dir,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{CSV_SUFFIX}",
        )
        bytes_expr = r"substring(binary(value), 1, octet_length(value) - int(endswith(value, '\r')))"
        # Preserve invalid UTF-8 bytes so that validation flags the line as malformed.
        line_expr = (
            f"string({bytes_expr})"
            if encoding == UTF_8
            else f"decode({bytes_expr}, '{encoding}')"
        )
        self._text = text.selectExpr(
            *_FILE_METADATA_EXPRS,
            "_metadata.file_block_start AS BlockStart",
            "_metadata.file_block_length AS BlockLength",
            "monotonically_increasing_id() AS RowID",
            f"{line_expr} AS RawLine",
        )
        blocks = self._text.groupBy(*_BLOCK_KEY).agg(
            count("*").alias("Lines"),
            F.min("RowID").alias("FirstRowID"),
            min_by("RawLine", "RowID").alias("FirstLine"),
        )
        file_window = Window.partitionBy("FileID").orderBy("BlockStart")
        line_offset = F.sum("Lines").over(file_window) - col("Lines")
        summaries = blocks.withColumns(
            {
                "LinesBefore": line_offset,
                "FirstLine": first("FirstLine").over(file_window),
            }
        )
        headers = summaries.withColumn("Header", split_fields(col("FirstLine"))).drop(
            "FirstLine"
        )
        self.layouts = checkpoint(with_layout(headers))

    def lines(self) -> DataFrame:
        """Return the CSV lines with the same columns as lines read from a downloads table.

        The read fails unless the files are split into the same blocks as in the initial scan.
        """
        joined = join_lookup(self._text, self.layouts, _BLOCK_KEY, "left")
        line_in_block = col("RowID") - col("FirstRowID") + 1
        line_in_file = when(
            line_in_block.between(1, col("Lines")), col("LinesBefore") + line_in_block
        )
        line_number = line_in_file.otherwise(
            raise_error(
                "The landed files, or the way they are split, changed meanwhile."
            )
        )
        helper_cols = (
            "BlockStart",
            "BlockLength",
            "RowID",
            "FirstRowID",
            "Lines",
            "LinesBefore",
        )
        return with_fields(
            joined.withColumn("LineNumber", line_number).drop(*helper_cols)
        )

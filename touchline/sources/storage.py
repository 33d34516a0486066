"""Shared storage that survives executor loss: checkpoints, work folders and small marker files."""

import tempfile
import uuid
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline.session import temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder if none is set."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/touchline-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, so downstream scans can be pruned."""
    folder = new_work_folder_path(rows.sparkSession)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Snappy-compressed Parquet from the executors to a new folder on any Hadoop file system."""
    rows.write.parquet(folder, partitionBy=partition_by, compression="snappy")


def unsorted_writes(spark: SparkSession, partitions: int):
    """Temporarily enable concurrent file writers, so tasks writing up to `partitions` partitions skip the sort."""
    # Spark falls back to sorting as soon as the limit is reached.
    return temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": partitions + 1}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, e.g. to initialize a table before any data arrives."""
    return spark.range(0).select(lit(None).cast(schema).alias("Row")).select("Row.*")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders matching a glob pattern, including those that Spark's readers treat as hidden."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def has_matching_path(spark: SparkSession, pattern: str) -> bool:
    """Return True if `glob_paths` would find at least one path."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each partition value in a partitioned folder to its subfolder. Values must not require escaping."""
    file_system, path = _get_fs_and_path(spark, folder)
    names = [status.getPath().getName() for status in file_system.listStatus(path)]
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names if "=" in name}


def exists(spark: SparkSession, location: str) -> bool:
    """Return True if the file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, since the catalog and writers resolve relative paths differently."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def require_disjoint_folders(spark: SparkSession, *folders: str) -> None:
    """Raise ValueError if any folders are identical or nested, since overwriting one would destroy the other."""
    for parent, child in permutations(
        [qualify_path(spark, folder) for folder in folders], 2
    ):
        if f"{child}/".startswith(f"{parent.rstrip('/')}/"):
            raise ValueError(
                f"Each input and output needs a folder of its own, but {child} lies in {parent}"
            )


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a small marker file as text, returning an empty string if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path

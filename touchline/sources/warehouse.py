"""Named Parquet tables in Spark's catalog that are replaced atomically.

Each table version is an external table over immutable files. The logical table name is a view over the current
version and is swapped atomically. Version metadata is stored alongside the data files, so a session with an empty
catalog can recover the tables.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.session import temporary_settings
from touchline.sources.storage import (
    qualify_path,
    new_work_folder_path,
    unsorted_writes,
)
from touchline.sources.versioned import VersionedFolder

# Spark's partition discovery runs one task per folder. With thousands of daily partitions, task startup takes
# longer than reading the table, so the warehouse caps listing parallelism unless the session sets it explicitly.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 32
# Maximum number of files per scan task under Spark's default settings.
_FILES_PER_TASK = 32

_active_scratch_warehouses: ContextVar[list["Warehouse"]] = ContextVar(
    "scratch_of_block"
)


def quoted(identifier: str) -> str:
    """Quote a table or column name for SQL, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def cluster_by_partition(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by the partition column before writing, to avoid small files and split large partitions across tasks."""
    return rows.hint("rebalance", partition_column)


class Warehouse:
    """A catalog database and the root folder for its tables and job work folders."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :root",
            {"root": self.root},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, isolated from other runs."""
        warehouse = cls(
            spark, new_work_folder_path(spark), f"touchline_{uuid.uuid4().hex}"
        )
        _active_scratch_warehouses.get([]).append(warehouse)
        return warehouse

    def folder(self, name: str) -> str:
        """Return the folder path of the named table or other output."""
        return f"{self.root}/{name}"

    def versions(self, table: str) -> VersionedFolder:
        """Return the `VersionedFolder` that tracks a table's versions."""
        return VersionedFolder(self.spark, self.folder(table))

    def qualified(self, table: str) -> str:
        """Return a table's fully qualified name, quoted for SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table's current version, even if another session or application committed it. Writes no files."""
        if record := self.versions(table).current():
            self._expose(table, record)
        else:
            self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def notes(self, table: str) -> dict:
        """Return the commit metadata of a table's current version."""
        return self.versions(table).current().get("notes", {})

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Create or atomically overwrite a table and return its new contents.

        Readers see the previous version until the write completes, and it stays current if the write fails.
        Set `clustered` to skip the shuffle for pre-clustered rows, e.g. from a table with the same partitioning.
        """
        folder = self.versions(table).new_subfolder()
        physical_name = _generate_physical_name(table)
        writer = rows.write
        if partition_by:
            writer = (
                rows if clustered else cluster_by_partition(rows, partition_by)
            ).write.partitionBy(partition_by)
        view = f"SELECT {', '.join(map(quoted, rows.columns))} FROM {{rows}}"
        with self._few_listing_tasks(), (
            unsorted_writes(self.spark, _FILES_PER_TASK) if clustered else nullcontext()
        ):
            writer.saveAsTable(
                self.qualified(physical_name),
                format="parquet",
                path=folder,
                compression="snappy",
            )
            layout = {
                "subfolder": folder.rpartition("/")[2],
                "partition_by": partition_by,
            }
            self._switch(
                table,
                {
                    "physical": physical_name,
                    "schema": rows.schema.jsonValue(),
                    "view": view,
                    **layout,
                },
            )
            table_df = self.spark.table(self.qualified(table))
            # Warm the session's file listing cache, which stays valid because the files are immutable.
            table_df.inputFiles()
        return table_df

    def commit(
        self,
        table: str,
        schema: StructType,
        folders: Sequence[str],
        view: str,
        **notes: object,
    ) -> None:
        """Commit existing Parquet folders as a new table version, with `notes` as commit metadata.

        `view` is the SQL of the view exposed to readers, with `{rows}` as a placeholder for the physical table.
        """
        record = {
            "physical": _generate_physical_name(table),
            "schema": schema.jsonValue(),
            "view": view,
        }
        self._switch(table, record | {"folders": list(folders), "notes": notes})

    def register(
        self,
        table: str,
        folder: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        """Register a folder's `*.parquet` files as an external table, without modifying them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._create(table, qualify_path(self.spark, folder), schema, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _switch(self, table: str, record: dict) -> None:
        previous_record = self.versions(table).current()
        self._expose(
            table,
            self.versions(table).commit(
                record | {"previous": previous_record.get("physical")}
            ),
        )
        # Keep the previous version in the catalog for in-flight queries. Dropping the one before it deletes no files.
        if previous_record.get("previous"):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self.qualified(previous_record['previous'])}"
            )

    def _expose(self, table: str, record: dict) -> None:
        physical_name = record["physical"]
        schema = StructType.fromJson(record["schema"])
        if not self.spark.catalog.tableExists(self.qualified(physical_name)):
            if "subfolder" in record:
                self.register(
                    physical_name,
                    f"{self.folder(table)}/{record['subfolder']}",
                    schema,
                    record["partition_by"],
                )
            else:
                self._create(
                    physical_name,
                    self.folder(table),
                    schema.add("Folder", "integer"),
                    "Folder",
                )
        if folders := record.get("folders"):
            partition_specs = " ".join(
                f"PARTITION (Folder = {index}) LOCATION {_text(path)}"
                for index, path in enumerate(folders)
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(physical_name)} ADD IF NOT EXISTS {partition_specs}"
            )
        ddl_command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.qualified(table))
            else "CREATE"
        )
        query = record["view"].replace("{rows}", self.qualified(physical_name))
        self.spark.sql(f"{ddl_command} VIEW {self.qualified(table)} AS {query}")

    def _create(
        self, table: str, folder: str, schema: StructType, partition_by: str | None
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (pathGlobFilter '*.parquet') {partition_clause} LOCATION {_text(folder)}"
        )

    def _few_listing_tasks(self):
        default_parallelism = max(
            self.spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM
        )
        configured_parallelism = self.spark.conf.get(_LISTING_PARALLELISM_KEY, None)
        return temporary_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: configured_parallelism or default_parallelism},
        )


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, drop the scratch warehouses created in the block and their files. Consume their data inside the block."""
    warehouses: list[Warehouse] = []
    token = _active_scratch_warehouses.set(warehouses)
    try:
        yield
    finally:
        _active_scratch_warehouses.reset(token)
        for warehouse in warehouses:
            warehouse.spark.sql(f"DROP DATABASE {quoted(warehouse.database)} CASCADE")


def _generate_physical_name(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex[:12]}"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

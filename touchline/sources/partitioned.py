"""Incrementally written partitioned tables, whose write cost scales with batch size rather than table size or age.

Each batch is written once, to a new folder. Only the manifest (the list of folders in each partition) changes.
The manifest is a plain value that the caller commits atomically with any others, so a failure before the commit has
no effect. Once a partition accumulates several small folders, they are compacted together with the next batch.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, pmod, row_number, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from touchline.operators import skew
from touchline.operators.id_sets import build_id_set, filter_by_id_set
from touchline.sources.storage import (
    create_empty_df,
    list_partition_folders,
    write_parquet,
)
from touchline.sources.versioned import VersionedFolder
from touchline.sources.warehouse import cluster_by_partition

# Compact a partition's newest folders once this many of them weigh no more than the folders written after them.
COMPACTION_FOLDER_COUNT = 4
# A folder's weight is the number of batches it contains. An initial load is assigned this weight.
_LOAD_WEIGHT = 1000

# Estimated size of a (key, version) row.
_VERSION_BYTES = 24

VERSION_COLUMN = "RowVersion"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with the given `schema`, partitioned by the `partition` expression into folders named after `column`.

    Partition values must be numbers, dates or simple strings, with bounded cardinality. `folders` maps each value to
    the (path, weight) pairs of its folders, oldest first.
    """

    home: VersionedFolder
    schema: StructType
    column: str
    partition: Column
    folders: dict[str, list] = field(default_factory=dict)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folder paths of the given partitions (all by default)."""
        selected = self.folders if partitions is None else sorted(partitions)
        return [
            path
            for partition in selected
            for path, _ in self.folders.get(partition, [])
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), without listing files in any others."""
        return self._read(self.paths(partitions))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            partition
            for (partition,) in rows.select(self.partition.cast("string"))
            .distinct()
            .collect()
        }

    def replaced(self, partitions: Collection[str], rows: DataFrame) -> Self:
        """Overwrite the given partitions with `rows` and return the updated table."""
        retained = {
            partition: folders
            for partition, folders in self.folders.items()
            if partition not in partitions
        }
        written = {
            partition: [(path, _LOAD_WEIGHT)]
            for partition, path in self._write(rows).items()
        }
        return replace(self, folders=retained | written)

    def appended(self, rows: DataFrame) -> Self:
        """Append `rows` and return the updated table. `rows` is evaluated twice.

        A row is only recompacted when its folder's weight doubles, so it is rewritten a logarithmic number of times.
        """
        splits = {
            partition: _split_for_compaction(self.folders.get(partition, []))
            for partition in self.partitions_of(rows)
        }
        if not splits:
            return self
        compaction_paths = [
            path for _, to_compact in splits.values() for path, _ in to_compact
        ]
        written = self._write(
            self._tidied(rows.unionByName(self._read(compaction_paths)))
            if compaction_paths
            else rows
        )
        updated_folders = {
            partition: [
                *retained,
                (written[partition], 1 + sum(weight for _, weight in to_compact)),
            ]
            for partition, (retained, to_compact) in splits.items()
        }
        return replace(self, folders=self.folders | updated_folders)

    def _tidied(self, rows: DataFrame) -> DataFrame:
        return rows

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.home.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return cluster_by_partition(
            rows.select(*self.schema.names, self.partition.alias(self.column)),
            self.column,
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = self.home.new_subfolder()
        write_parquet(self._clustered(rows), folder, self.column)
        return list_partition_folders(self.home.spark, folder)


@dataclass(frozen=True)
class KeyedRows(PartitionedTable):
    """A partitioned table with last-write-wins semantics per `key`. The partition is derived from the key.

    `tasks`, if set, is the number of partitions used for a full-table shuffle.
    """

    key: str = ""
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        home: VersionedFolder,
        schema: StructType,
        key: str,
        bucket_expr: Column,
        folders: dict,
        tasks: int | None = None,
    ) -> "KeyedRows":
        """Create a table with `schema` plus a version column, bucketed by an expression over the key."""
        return cls(
            home,
            StructType([*schema, StructField(VERSION_COLUMN, LongType())]),
            "Piece",
            bucket_expr,
            folders,
            key,
            tasks,
        )

    def in_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column and repartition by it. Keep the column to group and write without another shuffle."""
        num_partitions_arg = [self.tasks] if self.tasks else []
        return rows.withColumn(self.column, self.partition).repartition(
            *num_partitions_arg, self.column
        )

    def loaded(self, rows: DataFrame) -> Self:
        """Overwrite all data with `rows`, which must have unique keys, and return the updated table."""
        return self.replaced(
            self.folders, rows.withColumn(VERSION_COLUMN, lit(0).cast("long"))
        )

    def upserted(self, rows: DataFrame) -> Self:
        """Upsert `rows`, which must have unique keys, by appending new row versions. Return the updated table."""
        version = self.home.current().get("version", 0) + 1
        return self.appended(
            rows.withColumn(VERSION_COLUMN, lit(version).cast("long")).select(
                self.schema.names
            )
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest row per key in `lookup_df`, which is evaluated repeatedly. Scans only matching buckets."""
        keys = lookup_df.select(self.key)
        candidates = self.read(self.partitions_of(keys))
        if self.schema[self.key].dataType == LongType():
            matched = filter_by_id_set(
                candidates, self.key, build_id_set(keys, self.key), tasks=self.tasks
            )
        else:
            matched = skew.join_lookup(
                candidates, keys, [self.key], "left_semi", self.tasks
            )
        return self._tidied(matched).drop(VERSION_COLUMN)

    def view(
        self, columns: Sequence[str], condition: str = "true", upserts: int = 0
    ) -> str:
        """Build SQL that selects the latest row per key by anti-joining only the keys written since the initial load.

        If the number of these `upserts` is small enough, their keys are broadcast to avoid shuffling the table.
        """
        latest_versions = f"SELECT {self.key}, max({VERSION_COLUMN}) AS Last FROM {{rows}} WHERE {VERSION_COLUMN} > 0 GROUP BY {self.key}"
        join_hint, source = "BROADCAST", "{rows}"
        if upserts * _VERSION_BYTES > skew.BROADCAST_BYTES:
            join_hint = "MERGE"
            if self.tasks:
                source = f"(SELECT /*+ REPARTITION({self.tasks}, {self.key}) */ * FROM {source})"
        return (
            f"SELECT /*+ {join_hint}(later) */ {', '.join(columns)} "
            f"FROM {source} AS stored LEFT ANTI JOIN ({latest_versions}) AS later "
            f"ON stored.{self.key} = later.{self.key} AND stored.{VERSION_COLUMN} < later.Last WHERE {condition}"
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(*self.schema.names, self.column)
            if self.column in rows.columns
            else super()._clustered(rows)
        )

    def _tidied(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc(VERSION_COLUMN))
        )
        return (
            rows.withColumn("Recency", version_rank)
            .filter("Recency = 1")
            .drop("Recency")
        )


def id_range_bucket(column: str, ids_per_range: int, pieces: int) -> Column:
    """Hash each range of consecutive IDs into one of `pieces` buckets, co-locating nearby IDs and spreading the rest."""
    return pmod(xxhash64(expr(f"{column} DIV {ids_per_range}")), lit(pieces))


def _split_for_compaction(folders: list) -> tuple[list, list]:
    """Split a partition's folders into those to retain and those to compact with the next batch."""
    start = len(folders)
    weight = COMPACTION_FOLDER_COUNT
    while start and folders[start - 1][1] <= weight:
        start -= 1
        weight += folders[start][1]
    return (
        (folders[:start], folders[start:])
        if len(folders) - start >= COMPACTION_FOLDER_COUNT
        else (folders, [])
    )

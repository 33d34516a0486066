"""Ingest CSV downloads as they land."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.operators.skew import join_lookup
from touchline.plans.ingest import ingest_lines, refused_files
from touchline.schema import DOWNLOAD_SCHEMA
from touchline.sources.csv_lines import LAKE_SCHEMA
from touchline.sources.downloads import download_lines, latest_downloads
from touchline.sources.partitioned import KeyedRows, PartitionedTable, id_range_bucket
from touchline.sources.storage import checkpoint, materialize
from touchline.sources.warehouse import Warehouse
from touchline.streaming.job import StreamJob

_DOWNLOADS_PER_RANGE = 256
_LAKE_BUCKETS = 8192
_REGISTRY_BUCKETS = 16


def keep_lake_current(
    warehouse: Warehouse, downloads: DataFrame, name: str = "streamed_lake"
) -> StreamJob:
    """Build a job that stores the valid lines of each CSV file's highest FileID, regardless of arrival order.

    Replaying a batch after a restart is a no-op, because its downloads are already in the registry.
    """
    if not warehouse.notes(name):
        StreamedLake.open(warehouse, name).publish()
    return StreamJob(
        warehouse,
        name,
        downloads,
        lambda batch: StreamedLake.open(warehouse, name).ingest(batch),
    )


@dataclass
class StreamedLake:
    """Lake state: `rows` bucketed by FileID range, the latest download per name (`register`) and rejects (`refused`).

    The registry also tracks downloads with no valid lines, since they still supersede earlier downloads.
    """

    warehouse: Warehouse
    name: str
    rows: PartitionedTable
    register: KeyedRows
    refused: KeyedRows

    @classmethod
    def open(cls, warehouse: Warehouse, name: str) -> "StreamedLake":
        """Load the lake's latest committed state."""
        versions = warehouse.versions(name)
        metadata = warehouse.notes(name)
        file_schema = DOWNLOAD_SCHEMA[:2]
        id_bucket = id_range_bucket("FileID", _DOWNLOADS_PER_RANGE, _LAKE_BUCKETS)
        name_bucket = pmod(xxhash64("FileName"), lit(_REGISTRY_BUCKETS))
        return cls(
            warehouse,
            name,
            PartitionedTable(
                versions, LAKE_SCHEMA, "Piece", id_bucket, metadata.get("rows", {})
            ),
            KeyedRows.of(
                versions,
                file_schema,
                "FileName",
                name_bucket,
                metadata.get("register", {}),
            ),
            KeyedRows.of(
                versions, file_schema, "FileID", id_bucket, metadata.get("refused", {})
            ),
        )

    def ingest(self, batch: DataFrame) -> None:
        """Ingest a batch of downloads, overwriting only the lake partitions that contain a superseded download."""
        files = checkpoint(batch.select("FileID", "FileName"))
        registered_files = self.register.lookup(files).withColumnRenamed(
            "FileID", "HeldFileID"
        )
        candidates = latest_downloads(files).join(registered_files, "FileName", "left")
        accepted = checkpoint(
            candidates.filter("HeldFileID IS NULL OR FileID > HeldFileID")
        )

        superseded_ids = accepted.filter("HeldFileID IS NOT NULL").selectExpr(
            "HeldFileID AS FileID"
        )
        if stale_partitions := self.rows.partitions_of(superseded_ids):
            retained_rows = join_lookup(
                self.rows.read(stale_partitions),
                superseded_ids,
                ["FileID"],
                "left_anti",
            )
            self.rows = self.rows.replaced(stale_partitions, retained_rows)

        def write_outputs(valid_df: DataFrame, rejected_df: DataFrame) -> None:
            self.rows, self.refused = self.rows.appended(
                materialize(valid_df)
            ), self.refused.upserted(materialize(rejected_df))

        latest_files = accepted.select("FileName", "FileID")
        ingest_lines(
            download_lines(batch, latest_files), refused_files(files), write_outputs
        )
        self.register = self.register.upserted(latest_files)
        self.publish()

    def publish(self) -> None:
        """Commit the rows, registry and rejected files atomically."""
        view = f"SELECT {', '.join(LAKE_SCHEMA.names)} FROM {{rows}}"
        metadata = {
            "rows": self.rows.folders,
            "register": self.register.folders,
            "refused": self.refused.folders,
        }
        self.warehouse.commit(
            self.name, LAKE_SCHEMA, self.rows.paths(), view, **metadata
        )

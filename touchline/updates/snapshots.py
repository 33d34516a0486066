"""Track the source match snapshot of each derived table so that reloads are detected."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from touchline.operators.sizing import partitions_for_row_count
from touchline.sources.partitioned import KeyedRows, id_range_bucket
from touchline.sources.warehouse import Warehouse

# Matches are bucketed by ranges of at least this many consecutive IDs. Ranges grow to keep the bucket count bounded.
RANGE_IDS = 10_000
_MIN_PIECES, _MAX_PIECES = 16, 8192


class SnapshotChangedError(RuntimeError):
    """Raised when an open table has been rebuilt from a different snapshot."""


class SnapshotTable(ABC):
    """Base class for tables loaded from a match snapshot and then updated incrementally.

    Opening the table resumes from its last commit if the snapshot's rows are unchanged. If they have changed, or a
    full refresh has replaced the table, it is reloaded under a new `load_id`: the new snapshot supersedes the
    previous one and any updates applied to it.
    """

    def __init__(self, warehouse: Warehouse, matches: DataFrame, name: str):
        self.warehouse, self.name = warehouse, name
        self._snapshot = _compute_fingerprint(matches)
        metadata = warehouse.notes(name)
        if metadata.get("snapshot") == self._snapshot:
            self.load_id = metadata["load_id"]
        else:
            self.load_id = uuid.uuid4().hex
            self._load(matches)

    def read(self) -> DataFrame:
        """Read the published table from the warehouse by name."""
        return self.warehouse.read(self.name)

    @abstractmethod
    def _load(self, matches: DataFrame) -> None:
        """Build and commit the initial table from the snapshot, with no updates applied."""

    def _notes(self) -> dict:
        """Return the metadata of the last commit."""
        metadata = self.warehouse.notes(self.name)
        if metadata.get("load_id") != self.load_id:
            raise SnapshotChangedError(
                f"{self.name} has been reloaded. Open it again with the matches it has now."
            )
        return metadata

    def _commit(
        self, schema: StructType, folders: list[str], view: str, **notes: object
    ) -> None:
        """Call `Warehouse.commit`, adding the snapshot fingerprint and load ID to the commit metadata."""
        self.warehouse.commit(
            self.name,
            schema,
            folders,
            view,
            snapshot=self._snapshot,
            load_id=self.load_id,
            **notes,
        )

    def _by_match(
        self, schema: StructType, folders: dict, upserts: int = 0
    ) -> KeyedRows:
        """Return this table's bucketed storage, keyed by MatchID and sized for the snapshot plus `upserts` rows."""
        range_size = self._snapshot["range_ids"]
        num_buckets = self._snapshot["pieces"]
        # Size for full bucket capacity (twice the snapshot's row count), since rows are wide and buckets are skewed.
        num_partitions = partitions_for_row_count(
            self.warehouse.spark, num_buckets * range_size + upserts
        )
        bucket_expr = id_range_bucket("MatchID", range_size, num_buckets)
        return KeyedRows.of(
            self.warehouse.versions(self.name),
            schema,
            "MatchID",
            bucket_expr,
            folders,
            num_partitions,
        )


def _compute_fingerprint(matches: DataFrame) -> dict:
    """Compute an order-independent checksum and a bucket layout for the row count, in one scan with no shuffle."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    row_hash = xxhash64(
        *matches.columns, *[col(name).isNull() for name in matches.columns]
    )
    row_count, checksum = matches.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    range_size = max(RANGE_IDS, 2 * row_count // _MAX_PIECES)
    return {
        "checksum": str(checksum),
        "range_ids": range_size,
        "pieces": max(_MIN_PIECES, 2 * row_count // range_size),
    }

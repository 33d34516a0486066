"""The stored match table, kept current by merging updates into it."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from touchline.operators.id_sets import build_id_set, filter_by_id_set
from touchline.operators.sizing import (
    estimate_partitions,
    repartition_if_needed,
    partitions_for_row_count,
)
from touchline.operators.skew import fits_broadcast
from touchline.operators.versions import get_latest_updates
from touchline.schema import MATCH_COLUMNS, MATCH_SCHEMA
from touchline.sources.partitioned import KeyedRows
from touchline.sources.storage import checkpoint
from touchline.sources.warehouse import Warehouse, cluster_by_partition
from touchline.updates.snapshots import SnapshotTable

_STORED_SCHEMA = StructType(
    [
        *MATCH_SCHEMA,
        StructField("LastUpdateID", LongType()),
        StructField("LastPublishedAt", TimestampNTZType()),
        StructField("ChangeType", StringType()),
        StructField("Withdrawn", BooleanType()),
    ]
)
_MATCH_STRUCT_EXPR = f"struct({', '.join(MATCH_COLUMNS)})"


class MatchTable(SnapshotTable):
    """One row per non-withdrawn match, with its last update and the resulting `ChangeType`.

    Withdrawn matches are soft-deleted: they stay in storage but are hidden from readers, so duplicate and
    out-of-order updates can still be detected and ignored.
    """

    def __init__(
        self, warehouse: Warehouse, matches: DataFrame, name: str = "current_matches"
    ):
        super().__init__(warehouse, matches.select(*MATCH_COLUMNS), name)

    def merge(self, updates: DataFrame) -> None:
        """Upsert and soft-delete matches, reading only the affected ID ranges and writing only the affected rows."""
        metadata = self._notes()
        latest_updates = checkpoint(get_latest_updates(updates))
        upsert_count = metadata.get("upserts", 0)
        batch_size = latest_updates.count()
        table = self._by_match(
            _STORED_SCHEMA, metadata["matches"], upsert_count + batch_size
        )
        existing = table.lookup(latest_updates).selectExpr(
            "MatchID",
            "LastPublishedAt",
            "LastUpdateID",
            f"if(Withdrawn, NULL, {_MATCH_STRUCT_EXPR}) AS Replaced",
        )
        change_type = f"""
            CASE WHEN Withdrawn THEN 'withdrawn'
                 WHEN Replaced IS NULL THEN 'inserted'
                 WHEN Replaced = {_MATCH_STRUCT_EXPR} THEN 'unchanged'
                 ELSE 'updated' END AS ChangeType
        """
        version_exprs = ("UpdateID AS LastUpdateID", "PublishedAt AS LastPublishedAt")
        num_partitions = partitions_for_row_count(
            latest_updates.sparkSession, batch_size
        )
        accepted_updates = checkpoint(
            repartition_if_needed(latest_updates, num_partitions, "MatchID")
            .join(
                repartition_if_needed(existing, num_partitions, "MatchID"),
                "MatchID",
                "left",
            )
            .filter(
                "LastUpdateID IS NULL OR (PublishedAt, UpdateID) > (LastPublishedAt, LastUpdateID)"
            )
            .selectExpr(*MATCH_COLUMNS, *version_exprs, change_type, "Withdrawn")
        )
        if accepted_count := accepted_updates.count():
            self._publish(
                table.upserted(accepted_updates), upsert_count + accepted_count
            )

    def _load(self, matches: DataFrame) -> None:
        table = self._by_match(_STORED_SCHEMA, {})
        baseline = (
            table.in_pieces(matches)
            .distinct()
            .selectExpr(
                "*",
                "bigint(NULL) AS LastUpdateID",
                "cast(NULL AS timestamp_ntz) AS LastPublishedAt",
                "'unchanged' AS ChangeType",
                "false AS Withdrawn",
            )
        )
        self._publish(table.loaded(baseline))

    def _publish(self, table: KeyedRows, upsert_count: int = 0) -> None:
        view = table.view(
            [name for name in _STORED_SCHEMA.names if name != "Withdrawn"],
            "NOT Withdrawn",
            upsert_count,
        )
        self._commit(
            table.schema,
            table.paths(),
            view,
            matches=table.folders,
            upserts=upsert_count,
        )


def current_matches(
    matches: DataFrame, updates: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Replace all snapshot rows of each updated match with its latest update, preserving duplicates of other matches.

    If `partition_by` is set, the result is clustered by that column, ready to overwrite the partitioned source table.
    """
    latest_updates = checkpoint(get_latest_updates(updates))
    updated_ids = build_id_set(latest_updates, "MatchID")
    can_broadcast = fits_broadcast(updated_ids)
    unaffected_matches = filter_by_id_set(
        matches,
        "MatchID",
        updated_ids,
        listed=False,
        tasks=None if can_broadcast else estimate_partitions(matches),
    )
    new_versions = latest_updates.filter("NOT Withdrawn").select(*MATCH_COLUMNS)
    if partition_by and can_broadcast:
        return unaffected_matches.unionByName(
            cluster_by_partition(new_versions, partition_by)
        )
    merged = unaffected_matches.unionByName(new_versions)
    return cluster_by_partition(merged, partition_by) if partition_by else merged

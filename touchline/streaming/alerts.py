"""Alerts on updates that change or remove a final score already stored in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when
from pyspark.sql.types import StructType

from touchline.functions.scores import result_by_goals
from touchline.operators.matches import filter_not_null
from touchline.operators.skew import join_lookup
from touchline.schema import GOAL_COLUMNS
from touchline.sources.partitioned import KeyedRows, PartitionedTable
from touchline.sources.storage import checkpoint
from touchline.sources.warehouse import Warehouse
from touchline.streaming.messages import (
    partitioned_by_received_month,
    deduplicate_updates,
)
from touchline.updates.snapshots import SnapshotTable

_OLD_GOALS = ("OldHomeGoals", "OldAwayGoals")
_NEW_GOALS = ("NewHomeGoals", "NewAwayGoals")
_STORED_SCHEMA = """
    UpdateID bigint, MatchID bigint, PublishedAt timestamp_ntz, Alert string,
    OldHomeGoals bigint, OldAwayGoals bigint, NewHomeGoals bigint, NewAwayGoals bigint, ReceivedAt timestamp_ntz
"""


class ScoreAlerts(SnapshotTable):
    """One alert per score change or removal. A new snapshot replaces the baseline scores and keeps existing alerts."""

    def __init__(
        self, warehouse: Warehouse, matches: DataFrame, name: str = "score_alerts"
    ):
        scores = (
            filter_not_null(matches, *GOAL_COLUMNS)
            .select("MatchID", *GOAL_COLUMNS)
            .toDF("MatchID", *_OLD_GOALS)
        )
        self._score_schema = scores.schema
        super().__init__(warehouse, scores, name)

    def check(self, updates: DataFrame) -> None:
        """Append a batch's alerts, skipping duplicates. Only reads the scores in the batch's MatchID ranges."""
        metadata = self._notes()
        scores = self._by_match(self._score_schema, metadata["scores"])
        alerts = self._alerts(metadata)
        score_updates = updates.select(
            "UpdateID",
            "MatchID",
            "PublishedAt",
            "ReceivedAt",
            "Withdrawn",
            *GOAL_COLUMNS,
        )
        new_scores = checkpoint(
            score_updates.withColumnsRenamed(dict(zip(GOAL_COLUMNS, _NEW_GOALS)))
        )

        old_result = result_by_goals(*_OLD_GOALS)
        new_result = result_by_goals(*_NEW_GOALS)
        alert_type = (
            when(col("Withdrawn"), "withdrawn")
            .when(new_result.isNull(), "score_removed")
            .when(new_result != old_result, "result_changed")
            .when(array(*_NEW_GOALS) != array(*_OLD_GOALS), "score_changed")
        )
        joined_scores = join_lookup(
            new_scores, checkpoint(scores.lookup(new_scores)), ["MatchID"]
        )
        batch_alerts = (
            joined_scores.withColumn("Alert", alert_type)
            .filter("Alert IS NOT NULL")
            .select(alerts.schema.names)
        )
        self._publish(
            alerts.appended(deduplicate_updates(batch_alerts, alerts)), scores
        )

    def _load(self, matches: DataFrame) -> None:
        scores = self._by_match(self._score_schema, {}).loaded(matches.distinct())
        self._publish(self._alerts(self.warehouse.notes(self.name)), scores)

    def _alerts(self, metadata: dict) -> PartitionedTable:
        schema = StructType.fromDDL(_STORED_SCHEMA)
        return partitioned_by_received_month(
            self.warehouse.versions(self.name), schema, metadata.get("alerts", {})
        )

    def _publish(self, alerts: PartitionedTable, scores: KeyedRows) -> None:
        view = f"SELECT {', '.join(name for name in alerts.schema.names if name != 'ReceivedAt')} FROM {{rows}}"
        self._commit(
            alerts.schema,
            alerts.paths(),
            view,
            alerts=alerts.folders,
            scores=scores.folders,
        )

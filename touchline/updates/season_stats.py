"""Incrementally maintained season statistics, and a preview of the changes from pending updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from touchline.functions.seasons import season_dates, season_partition
from touchline.operators.matches import get_source_columns
from touchline.operators.skew import join_lookup
from touchline.operators.totals import (
    SUM_COLUMNS,
    TOTAL_COLUMNS,
    TOTALS_INPUT_COLUMNS,
    rollup_aggregates,
    team_totals,
)
from touchline.operators.versions import get_latest_updates
from touchline.plans.transform import STATS_TABLE
from touchline.sources.partitioned import KeyedRows, PartitionedTable
from touchline.sources.storage import checkpoint
from touchline.sources.warehouse import Warehouse
from touchline.updates.snapshots import SnapshotTable

_KEY_COLUMNS = ("Season", "Team")
_MATCH_FACT_COLUMNS = ("MatchID", *get_source_columns("Season", *TOTALS_INPUT_COLUMNS))

# Stored with the totals to detect when a sum has no non-null inputs left, or a team has no matches left.
_COUNT_COLUMNS = ("Appearances", *(f"{total}Values" for total in SUM_COLUMNS))


class SeasonStatsTable(SnapshotTable):
    """Published season statistics, kept identical to a full rebuild from the snapshot and subsequent updates.

    Each update retracts the match's previous contribution and adds the new version, so no season is recomputed.
    To support this, the last applied version of each match and its row count (`Copies`) are stored as separate state.
    """

    def __init__(
        self, warehouse: Warehouse, matches: DataFrame, name: str = STATS_TABLE
    ):
        facts = matches.select(*_MATCH_FACT_COLUMNS)
        self._counted_schema = _to_baseline_records(facts).schema
        self._totals_schema = _finalize_totals(
            _compute_partial_totals(_to_baseline_records(facts))
        ).schema
        super().__init__(warehouse, facts, name)

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, reading only the affected ID ranges and rewriting only the affected seasons.

        Updates that are no newer than the last applied version are ignored, so the operation is idempotent.
        """
        metadata = self._notes()
        match_state = self._by_match(self._counted_schema, metadata["counted"])
        totals = self._totals(metadata["totals"])
        versions = updates.selectExpr(
            *_MATCH_FACT_COLUMNS,
            "if(Withdrawn, 0L, 1L) AS Copies",
            "PublishedAt",
            "UpdateID",
        )
        latest_updates = checkpoint(get_latest_updates(versions))
        existing = match_state.lookup(latest_updates).selectExpr(
            "MatchID", "struct(*) AS Counted"
        )
        is_newer = "Counted.UpdateID IS NULL OR (PublishedAt, UpdateID) > (Counted.PublishedAt, Counted.UpdateID)"
        accepted_updates = checkpoint(
            latest_updates.join(existing, "MatchID", "left").filter(is_newer)
        )
        if accepted_updates.isEmpty():
            return

        new_versions = accepted_updates.drop("Counted")
        retractions = accepted_updates.select("Counted.*").withColumn(
            "Copies", -col("Copies")
        )
        deltas = checkpoint(
            _compute_partial_totals(
                new_versions.unionByName(retractions).filter("Copies != 0")
            )
        )
        affected_partitions = totals.partitions_of(deltas)
        updated_totals = _finalize_totals(
            totals.read(affected_partitions).select(deltas.columns).unionByName(deltas)
        )
        self._publish(
            totals.replaced(affected_partitions, updated_totals),
            match_state.upserted(new_versions),
        )

    def _load(self, matches: DataFrame) -> None:
        empty_state = self._by_match(self._counted_schema, {})
        match_state = empty_state.loaded(
            _to_baseline_records(empty_state.in_pieces(matches))
        )
        self._publish(
            self._totals({}).replaced(
                [], _finalize_totals(_compute_partial_totals(match_state.read()))
            ),
            match_state,
        )

    def _totals(self, folders: dict) -> PartitionedTable:
        table_versions = self.warehouse.versions(self.name)
        return PartitionedTable(
            table_versions,
            self._totals_schema,
            "SeasonPartition",
            season_partition(),
            folders,
        )

    def _publish(self, totals: PartitionedTable, match_state: KeyedRows) -> None:
        view = f"SELECT {', '.join(name for name in totals.schema.names if name not in _COUNT_COLUMNS)} FROM {{rows}}"
        self._commit(
            totals.schema,
            totals.paths(),
            view,
            totals=totals.folders,
            counted=match_state.folders,
        )


def _to_baseline_records(facts: DataFrame) -> DataFrame:
    matches = facts.groupBy(*facts.columns).agg(count("*").alias("Copies"))
    return matches.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS PublishedAt", "bigint(NULL) AS UpdateID"
    )


def _compute_partial_totals(matches: DataFrame) -> DataFrame:
    """Compute partial totals and counts, weighting each match by `Copies`, which is negative for retractions."""
    non_null_counts = [
        expr(f"count({column}) AS {total}Values")
        for total, column in SUM_COLUMNS.items()
    ]
    totals = team_totals(
        matches,
        [*_KEY_COLUMNS, "Copies"],
        extras=[count("*").alias("Appearances"), *non_null_counts],
    )
    return totals.selectExpr(
        *_KEY_COLUMNS,
        *[
            f"Copies * {metric} AS {metric}"
            for metric in (*TOTAL_COLUMNS, *_COUNT_COLUMNS)
        ],
    )


def _finalize_totals(partial_totals: DataFrame) -> DataFrame:
    combined = (
        partial_totals.groupBy(*_KEY_COLUMNS)
        .agg(*rollup_aggregates([*TOTAL_COLUMNS, *_COUNT_COLUMNS]))
        .filter("Appearances > 0")
    )
    nullable_sums = {
        total: expr(f"if({total}Values > 0, {total}, NULL)") for total in SUM_COLUMNS
    }
    return combined.withColumns(nullable_sums | season_dates())


def compute_pending_changes(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the team seasons that the updates will add, remove or change, with their old and new metrics.

    Both states are computed in a single aggregation by tagging each match row with the states it belongs to.
    """
    metric_columns = {
        "Matches": "TotalMatch",
        "Goals": "TotalGoals",
        "Wins": "TotalWins",
        "Losses": "TotalLosses",
        "Draws": "TotalDraw",
    }
    updated_ids = updates.select("MatchID").distinct().withColumn("OnlyIn", lit("Old"))
    new_versions = (
        get_latest_updates(updates)
        .filter("NOT Withdrawn")
        .selectExpr(*_MATCH_FACT_COLUMNS, "'New' AS OnlyIn")
    )
    tagged_matches = join_lookup(
        matches.selectExpr(*_MATCH_FACT_COLUMNS), updated_ids, ["MatchID"], "left"
    ).unionByName(new_versions)

    agg_exprs = [
        expr(
            f"sum({total}) FILTER (WHERE coalesce(OnlyIn, '{state}') = '{state}') AS {state}{metric}"
        )
        for metric, total in metric_columns.items()
        for state in ("Old", "New")
    ]
    is_unchanged = " AND ".join(
        f"Old{metric} <=> New{metric}" for metric in metric_columns
    )
    change_type = "CASE WHEN OldMatches IS NULL THEN 'added' WHEN NewMatches IS NULL THEN 'removed' ELSE 'changed' END"
    changed_totals = (
        team_totals(tagged_matches, [*_KEY_COLUMNS, "OnlyIn"])
        .groupBy(*_KEY_COLUMNS)
        .agg(*agg_exprs)
        .filter(f"NOT ({is_unchanged})")
    )
    return changed_totals.selectExpr(
        *_KEY_COLUMNS, f"{change_type} AS ChangeType", "* EXCEPT (Season, Team)"
    )

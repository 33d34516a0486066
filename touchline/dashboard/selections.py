"""Apply the dashboard's season and team filters to the season statistics.

In a filter, a null or empty list matches everything, null entries match nothing, and duplicate entries
are ignored. Names must match exactly.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, struct

from touchline.dashboard.views import shooting_accuracy
from touchline.operators.sizing import estimate_partitions
from touchline.operators.skew import join_lookup
from touchline.operators.totals import COUNT_COLUMNS, SUM_COLUMNS, rollup_aggregates
from touchline.sources.storage import checkpoint

DISPLAYED_TOTALS = (
    *COUNT_COLUMNS,
    *(total for total in SUM_COLUMNS if total != "TotalCorners"),
)


def filter_stats(
    stats: DataFrame, seasons: Collection[str] = (), teams: Collection[str] = ()
) -> DataFrame:
    """Filter statistics by season and team for use in any view. The predicates are pushed down to the table scan."""
    for column, values in (("Season", seasons), ("Team", teams)):
        if values:
            stats = stats.filter(col(column).isin(list(values)))
    return stats


def compute_selected_team_totals(stats: DataFrame, filters: DataFrame) -> DataFrame:
    """Return per-team totals over the selected seasons for each filter that specifies teams."""
    subtotals = _join_filters_to_subtotals(stats, filters.filter(size("Teams") > 0))
    totals = subtotals.groupBy("FilterID", "Team").agg(
        *rollup_aggregates(DISPLAYED_TOTALS)
    )
    return totals.withColumn("ShootingAccuracy", shooting_accuracy())


def compute_headline_totals(stats: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row of totals per filter. A filter that matches nothing gets zero counts and null sums."""
    subtotals = _join_filters_to_subtotals(stats, filters).unionByName(
        filters.select("FilterID"), allowMissingColumns=True
    )
    totals = subtotals.groupBy("FilterID").agg(*rollup_aggregates(DISPLAYED_TOTALS))
    return totals.fillna(0, COUNT_COLUMNS).withColumn(
        "ShootingAccuracy", shooting_accuracy()
    )


def _join_filters_to_subtotals(stats: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter to the cube subtotals it selects.

    On both sides of the join, a null Season or Team means "all values", so an unrestricted list produces one row
    instead of one per team. Subtotals for hot keys are broadcast to avoid shuffling their filter rows.
    """
    cube = stats.cube("Season", "Team").agg(
        expr(
            "(grouping(Season) = 1) = (Season IS NULL) AND (grouping(Team) = 1) = (Team IS NULL) AS Selectable"
        ),
        *rollup_aggregates(DISPLAYED_TOTALS),
    )
    exploded_filters = filters
    for array_column, column in (("Seasons", "Season"), ("Teams", "Team")):
        entries = f"if(size({array_column}) > 0, array_distinct(array_compact({array_column})), array(NULL))"
        exploded_filters = exploded_filters.withColumn(
            column, expr(f"explode({entries})")
        )
    # A struct key makes the join null-safe, because null fields compare as equal.
    join_key = struct("Season", "Team").alias("Cell")
    subtotals = checkpoint(
        cube.filter("Selectable").select(join_key, *DISPLAYED_TOTALS)
    )
    return join_lookup(
        exploded_filters.select("FilterID", "Team", join_key),
        subtotals,
        ["Cell"],
        tasks=estimate_partitions(exploded_filters),
    )

"""Dashboard views for outcomes, shooting and discipline, and their drill-downs.

Like the published statistics, the totals count every match row, including duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, grouping, try_divide

from touchline.functions.scores import own_outcome
from touchline.operators.matches import distinct_appearances
from touchline.operators.totals import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    rollup_aggregates,
    team_totals,
)
from touchline.schema import STATISTICS

_OWN_OUTCOMES = {"OwnWins": "W", "OwnLosses": "L"}


def shooting_accuracy() -> Column:
    """Return the ratio of shots on target to total shots, or null if there are no shots."""
    return try_divide("TotalShotOnTarget", "TotalTeamShot")


def _rollup_by_season(stats: DataFrame, total_columns: Sequence[str]) -> DataFrame:
    """Aggregate by team and season, adding a subtotal row per team flagged by AllSeasons."""
    grouped = stats.groupingSets([["Team", "Season"], ["Team"]], "Team", "Season")
    totals = grouped.agg(
        (grouping("Season") == 1).alias("AllSeasons"), *rollup_aggregates(total_columns)
    )
    return totals.select("Team", "AllSeasons", "Season", *total_columns)


def compute_stats_with_own_outcomes(matches: DataFrame) -> DataFrame:
    """Return totals per season and team, plus win and loss counts from the team's own perspective."""
    own_outcome_counts = [
        count_if(own_outcome() == outcome).alias(name)
        for name, outcome in _OWN_OUTCOMES.items()
    ]
    return team_totals(matches, ["Season", "Team"], extras=own_outcome_counts)


def build_outcomes_view(stats: DataFrame) -> DataFrame:
    """Return each team's published wins, losses and draws, plus OwnWins and OwnLosses if present in `stats`."""
    return _rollup_by_season(
        stats,
        [*COUNT_COLUMNS, *(name for name in _OWN_OUTCOMES if name in stats.columns)],
    )


def build_shooting_view(stats: DataFrame) -> DataFrame:
    """Return goals, shots, shots on target and shooting ratios from the season statistics.

    The ratios use each row's totals, so goals from matches without shot data can push conversion above 1.
    """
    totals = _rollup_by_season(
        stats, ["TotalGoals", "TotalTeamShot", "TotalShotOnTarget"]
    )
    conversion = try_divide("TotalGoals", "TotalTeamShot")
    return totals.withColumns(
        {"ShootingAccuracy": shooting_accuracy(), "ShotConversion": conversion}
    )


def build_discipline_view(stats: DataFrame) -> DataFrame:
    """Return each team's fouls and cards from the season statistics, by season and across all seasons."""
    return _rollup_by_season(
        stats, ["TotalMatch", "TotalFouls", "TotalYellowCard", "TotalRedCard"]
    )


def build_totals_cube(matches: DataFrame) -> DataFrame:
    """Build a cube of totals over league, season and team, including all subtotals.

    Grouping flags distinguish a rolled-up dimension from a null in the data. Matches are pre-aggregated to the
    finest grain, so the cube's eightfold expansion does not apply to the raw match rows.
    """
    flags = {"League": "AllLeagues", "Season": "AllSeasons", "Team": "AllTeams"}
    flag_columns = [
        (grouping(dimension) == 1).alias(flag) for dimension, flag in flags.items()
    ]
    cube = (
        team_totals(matches, list(flags))
        .cube(*flags)
        .agg(*flag_columns, *rollup_aggregates())
    )
    return cube.select(*flags.values(), *flags, *TOTAL_COLUMNS)


def compute_period_totals(
    matches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each team's totals over an inclusive date range. The filter prunes partitions of the match table."""
    return team_totals(
        matches.filter(col("Date").between(start_date, end_date)), ["Team"]
    )


def build_match_log(matches: DataFrame) -> DataFrame:
    """Return two rows per distinct match, one from each team's perspective."""
    base_columns = (
        "MatchID",
        "Side",
        "League",
        "Season",
        "Date",
        "Team",
        "Opponent",
        "GoalsFor",
        "GoalsAgainst",
    )
    team_rows = distinct_appearances(
        matches, *base_columns, "FullTimeResult", *STATISTICS
    )
    return team_rows.select(*base_columns, own_outcome().alias("Outcome"), *STATISTICS)

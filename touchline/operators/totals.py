"""Team-level aggregations for the dashboard."""

from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from touchline.functions.scores import AWAY_WIN, DRAW, HOME_WIN, own_outcome
from touchline.functions.seasons import season_dates
from touchline.operators.matches import appearances

# Maps each published sum column to its source appearance column.
SUM_COLUMNS = {
    "TotalGoals": "GoalsFor",
    "TotalTeamShot": "Shots",
    "TotalShotOnTarget": "ShotsOnTarget",
    "TotalCorners": "Corners",
    "TotalFouls": "Fouls",
    "TotalYellowCard": "YellowCards",
    "TotalRedCard": "RedCards",
}
COUNT_COLUMNS = ("TotalMatch", "TotalWins", "TotalLosses", "TotalDraw")

# Output columns in published order, and the appearance columns required to compute them.
TOTAL_COLUMNS = ("TotalGoals", *COUNT_COLUMNS, *list(SUM_COLUMNS)[1:])
TOTALS_INPUT_COLUMNS = ("Team", "Side", "FullTimeResult", *SUM_COLUMNS.values())


class Outcomes(Enum):
    """Controls how TotalWins and TotalLosses are counted."""

    RESULT_CODE = "result_code"
    """Count home wins as wins and away wins as losses, regardless of the team's side. Used by the published table."""

    PERSPECTIVE = "perspective"
    """Count wins and losses from the team's own perspective."""


def _total_aggregates(outcome_mode: Outcomes) -> list[Column]:
    """Build the aggregate expressions over appearances. Sums are null if all inputs are null; counts are never null."""
    if outcome_mode is Outcomes.PERSPECTIVE:
        outcome = own_outcome()
        win_code = "W"
        loss_code = "L"
    else:
        outcome = col("FullTimeResult")
        win_code = HOME_WIN
        loss_code = AWAY_WIN
    aggregates = {
        "TotalMatch": count("Team"),
        "TotalWins": count_if(outcome == win_code),
        "TotalLosses": count_if(outcome == loss_code),
        "TotalDraw": count_if(outcome == DRAW),
        **{
            total_col: F.sum(source_col)
            for total_col, source_col in SUM_COLUMNS.items()
        },
    }
    return [aggregates[total_col].alias(total_col) for total_col in TOTAL_COLUMNS]


def rollup_aggregates(total_cols: Iterable[str] = TOTAL_COLUMNS) -> list[Column]:
    """Build expressions that roll totals up to a coarser grain, preserving column names."""
    return [expr(f"sum({total_col}) AS {total_col}") for total_col in total_cols]


def team_totals(
    matches: DataFrame,
    group_cols: Sequence[str],
    outcome_mode: Outcomes = Outcomes.RESULT_CODE,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate home and away appearances by `group_cols`, without deduplicating match rows.

    `extras` holds additional aggregate expressions over the same appearances.

    Requires one scan and one shuffle. Map-side partial aggregation prevents shuffle skew when a team
    appears in a large share of the matches.
    """
    team_appearances = appearances(
        matches, *dict.fromkeys([*group_cols, *TOTALS_INPUT_COLUMNS])
    )
    return team_appearances.groupBy(*group_cols).agg(
        *_total_aggregates(outcome_mode), *extras
    )


def season_stats(
    matches: DataFrame, outcome_mode: Outcomes = Outcomes.RESULT_CODE
) -> DataFrame:
    """Return combined home and away totals per Season and Team, with the season's nominal dates."""
    return team_totals(matches, ["Season", "Team"], outcome_mode).withColumns(
        season_dates()
    )

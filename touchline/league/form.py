"""Team form and streaks, computed from played matches with a date across all leagues and seasons."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.scores import goal_margin, points
from touchline.operators.matches import appearances, filter_not_null, is_played
from touchline.operators.ordered import OrderedRows

FORM_MATCHES = 5


def _build_team_histories(matches: DataFrame) -> OrderedRows:
    played = filter_not_null(matches, "Date").filter(is_played())
    team_matches = appearances(
        played, "MatchID", "Team", "Date", "GoalsFor", "GoalsAgainst"
    )
    return OrderedRows.of(team_matches, ["Team"], ["Date", "MatchID"])


def compute_pre_match_form(
    matches: DataFrame, form_matches: int = FORM_MATCHES
) -> DataFrame:
    """For each team and match, compute rest days and the points and goals from the previous `form_matches` matches."""

    def build_form_columns(team_window: WindowSpec) -> dict[str, Column]:
        form_window = team_window.rowsBetween(-form_matches, -1)
        return {
            "FormMatches": count("*").over(form_window),
            "FormPoints": zeroifnull(F.sum(points()).over(form_window)),
            "FormGoalsFor": zeroifnull(F.sum("GoalsFor").over(form_window)),
            "FormGoalsAgainst": zeroifnull(F.sum("GoalsAgainst").over(form_window)),
            "RestDays": datediff("Date", lag("Date").over(team_window)).cast("long"),
        }

    team_form = (
        _build_team_histories(matches)
        .with_nearby(form_matches, build_form_columns)
        .rows
    )
    return team_form.select(
        "MatchID",
        "Team",
        "Date",
        "FormMatches",
        "FormPoints",
        "FormGoalsFor",
        "FormGoalsAgainst",
        "RestDays",
    )


def find_longest_streaks(matches: DataFrame) -> DataFrame:
    """Find each team's longest winning, unbeaten, losing and clean-sheet streaks. Ties go to the earliest streak.

    Uses gaps-and-islands grouping: matches in the same streak share the same running count of interruptions.
    """
    margin = goal_margin()
    conditions = {
        "win": margin > 0,
        "unbeaten": margin >= 0,
        "loss": margin < 0,
        "clean_sheet": col("GoalsAgainst") == 0,
    }
    interruptions = {
        kind: (~condition).cast("int") for kind, condition in conditions.items()
    }
    running_totals = _build_team_histories(matches).with_running_totals(
        Number=lit(1), **interruptions
    )
    return running_totals.summarised(
        lambda df: _aggregate_longest_streaks(df, conditions)
    )


def _aggregate_longest_streaks(
    running_totals: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    # Unlike an unpivot, `inline` preserves the partitioning by team, so grouping into streaks needs no extra shuffle.
    streak_keys = [
        struct(
            lit(kind).alias("Kind"), when(condition, col(kind)).alias("Interruptions")
        )
        for kind, condition in conditions.items()
    ]
    streaks = (
        running_totals.select(
            "Team", "Number", "Date", "MatchID", inline(array(*streak_keys))
        )
        .filter("Interruptions IS NOT NULL")
        .groupBy("Team", "Kind", "Interruptions")
        .agg(
            count("*").alias("StreakLength"),
            min_by("MatchID", "Number").alias("FirstMatchID"),
            F.min("Date").alias("FirstDate"),
            F.max("Date").alias("LastDate"),
        )
    )
    streak = struct("StreakLength", "FirstMatchID", "FirstDate", "LastDate")
    longest_streak = max_by(streak, struct("StreakLength", -col("Interruptions")))
    return (
        streaks.groupBy("Team", "Kind")
        .agg(longest_streak.alias("Longest"))
        .select("Team", "Kind", "Longest.*")
    )

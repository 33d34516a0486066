"""Column expressions for match results, league points and recorded statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, when

from touchline.schema import AWAY, HOME, UNKNOWN

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1

# FullTimeResult codes.
HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"


def null_if_unrecorded(statistic: str) -> Column:
    """Replace the "not recorded" sentinel with null so that aggregates skip it."""
    return nullif(statistic, lit(UNKNOWN))


def goal_margin() -> Column:
    """Return goals scored minus goals conceded in an appearance."""
    return col("GoalsFor") - col("GoalsAgainst")


def points() -> Column:
    """Return the league points a team earned in a played match."""
    margin = goal_margin()
    return (
        when(margin > 0, POINTS_FOR_WIN).when(margin == 0, POINTS_FOR_DRAW).otherwise(0)
    )


def result_by_goals(
    home_goals: str = HOME.goals, away_goals: str = AWAY.goals
) -> Column:
    """Return the result code derived from the score, or null if either side's goals are missing."""
    home, away = col(home_goals), col(away_goals)
    return (
        when(home > away, HOME_WIN).when(home < away, AWAY_WIN).when(home == away, DRAW)
    )


def own_outcome() -> Column:
    """Map FullTimeResult to `W`, `L` or `D` from the perspective of the row's Side. Unknown codes map to null."""
    result = col("FullTimeResult")
    is_home = col("Side") == HOME.name
    return (
        when(result == HOME_WIN, when(is_home, "W").otherwise("L"))
        .when(result == AWAY_WIN, when(is_home, "L").otherwise("W"))
        .when(result == DRAW, "D")
    )

"""Competition-level aggregates over played matches: home advantage, scorelines and kick-off slots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, weekday, when

from touchline.functions.scores import POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.functions.seasons import kickoff_hour
from touchline.operators.matches import filter_not_null, played_matches
from touchline.schema import AWAY, GOAL_COLUMNS, HOME, SIDES, UNKNOWN


def compute_home_advantage(matches: DataFrame) -> DataFrame:
    """Compare home and away results, goals and yellow cards per league and season.

    Card averages only include matches with card counts recorded for both teams.
    """
    yellow_card_columns = [side.statistic("YellowCards") for side in SIDES]
    home_goals, away_goals, home_yellows, away_yellows = map(
        col, (*GOAL_COLUMNS, *yellow_card_columns)
    )
    both_recorded = (home_yellows != UNKNOWN) & (away_yellows != UNKNOWN)
    home_wins = count_if(home_goals > away_goals)
    draws = count_if(home_goals == away_goals)
    away_wins = count_if(home_goals < away_goals)
    home_points, away_points = (
        POINTS_FOR_WIN * wins + POINTS_FOR_DRAW * draws
        for wins in (home_wins, away_wins)
    )
    return (
        played_matches(
            filter_not_null(matches, "League", "Season"),
            "League",
            "Season",
            *GOAL_COLUMNS,
            *yellow_card_columns
        )
        .groupBy("League", "Season")
        .agg(
            count("*").alias("Played"),
            home_wins.alias("HomeWins"),
            draws.alias("Draws"),
            away_wins.alias("AwayWins"),
            (home_points / (home_points + away_points)).alias("HomePointsShare"),
            avg(home_goals).alias("HomeGoalsPerMatch"),
            avg(away_goals).alias("AwayGoalsPerMatch"),
            avg(when(both_recorded, home_yellows)).alias("HomeYellowsPerMatch"),
            avg(when(both_recorded, away_yellows)).alias("AwayYellowsPerMatch"),
        )
    )


def count_scorelines(matches: DataFrame) -> DataFrame:
    """Count and rank final scores per league. The window functions run on one row per scoreline, not per match."""
    scoreline_counts = (
        played_matches(matches, "League", *GOAL_COLUMNS)
        .groupBy(
            "League",
            col(HOME.goals).alias("HomeGoals"),
            col(AWAY.goals).alias("AwayGoals"),
        )
        .agg(count("*").alias("Played"))
    )
    league_window = Window.partitionBy("League")
    share = col("Played") / F.sum("Played").over(league_window)
    rank = F.rank().over(league_window.orderBy(desc("Played")))
    return scoreline_counts.withColumns({"Share": share, "Place": rank.cast("long")})


def aggregate_kickoff_slots(matches: DataFrame) -> DataFrame:
    """Aggregate matches, home wins and goals by season, weekday (Monday is 1) and hour (null if unparseable)."""
    home_goals, away_goals = map(col, GOAL_COLUMNS)
    return (
        played_matches(
            filter_not_null(matches, "Date"), "Season", "Date", "Time", *GOAL_COLUMNS
        )
        .groupBy(
            "Season",
            (weekday("Date") + 1).alias("DayOfWeek"),
            kickoff_hour().alias("KickoffHour"),
        )
        .agg(
            count("*").alias("Played"),
            count_if(home_goals > away_goals).alias("HomeWins"),
            avg(home_goals + away_goals).alias("GoalsPerMatch"),
        )
    )

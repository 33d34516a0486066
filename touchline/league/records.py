"""Team records not covered by the published statistics: head-to-head, defence, comebacks and season trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, when, zeroifnull

from touchline.functions.scores import POINTS_FOR_WIN, goal_margin, points
from touchline.functions.seasons import start_year
from touchline.operators.matches import appearances, filter_not_null, played_appearances


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents. `TeamA` is the team whose name sorts first."""
    margin = goal_margin()
    return (
        played_appearances(
            matches, "Team", "Opponent", "Date", "GoalsFor", "GoalsAgainst"
        )
        .filter("Team < Opponent")
        .groupBy(col("Team").alias("TeamA"), col("Opponent").alias("TeamB"))
        .agg(
            count("*").alias("Meetings"),
            count_if(margin > 0).alias("WinsA"),
            count_if(margin == 0).alias("Draws"),
            count_if(margin < 0).alias("WinsB"),
            F.sum("GoalsFor").alias("GoalsA"),
            F.sum("GoalsAgainst").alias("GoalsB"),
            F.min("Date").alias("FirstDate"),
            F.max("Date").alias("LastDate"),
        )
    )


def compute_defence_totals(matches: DataFrame) -> DataFrame:
    """Compute defensive totals per season and team. Duplicate rows are counted to match the published statistics."""
    opponent_columns = {
        "ShotsFaced": "OpponentShots",
        "ShotsOnTargetFaced": "OpponentShotsOnTarget",
        "CornersFaced": "OpponentCorners",
        "FoulsSuffered": "OpponentFouls",
    }
    return (
        appearances(
            matches, "Season", "Team", "GoalsAgainst", *opponent_columns.values()
        )
        .groupBy("Season", "Team")
        .agg(
            F.sum("GoalsAgainst").alias("GoalsConceded"),
            count_if(col("GoalsAgainst") == 0).alias("CleanSheets"),
            *[F.sum(column).alias(alias) for alias, column in opponent_columns.items()],
        )
    )


def count_turnarounds(matches: DataFrame) -> DataFrame:
    """Count half-time leads held and comebacks per season and team. Null half-time goals are treated as 0."""
    half_time_margin = zeroifnull("HalfTimeFor") - zeroifnull("HalfTimeAgainst")
    led = half_time_margin > 0
    trailed = half_time_margin < 0
    won = goal_margin() > 0
    match_points = points()
    return (
        played_appearances(
            matches,
            "Season",
            "Team",
            "GoalsFor",
            "GoalsAgainst",
            "HalfTimeFor",
            "HalfTimeAgainst",
        )
        .groupBy("Season", "Team")
        .agg(
            count("*").alias("Played"),
            count_if(led).alias("Led"),
            count_if(led & won).alias("LedAndWon"),
            F.sum(when(led, POINTS_FOR_WIN - match_points).otherwise(0)).alias(
                "PointsDropped"
            ),
            count_if(trailed).alias("Trailed"),
            count_if(trailed & won).alias("TrailedAndWon"),
            F.sum(when(trailed, match_points).otherwise(0)).alias("PointsRescued"),
        )
    )


def compute_season_trends(matches: DataFrame) -> DataFrame:
    """Compute per-match averages for each team and regular season, alongside those from exactly one year earlier."""
    metrics = {
        "GoalsPerMatch": "GoalsFor",
        "ShotsPerMatch": "Shots",
        "FoulsPerMatch": "Fouls",
        "YellowCardsPerMatch": "YellowCards",
    }
    season_averages = (
        played_appearances(matches, "Season", "Team", *metrics.values())
        .groupBy("Season", "Team")
        .agg(
            count("*").alias("Played"),
            *[avg(column).alias(metric) for metric, column in metrics.items()],
        )
        .withColumn("Year", start_year())
    )
    prev_year_window = Window.partitionBy("Team").orderBy("Year").rangeBetween(-1, -1)
    prev_year_columns = {
        f"Previous{metric}": first(metric).over(prev_year_window) for metric in metrics
    }
    return (
        filter_not_null(season_averages, "Year")
        .withColumns(prev_year_columns)
        .drop("Year")
    )

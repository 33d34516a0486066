"""Forecast each team's points per match for the rest of its league season, as of New Year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
    year,
    zeroifnull,
)

from touchline.functions.scores import POINTS_FOR_WIN, goal_margin, points
from touchline.functions.seasons import start_year
from touchline.models.features import PRIOR_MATCHES
from touchline.models.moments import Moments
from touchline.operators.matches import filter_not_null, played_appearances
from touchline.sources.storage import checkpoint

FIRST_FORECAST_SEASON = 2015
MIN_MATCHES_PER_HALF = 3

_PRIOR_MEAN_POINTS = 1.37
_PAST_SEASONS = 2
_RIDGE_PENALTY = 0.05


def second_half_forecasts(
    matches: DataFrame, first_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Return EarlyRate, LateRate and PredictedRate for every team with enough matches before and after New Year.

    A linear model is trained on seasons that start before `first_season` and forecasts the rest. Its features are
    the team's points, goal margin and shot margin before New Year and in its previous seasons in that league.

    A match dated years after its season counts towards LateRate, but is excluded from features and labels:
    it could leak future data into a later forecast.
    """
    shot_columns = ("ShotsOnTarget", "OpponentShotsOnTarget")
    metrics = {
        "Points": points() - _PRIOR_MEAN_POINTS,
        "Goals": goal_margin(),
        "Shots": when(
            least(*shot_columns) >= 0, col(shot_columns[0]) - col(shot_columns[1])
        ),
    }
    year_offset = year("Date") - col("Year")
    appearances_df = played_appearances(
        filter_not_null(matches, "League", "Date"),
        "League",
        "Season",
        "Team",
        "Date",
        "GoalsFor",
        "GoalsAgainst",
        *shot_columns,
    )
    seasons = (
        filter_not_null(appearances_df.withColumn("Year", start_year()), "Year")
        .withColumns(
            {"Early": year_offset <= 0, "Timely": year_offset <= 1, "Taken": points()}
            | metrics
        )
        .groupBy("League", "Season", "Year", "Team")
        .agg(
            expr("least(count_if(Early), count_if(NOT Early)) AS MatchesPerHalf"),
            expr("avg(Taken) FILTER (WHERE Early) AS EarlyRate"),
            expr("avg(Taken) FILTER (WHERE NOT Early) AS LateRate"),
            expr("avg(Taken) FILTER (WHERE Timely AND NOT Early) AS Label"),
            *[
                expr(f"{_shrunk_mean_sql(metric, 'Early')} AS Early{metric}")
                for metric in metrics
            ],
            *[
                expr(f"{_shrunk_mean_sql(metric, 'Timely')} AS Season{metric}")
                for metric in metrics
            ],
        )
    )

    lookback = (
        Window.partitionBy("League", "Team")
        .orderBy("Year")
        .rangeBetween(-_PAST_SEASONS, -1)
    )
    seasons = seasons.withColumns(
        {
            f"Past{metric}": zeroifnull(avg(f"Season{metric}").over(lookback))
            for metric in metrics
        }
    )
    eligible = checkpoint(seasons.filter(col("MatchesPerHalf") >= MIN_MATCHES_PER_HALF))

    features = [period + metric for period in ("Early", "Past") for metric in metrics]
    train_moments = Moments.of(
        filter_not_null(eligible, "Label").filter(col("Year") < first_season),
        [*features, "Label"],
    )
    rate = coalesce(
        train_moments.regression(features, "Label", _RIDGE_PENALTY), "EarlyRate"
    )
    clipped_rate = least(greatest(rate, lit(0)), lit(POINTS_FOR_WIN))
    return eligible.filter(col("Year") >= first_season).select(
        "League",
        "Season",
        "Team",
        "EarlyRate",
        "LateRate",
        clipped_rate.alias("PredictedRate"),
    )


def _shrunk_mean_sql(metric: str, condition: str) -> str:
    """Build SQL for the mean of `metric` over the matches that meet `condition`, shrunk towards 0 for small samples."""
    values = f"if({condition}, {metric}, NULL)"
    return f"zeroifnull(sum({values})) / (count({values}) + {PRIOR_MATCHES})"

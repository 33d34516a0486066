"""Confidence intervals for team scoring rates."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    zeroifnull,
)

from touchline.operators.matches import filter_not_null, played_appearances

MIN_MATCHES = 5


def scoring_rate_intervals(matches: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute goals per match for each team season, with a percentile bootstrap interval.

    The variance and skewness of the bootstrap mean follow from those of the observed goals. The
    Cornish-Fisher expansion converts them to quantiles without resampling, so the result is deterministic
    and needs a single aggregation regardless of the number of matches.
    """
    goals = col("GoalsFor").cast("double")
    season_stats = (
        played_appearances(
            filter_not_null(matches, "Season"), "Season", "Team", "GoalsFor"
        )
        .groupBy("Season", "Team")
        .agg(
            count("*").alias("Played"),
            avg(goals).alias("GoalsPerMatch"),
            avg(goals * goals).alias("MeanSquare"),
            avg(goals * goals * goals).alias("MeanCube"),
            F.min(goals).alias("Fewest"),
            F.max(goals).alias("Most"),
        )
        .filter(col("Played") >= MIN_MATCHES)
    )
    tail = (1 - confidence) / 2
    bounds = [
        _bootstrap_mean_quantile(prob).alias(name)
        for name, prob in (("RateLow", tail), ("RateHigh", 1 - tail))
    ]
    return season_stats.select("Season", "Team", "Played", "GoalsPerMatch", *bounds)


def _bootstrap_mean_quantile(probability: float) -> Column:
    """Approximate a quantile of the bootstrap mean, as an integer goal total divided by matches played."""
    played = col("Played")
    mean = col("GoalsPerMatch")
    mean_square = col("MeanSquare")
    variance = greatest(mean_square - mean**2, lit(0.0))
    third_moment = col("MeanCube") - 3 * mean * mean_square + 2 * mean**3
    z = NormalDist().inv_cdf(probability)
    skewness_correction = (
        zeroifnull(try_divide(third_moment, variance)) * (z * z - 1) / 6
    )
    total = rint(played * mean + z * sqrt(played * variance) + skewness_correction)
    return least(greatest(total / played, "Fewest"), "Most")

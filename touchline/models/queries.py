"""Entry points that train and apply each model on the matches in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    intervals,
    match_forecasts,
    outliers,
    profiles,
    season_forecasts,
    shots,
)
from touchline.sources.tables import read_matches


def predict_match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict result probabilities for matches since August 2021, training on earlier matches."""
    return match_forecasts.forecast_results(read_matches(spark, data_dir))


def predict_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home and away goals for matches since August 2021, training on earlier matches."""
    return match_forecasts.forecast_goals(read_matches(spark, data_dir))


def forecast_second_half_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's points per match after New Year, for seasons since 2015-2016."""
    return season_forecasts.second_half_forecasts(read_matches(spark, data_dir))


def goals_from_shots_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual goals with the goals expected from its shots."""
    return shots.fit_goals_from_shots(read_matches(spark, data_dir))


def impute_missing_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shot counts for both sides of each match, with missing values imputed."""
    return shots.impute_shots(read_matches(spark, data_dir))


def goal_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goals per match for each team season, with a 95% confidence interval."""
    return intervals.scoring_rate_intervals(read_matches(spark, data_dir))


def similar_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team season, find the five seasons of other teams with the most similar statistics."""
    return profiles.find_similar_seasons(read_matches(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four playing styles."""
    return profiles.cluster_playing_styles(read_matches(spark, data_dir))


def unusual_match_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each match from its goals and statistics."""
    return outliers.score_outliers(read_matches(spark, data_dir))

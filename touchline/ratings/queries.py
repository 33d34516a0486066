"""Team rating queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.ratings import elo, strength
from touchline.sources.tables import read_matches


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team Elo ratings over each league's full match history."""
    return elo.elo_ratings(read_matches(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season based on its results and strength of schedule."""
    return strength.colley_ratings(read_matches(spark, data_dir))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted attack and defence strengths for each team, league and season."""
    return strength.attack_and_defence(read_matches(spark, data_dir))


def team_win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an all-time PageRank across leagues, giving more weight to wins over highly ranked teams."""
    return strength.win_graph_rank(read_matches(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each season's match graph, within which team ratings are comparable."""
    return strength.find_connected_teams(read_matches(spark, data_dir))

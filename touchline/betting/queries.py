"""Betting odds reports computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.betting import accuracy, prices, replays
from touchline.sources.tables import read_matches


def odds_implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's implied probabilities with the bookmaker margin removed."""
    return prices.compute_implied_probabilities(read_matches(spark, data_dir))


def best_price_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose best odds offer an arbitrage opportunity."""
    return prices.find_arbitrages(read_matches(spark, data_dir))


def odds_implied_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals per match implied by the bookmaker's over/under odds."""
    return prices.compute_implied_goals(read_matches(spark, data_dir))


def odds_accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookmaker margins and forecast accuracy by season."""
    return accuracy.compute_bookmaker_accuracy(read_matches(spark, data_dir))


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied probabilities with observed win rates, from favourites to long shots."""
    return accuracy.compute_calibration(read_matches(spark, data_dir))


def flat_stake_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative profit and drawdown per league for a flat stake on the same pick in every match."""
    return accuracy.compute_flat_stake_returns(read_matches(spark, data_dir))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual points with the expected points implied by the odds."""
    return accuracy.compute_expected_points(read_matches(spark, data_dir))


def season_replay_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probabilities of finishing first and last by simulating its season from the odds."""
    return replays.simulate_finish_probabilities(read_matches(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three biggest upsets per league and season."""
    return accuracy.find_upsets(read_matches(spark, data_dir))

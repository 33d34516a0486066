"""Dashboard datasets computed from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.dashboard import selections, sketches, views
from touchline.operators.totals import team_totals
from touchline.sources.tables import read_filters, read_matches
from touchline.sources.warehouse import Warehouse


def dashboard_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins, losses and draws, by season and across all seasons."""
    return views.build_outcomes_view(
        views.compute_stats_with_own_outcomes(read_matches(spark, data_dir))
    )


def dashboard_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals, shots and shooting accuracy, by season and across all seasons."""
    return views.build_shooting_view(_load_season_totals(spark, data_dir))


def dashboard_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's fouls and cards, by season and across all seasons."""
    return views.build_discipline_view(_load_season_totals(spark, data_dir))


def dashboard_filtered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-team totals for each saved filter that specifies teams."""
    return selections.compute_selected_team_totals(
        _load_season_totals(spark, data_dir), read_filters(spark, data_dir)
    )


def dashboard_filtered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline totals for each saved filter."""
    return selections.compute_headline_totals(
        _load_season_totals(spark, data_dir), read_filters(spark, data_dir)
    )


def dashboard_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals cube over league, season and team, and return the table."""
    return Warehouse.scratch(spark).replace(
        "dashboard_totals", views.build_totals_cube(read_matches(spark, data_dir))
    )


def date_range_team_stats(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 12, 1),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Return each team's totals over a date range, by default the winter of 2023-2024."""
    return views.compute_period_totals(
        read_matches(spark, data_dir), start_date, end_date
    )


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    return views.build_match_log(read_matches(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams and fixtures per season, per league and overall."""
    return sketches.estimate_distinct_counts(read_matches(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of match statistics and win odds per season."""
    return sketches.estimate_stat_quantiles(read_matches(spark, data_dir))


def _load_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_totals(read_matches(spark, data_dir), ["Season", "Team"])

"""Entry points that build the league reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.league import form, patterns, records, standings
from touchline.sources.tables import read_matches


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each league and season."""
    return standings.build_league_tables(read_matches(spark, data_dir))


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points and rank after every match of a season."""
    return standings.compute_table_progression(read_matches(spark, data_dir))


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams per season for goals, shots, corners, fouls and cards."""
    return standings.build_leaderboards(read_matches(spark, data_dir))


def league_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's league changes between consecutive seasons."""
    return standings.find_league_moves(read_matches(spark, data_dir))


def team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five-match form and rest days before every match."""
    return form.compute_pre_match_form(read_matches(spark, data_dir))


def team_longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and clean-sheet streaks."""
    return form.find_longest_streaks(read_matches(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams that have played each other."""
    return records.compute_head_to_head(read_matches(spark, data_dir))


def team_defence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals, shots and corners conceded, plus clean sheets, per season and team."""
    return records.compute_defence_totals(read_matches(spark, data_dir))


def half_time_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of half-time leads held and deficits overcome, per season and team."""
    return records.count_turnarounds(read_matches(spark, data_dir))


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's per-match scoring, shooting and discipline averages alongside the previous season's."""
    return records.compute_season_trends(read_matches(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home versus away performance per league and season."""
    return patterns.compute_home_advantage(read_matches(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each final score per league."""
    return patterns.count_scorelines(read_matches(spark, data_dir))


def kickoff_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts, average goals and home wins by season, weekday and kick-off hour."""
    return patterns.aggregate_kickoff_slots(read_matches(spark, data_dir))

"""Data quality checks over a data directory. Checks that write output use their own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.transform import publish_season_stats
from touchline.quality import (
    coverage,
    downloads,
    duplicates,
    identity,
    names,
    reconciliation,
    rules,
)
from touchline.sources.tables import (
    read_downloads,
    read_fixtures,
    read_matches,
    read_updates,
)
from touchline.sources.warehouse import Warehouse


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download is a CSV file and the latest version, along with any header schema drift."""
    return downloads.audit_files(read_downloads(spark, data_dir))


def source_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each download to expose type conflicts between files."""
    return downloads.infer_column_types(read_downloads(spark, data_dir))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed CSV lines to a quarantine directory and return them."""
    return Warehouse.scratch(spark).replace(
        "quarantined_lines", downloads.bad_lines(read_downloads(spark, data_dir))
    )


def source_download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches added, removed and changed by each new download of a file."""
    return downloads.diff_downloads(read_downloads(spark, data_dir))


def match_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches into valid and quarantine tables, and return the rule violations for each match."""
    return rules.rule_violations(
        rules.quarantine_matches(
            Warehouse.scratch(spark), read_matches(spark, data_dir)
        )
    )


def deduplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and re-entered records, write one row per match, and return the table."""
    return Warehouse.scratch(spark).replace(
        "unique_matches",
        duplicates.select_most_complete_records(read_matches(spark, data_dir)),
    )


def column_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of the goal, statistic and odds columns for each season."""
    return coverage.column_coverage(read_matches(spark, data_dir))


def season_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's match dates with the date range derived from its label."""
    return coverage.season_calendar(read_matches(spark, data_dir))


def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fixtures and surplus matches for each team, league and season."""
    return coverage.schedule_gaps(read_matches(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the canonical spelling of team names that differ only in case or spacing."""
    return names.find_name_variants(read_matches(spark, data_dir))


def team_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names within a league that differ by a single typo."""
    return names.find_similar_names(read_matches(spark, data_dir))


def club_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every team name in the matches and their updates to a club, including misspelled names."""
    return identity.resolve_club_identities(
        read_matches(spark, data_dir), read_updates(spark, data_dir)
    )


def local_club_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve team names to clubs in district league fixtures, where distinct clubs often have similar names."""
    return identity.resolve_club_identities(
        read_fixtures(spark, data_dir).withColumnRenamed("FixtureID", "MatchID")
    )


def club_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate season statistics across each club's name variants, counting wins from the club's perspective."""
    matches = read_matches(spark, data_dir)
    return identity.club_totals(
        matches,
        identity.resolve_club_identities(matches, read_updates(spark, data_dir)),
    )


def published_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the season statistics and reconcile the written table against the source match rows."""
    matches = read_matches(spark, data_dir)
    return reconciliation.reconcile(
        matches, publish_season_stats(Warehouse.scratch(spark), matches)
    )

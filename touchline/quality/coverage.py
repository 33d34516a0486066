"""Per-season completeness checks that distinguish missing data from low totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnan, when

from touchline.functions.seasons import season_dates
from touchline.operators.matches import (
    appearances,
    distinct_matches,
    filter_not_null,
    played_matches,
)
from touchline.operators.skew import join_lookup
from touchline.schema import (
    GOAL_COLUMNS,
    HALF_TIME_COLUMNS,
    ODDS_COLUMNS,
    STATISTIC_COLUMNS,
    UNKNOWN,
)
from touchline.sources.storage import checkpoint

NUMERIC_COLUMNS = (*GOAL_COLUMNS, *HALF_TIME_COLUMNS, *STATISTIC_COLUMNS, *ODDS_COLUMNS)


def column_coverage(matches: DataFrame) -> DataFrame:
    """Profile numeric columns per season: missing, sentinel and known counts, and min/max/mean of known values."""
    value = col("Value")
    unpivoted = matches.unpivot("Season", NUMERIC_COLUMNS, "ColumnName", "Value")
    return (
        unpivoted.withColumn("Known", when(~isnan(value) & (value != UNKNOWN), value))
        .groupBy("Season", "ColumnName")
        .agg(
            count("*").alias("RowCount"),
            count_if(value.isNull() | isnan(value)).alias("MissingCount"),
            count_if(value == UNKNOWN).alias("SentinelCount"),
            count("Known").alias("KnownCount"),
            F.min("Known").alias("Lowest"),
            F.max("Known").alias("Highest"),
            avg("Known").alias("Mean"),
        )
    )


def season_calendar(matches: DataFrame) -> DataFrame:
    """Compare the date range derived from each season's label with the dates of its distinct matches."""
    daily_counts = (
        distinct_matches(matches, "Season", "Date")
        .groupBy("Season", "Date")
        .agg(count("*").alias("Matches"))
    )
    return (
        daily_counts.withColumns(season_dates())
        .groupBy("Season", "SeasonStartDate", "SeasonEndDate")
        .agg(
            F.sum("Matches").alias("MatchCount"),
            F.min("Date").alias("FirstDate"),
            F.max("Date").alias("LastDate"),
            expr("sum(if(Date IS NULL, Matches, 0)) AS Undated"),
            expr("sum(if(Date < SeasonStartDate, Matches, 0)) AS BeforeStart"),
            expr("sum(if(Date > SeasonEndDate, Matches, 0)) AS AfterEnd"),
        )
    )


def schedule_gaps(matches: DataFrame) -> DataFrame:
    """Count each team's missing fixtures and extra matches per league season, assuming a double round-robin.

    Missing fixtures are derived from the league size without materializing the full schedule.
    """
    league_keys = ["League", "Season"]
    fixture_keys = [*league_keys, "HomeTeam", "AwayTeam"]
    fixtures = (
        played_matches(filter_not_null(matches, *league_keys), *fixture_keys)
        .groupBy(*fixture_keys)
        .agg(count("*").alias("Matches"))
    )
    team_fixture_counts = checkpoint(
        appearances(fixtures, *league_keys, "Team", "Matches")
        .groupBy(*league_keys, "Team")
        .agg(count("*").alias("PlayedFixtures"), F.sum("Matches").alias("Matches"))
    )
    league_sizes = team_fixture_counts.groupBy(*league_keys).agg(
        count("*").alias("LeagueTeams")
    )
    return join_lookup(team_fixture_counts, league_sizes, league_keys).selectExpr(
        *league_keys,
        "Team",
        "LeagueTeams",
        "PlayedFixtures",
        "2 * (LeagueTeams - 1) - PlayedFixtures AS MissingFixtures",
        "Matches - PlayedFixtures AS ExtraMatches",
    )

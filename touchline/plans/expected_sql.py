"""Expected batch job results, defined independently as DuckDB SQL over the input tables."""

from touchline.operators.expected_sql import (
    ALL_SIDES,
    TOTALS_BY_PERSPECTIVE,
    SEASON_DATES,
    SIDES_TEMPLATE,
    TOTALS,
)
from touchline.schema import SOURCE_HEADERS
from touchline.sources.expected_sql import ACCEPTED_LINES, LAKE_ROWS

INGESTED_MATCHES = f"SELECT * EXCLUDE (FileID, LineNumber, FileName) FROM {LAKE_ROWS}"

LOADED_MATCHES = "SELECT * FROM match_records"

UNDECLARED_VALUES = f"""
    SELECT * FROM (
        SELECT FileID, LineNumber, unnest(Header) AS ColumnName, MatchID, Date, unnest(Fields) AS ColumnValue
        FROM {ACCEPTED_LINES}
    )
    WHERE ColumnValue <> '' AND ColumnName NOT IN {tuple(SOURCE_HEADERS.values())}
"""

SEASON_MANIFEST = """
    SELECT nullif(Season, '') AS Season, count(*) AS RowCount, count(DISTINCT MatchID) AS MatchCount,
           count(DISTINCT Date) AS DateCount, min(Date) AS FirstDate, max(Date) AS LastDate
    FROM match_records GROUP BY 1
"""

SEASON_STATS = f"SELECT Season, Team, {TOTALS}, {SEASON_DATES} FROM {ALL_SIDES} GROUP BY Season, Team"

SEASON_STATS_BY_PERSPECTIVE = f"""
    SELECT Season, Team, {TOTALS_BY_PERSPECTIVE}, {SEASON_DATES} FROM {ALL_SIDES} GROUP BY Season, Team
"""

SEASON_STATS_OF_DOWNLOADS = f"""
    WITH lake AS MATERIALIZED {LAKE_ROWS}
    SELECT Season, Team, {TOTALS}, {SEASON_DATES} FROM {SIDES_TEMPLATE.format(matches="lake")} GROUP BY Season, Team
"""

EXPORTED_MATCHES = """
    SELECT * REPLACE (
        nullif(League, '') AS League, nullif(Time, '') AS Time, nullif(Season, '') AS Season,
        nullif(HomeTeam, '') AS HomeTeam, nullif(AwayTeam, '') AS AwayTeam,
        nullif(FullTimeResult, '') AS FullTimeResult
    ) FROM match_records
"""

CLEANED_MATCHES = """
    SELECT MatchID, League, Date, Season, HomeTeam, AwayTeam, COLUMNS('^FullTime'),
           coalesce(COLUMNS('^HalfTime'), 0), coalesce(COLUMNS('^(Home|Away)Team.'), -1)
    FROM match_records
"""

HOME_AND_AWAY_TOTALS = (
    f"SELECT Season, Team, Side, {TOTALS} FROM {ALL_SIDES} GROUP BY Season, Team, Side"
)

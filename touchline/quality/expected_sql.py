"""Expected data quality check results, defined independently as DuckDB SQL over the input tables."""

from touchline.operators.expected_sql import (
    DISTINCT_MATCHES,
    DISTINCT_SIDES,
    PLAYED_SIDES,
    SEASON_DATES,
    START_YEAR,
)
from touchline.schema import (
    GOAL_COLUMNS,
    HALF_TIME_COLUMNS,
    ODDS_COLUMNS,
    SOURCE_HEADERS,
    STATISTIC_COLUMNS,
)
from touchline.sources.expected_sql import VALIDATED_LINES, LINES

_SOURCE_HEADERS = str(list(SOURCE_HEADERS.values()))
_GOALS = ", ".join(GOAL_COLUMNS + HALF_TIME_COLUMNS)
_STATISTICS = ", ".join(STATISTIC_COLUMNS)
_PRICES = ", ".join(ODDS_COLUMNS)

FILE_AUDIT = f"""
    SELECT FileID, FileName,
           CASE WHEN FileName NOT LIKE '%.csv' THEN 'not_csv'
                WHEN FileID < max(FileID) OVER (PARTITION BY FileName) THEN 'superseded'
                WHEN coalesce(Content, '') = '' THEN 'empty' ELSE 'current' END AS Status,
           DataLines,
           {len(SOURCE_HEADERS)} - len(list_intersect(Header, {_SOURCE_HEADERS})) AS MissingColumns,
           len([name FOR name IN Header IF NOT list_contains({_SOURCE_HEADERS}, name)]) AS UnknownColumns
    FROM source_files LEFT JOIN (
        SELECT FileID, Header, count(*) FILTER (LineNumber > 1 AND RawLine <> '') AS DataLines FROM {LINES} GROUP BY ALL
    ) USING (FileID)
"""

INFERRED_COLUMN_TYPES = rf"""
    WITH fields AS (
        SELECT FileID, LineNumber > 1 AS IsData, generate_subscripts(Header, 1) AS ColumnNumber,
               unnest(Header) AS ColumnName, unnest(Fields) AS Field
        FROM {LINES} WHERE len(Fields) = len(Header) AND (RawLine <> '' OR LineNumber = 1)
    )
    SELECT FileID, ColumnNumber, ColumnName,
           CASE WHEN ColumnName = 'Time' THEN 'string'
                WHEN count(Filled) = 0 THEN 'none'
                WHEN bool_and(regexp_full_match(Filled, '-?[0-9]+')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(Filled, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN bool_and(length(Filled) = 10 AND try_cast(Filled AS DATE)::VARCHAR IS NOT DISTINCT FROM Filled)
                    THEN 'date'
                ELSE 'string' END AS InferredType,
           count(Filled) AS FilledCount, count(*) FILTER (IsData AND Field = '') AS EmptyCount
    FROM (SELECT *, CASE WHEN IsData THEN nullif(Field, '') END AS Filled FROM fields)
    GROUP BY FileID, ColumnNumber, ColumnName
"""

BAD_LINES = f"""
    SELECT FileID, LineNumber, FileName, Reason, BadColumn, RawLine FROM {VALIDATED_LINES} WHERE Reason IS NOT NULL
"""

DOWNLOAD_CHANGES = rf"""
    WITH pairs AS (
        SELECT FileID, lag(FileID) OVER earlier AS PreviousFileID, FileName,
               FirstLine <> lag(FirstLine) OVER earlier AS HeaderChanged
        FROM (SELECT *, regexp_split_to_array(coalesce(Content, ''), '\r?\n')[1] AS FirstLine FROM source_files)
        WHERE FileName LIKE '%.csv'
        WINDOW earlier AS (PARTITION BY FileName ORDER BY FileID) QUALIFY PreviousFileID IS NOT NULL
    ), entries AS (
        SELECT FileID, Fields[list_position(Header, 'MatchID')] AS MatchID, list_sort(list(DISTINCT RawLine)) AS Lines
        FROM {LINES}
        WHERE LineNumber > 1 AND len(Fields) = len(Header) AND regexp_full_match(MatchID, '[0-9]+') GROUP BY ALL
    ), compared AS (
        SELECT FileID, newer.Lines AS NewLines, older.Lines AS OldLines
        FROM entries AS newer FULL JOIN (
            SELECT pairs.FileID, MatchID, Lines FROM pairs JOIN entries ON entries.FileID = PreviousFileID
        ) AS older USING (FileID, MatchID)
    )
    SELECT FileID, PreviousFileID, FileName, HeaderChanged,
           count(NewLines) FILTER (OldLines IS NULL) AS Added, count(OldLines) FILTER (NewLines IS NULL) AS Removed,
           count(*) FILTER (NewLines <> OldLines) AS Changed, count(*) FILTER (NewLines = OldLines) AS Unchanged
    FROM pairs LEFT JOIN compared USING (FileID) GROUP BY ALL
"""

RULE_VIOLATIONS = f"""
    SELECT MatchID, RuleName FROM (
        UNPIVOT (
            SELECT MatchID,
                Date IS NULL OR '' IN (coalesce(Season, ''), coalesce(HomeTeam, ''), coalesce(AwayTeam, ''))
                    AS missing_key,
                HomeTeam = AwayTeam AS same_team,
                Season IS NOT NULL AND ({START_YEAR}) IS NULL AS bad_season,
                FullTimeHomeTeamGoals IS NULL OR FullTimeAwayTeamGoals IS NULL AS missing_score,
                NOT missing_score AND FullTimeResult IS DISTINCT FROM
                    ['A', 'D', 'H'][sign(FullTimeHomeTeamGoals - FullTimeAwayTeamGoals) + 2] AS result_mismatch,
                HalfTimeHomeTeamGoals > FullTimeHomeTeamGoals OR HalfTimeAwayTeamGoals > FullTimeAwayTeamGoals
                    AS half_time_over_full_time,
                HomeTeamShots BETWEEN 0 AND HomeTeamShotsOnTarget - 1
                    OR AwayTeamShots BETWEEN 0 AND AwayTeamShotsOnTarget - 1 AS on_target_over_shots,
                least({_GOALS}) < 0 OR least({_STATISTICS}) < -1 AS negative_count,
                least({_PRICES}) <= 1 OR NOT isfinite(greatest({_PRICES})) AS bad_price
            FROM {DISTINCT_MATCHES}
        ) ON COLUMNS(* EXCLUDE MatchID) INTO NAME RuleName VALUE Broken
    ) WHERE Broken
"""

DEDUPLICATED_MATCHES = f"""
    SELECT * EXCLUDE (Known), count(*) OVER same AS SourceRows, count(DISTINCT MatchID) OVER same AS SourceIds
    FROM (SELECT *, len([value FOR value IN [{_STATISTICS}] IF value <> -1]) AS Known FROM match_records)
    WINDOW same AS (
        PARTITION BY Date, HomeTeam, AwayTeam,
                     CASE WHEN Date IS NULL OR HomeTeam IS NULL OR AwayTeam IS NULL THEN MatchID END
    )
    QUALIFY row_number() OVER (same ORDER BY Known DESC, MatchID) = 1
"""

COLUMN_COVERAGE = """
    SELECT Season, ColumnName, count(*) AS RowCount, count(*) FILTER (isnan(Figure)) AS MissingCount,
           count(*) FILTER (Figure = -1) AS SentinelCount, count(Known) AS KnownCount,
           min(Known) AS Lowest, max(Known) AS Highest, avg(Known) AS Mean
    FROM (
        SELECT *, nullif(nullif(Figure, -1), 'NaN'::DOUBLE) AS Known FROM (
            UNPIVOT (
                SELECT Season, coalesce(COLUMNS('TeamGoals$|^(Home|Away)Team.|^B365|^Market')::DOUBLE, 'NaN'::DOUBLE)
                FROM match_records
            ) ON COLUMNS(* EXCLUDE Season) INTO NAME ColumnName VALUE Figure
        )
    ) GROUP BY ALL
"""

SEASON_CALENDAR = f"""
    SELECT Season, SeasonStartDate, SeasonEndDate, count(*) AS MatchCount,
           min(Date) AS FirstDate, max(Date) AS LastDate, count(*) - count(Date) AS Undated,
           count(*) FILTER (Date < SeasonStartDate) AS BeforeStart, count(*) FILTER (Date > SeasonEndDate) AS AfterEnd
    FROM (SELECT Season, Date, {SEASON_DATES} FROM {DISTINCT_MATCHES}) GROUP BY ALL
"""

SCHEDULE_GAPS = f"""
    SELECT League, Season, Team, LeagueTeams, PlayedFixtures,
           2 * (LeagueTeams - 1) - PlayedFixtures AS MissingFixtures, Played - PlayedFixtures AS ExtraMatches
    FROM (
        SELECT League, Season, Team, count(*) OVER (PARTITION BY League, Season) AS LeagueTeams,
               count(DISTINCT (HomeTeam, AwayTeam)) AS PlayedFixtures, count(*) AS Played
        FROM {PLAYED_SIDES} WHERE League IS NOT NULL AND Season IS NOT NULL GROUP BY League, Season, Team
    )
"""

NAME_VARIANTS = f"""
    SELECT Team, NameKey,
           first_value(Team) OVER (PARTITION BY NameKey ORDER BY Appearances DESC, Team) AS PreferredName,
           Appearances, count(*) OVER (PARTITION BY NameKey) AS Spellings
    FROM (
        SELECT Team, trim(regexp_replace(lower(Team), ' +', ' ', 'g'), ' ') AS NameKey, count(*) AS Appearances
        FROM {DISTINCT_SIDES} WHERE Team IS NOT NULL GROUP BY Team
    )
"""

# DuckDB's levenshtein operates on bytes, so compare names using single-character deletions instead.
NEAR_MATCHES = f"""
    WITH names AS (SELECT League, Team, count(*) AS Uses FROM {DISTINCT_SIDES} GROUP BY ALL),
    cuts AS (
        SELECT a.League, a.Team AS TeamA, b.Team AS TeamB, a.Uses AS AppearancesA, b.Uses AS AppearancesB,
               unnest(range(greatest(length(a.Team), length(b.Team)))) AS Kept
        FROM names AS a JOIN names AS b ON a.League = b.League AND a.Team < b.Team
        WHERE abs(length(a.Team) - length(b.Team)) <= 1
    )
    SELECT DISTINCT * EXCLUDE (Kept) FROM cuts
    WHERE left(TeamA, Kept) = left(TeamB, Kept) AND (
        substr(TeamA, Kept + 2) IN (substr(TeamB, Kept + 2), substr(TeamB, Kept + 1))
        OR substr(TeamA, Kept + 1) = substr(TeamB, Kept + 2)
    )
"""

RECONCILIATION = """
    SELECT Season, count(*) AS SourceRows, count(*) - count(DISTINCT MatchID) AS RepeatedRows,
           count(*) FILTER (HomeTeam IS NULL) + count(*) FILTER (AwayTeam IS NULL) AS UnnamedSides,
           count(*) FILTER (coalesce(FullTimeResult, '') NOT IN ('H', 'A', 'D')) AS UncodedRows,
           (coalesce(sum(FullTimeHomeTeamGoals), 0) + coalesce(sum(FullTimeAwayTeamGoals), 0))::BIGINT AS SourceGoals,
           2 * SourceRows - UnnamedSides AS PublishedMatches, 2 * (SourceRows - UncodedRows) AS PublishedOutcomes,
           SourceGoals AS PublishedGoals
    FROM match_records GROUP BY Season
"""

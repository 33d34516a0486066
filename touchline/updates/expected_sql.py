"""Expected results of the update jobs, implemented independently as DuckDB SQL over the input tables."""

from touchline.operators.expected_sql import (
    ALL_SIDES,
    DISTINCT_MATCHES,
    SEASON_DATES,
    SIDES_TEMPLATE,
    TOTALS,
)

MATCH_PROJECTION = "* EXCLUDE (UpdateID, PublishedAt, ReceivedAt, Withdrawn)"
LATEST_UPDATES = """(
    SELECT * FROM match_updates
    QUALIFY row_number() OVER (PARTITION BY MatchID ORDER BY PublishedAt DESC, UpdateID DESC) = 1
)"""
UPDATED_MATCHES = f"""(
    SELECT * FROM match_records WHERE MatchID NOT IN (SELECT MatchID FROM match_updates)
    UNION ALL
    SELECT {MATCH_PROJECTION} FROM {LATEST_UPDATES} WHERE NOT Withdrawn
)"""
CURRENT_TOTALS = f"""
    SELECT Season, Team, {TOTALS} FROM {SIDES_TEMPLATE.format(matches=UPDATED_MATCHES)} GROUP BY Season, Team
"""

MERGED_MATCHES = f"""
    WITH merged AS (SELECT DISTINCT * FROM {UPDATED_MATCHES})
    SELECT *, CASE WHEN MatchID NOT IN (SELECT MatchID FROM match_records) THEN 'inserted'
                   WHEN MatchID IN (SELECT MatchID FROM (FROM merged EXCEPT FROM match_records)) THEN 'updated'
                   ELSE 'unchanged' END AS ChangeType
    FROM merged
"""

CURRENT_SEASON_STATS = f"SELECT *, {SEASON_DATES} FROM ({CURRENT_TOTALS})"

PENDING_CHANGES = f"""
    SELECT coalesce(o.Season, n.Season) AS Season, coalesce(o.Team, n.Team) AS Team,
           CASE WHEN o.TotalMatch IS NULL THEN 'added' WHEN n.TotalMatch IS NULL THEN 'removed'
                ELSE 'changed' END AS ChangeType,
           o.TotalMatch AS OldMatches, n.TotalMatch AS NewMatches, o.TotalGoals AS OldGoals, n.TotalGoals AS NewGoals,
           o.TotalWins AS OldWins, n.TotalWins AS NewWins, o.TotalLosses AS OldLosses, n.TotalLosses AS NewLosses,
           o.TotalDraw AS OldDraws, n.TotalDraw AS NewDraws
    FROM (SELECT Season, Team, {TOTALS} FROM {ALL_SIDES} GROUP BY Season, Team) AS o
    FULL JOIN ({CURRENT_TOTALS}) AS n ON o.Season IS NOT DISTINCT FROM n.Season AND o.Team IS NOT DISTINCT FROM n.Team
    WHERE [OldMatches, OldGoals, OldWins, OldLosses, OldDraws]
          IS DISTINCT FROM [NewMatches, NewGoals, NewWins, NewLosses, NewDraws]
"""

VERSION_HISTORY = f"""
    SELECT MatchID, row_number() OVER versions AS VersionNumber, UpdateID, PublishedAt AS ValidFrom,
           lead(PublishedAt) OVER versions AS ValidTo, Withdrawn,
           * EXCLUDE (MatchID, UpdateID, PublishedAt, ReceivedAt, Withdrawn)
    FROM (FROM match_updates UNION BY NAME SELECT *, false AS Withdrawn FROM match_records)
    WINDOW versions AS (PARTITION BY MatchID ORDER BY PublishedAt NULLS FIRST, UpdateID)
"""

MONTHLY_SEASON_TOTALS = f"""
    WITH runs AS (SELECT DISTINCT last_day(ReceivedAt) + 1 AS RunDate FROM match_updates),
    known AS (
        SELECT RunDate, Season, Withdrawn, FullTimeHomeTeamGoals + FullTimeAwayTeamGoals AS Scored
        FROM runs JOIN (FROM match_updates UNION ALL BY NAME SELECT *, false AS Withdrawn FROM {DISTINCT_MATCHES})
        ON ReceivedAt IS NULL OR ReceivedAt < RunDate
        QUALIFY row_number() OVER (
            PARTITION BY RunDate, MatchID ORDER BY PublishedAt DESC NULLS LAST, UpdateID DESC
        ) = 1
    )
    SELECT RunDate, Season, count(*) AS MatchCount, count(Scored) AS ScoredMatches,
           coalesce(sum(Scored), 0)::BIGINT AS Goals
    FROM known WHERE NOT Withdrawn GROUP BY ALL
"""

"""Expected output of each stream after processing all input, expressed as DuckDB SQL over the input tables."""

from touchline.operators.expected_sql import DISTINCT_MATCHES
from touchline.sources.expected_sql import LAKE_ROWS
from touchline.updates.expected_sql import (
    CURRENT_TOTALS,
    LATEST_UPDATES,
    MATCH_PROJECTION,
)

STREAMED_LAKE = f"SELECT * FROM {LAKE_ROWS}"

UPDATE_ARCHIVE = "SELECT DISTINCT *, date_trunc('month', ReceivedAt)::DATE AS ReceivedMonth FROM match_updates"

CURRENT_MATCHES = f"""
    SELECT {MATCH_PROJECTION}, UpdateID AS LastUpdateID, PublishedAt AS LastPublishedAt
    FROM {LATEST_UPDATES} WHERE NOT Withdrawn
    UNION ALL BY NAME
    SELECT * FROM {DISTINCT_MATCHES} WHERE MatchID NOT IN (SELECT MatchID FROM match_updates)
"""

LIVE_SEASON_TOTALS = CURRENT_TOTALS

FEED_HEALTH = """
    SELECT PublishedAt::DATE AS PublishedDay, League,
           count(*) AS UpdateCount, count(*) FILTER (Withdrawn) AS Withdrawals,
           count(*) FILTER (ReceivedAt > PublishedAt + INTERVAL 24 HOUR) AS LateUpdates,
           floor(max(epoch_us(ReceivedAt) - epoch_us(PublishedAt)) / 1e6)::BIGINT AS MaxDelaySeconds
    FROM (SELECT DISTINCT * FROM match_updates) GROUP BY ALL
"""

SCORE_ALERTS = """
    SELECT DISTINCT UpdateID, MatchID, PublishedAt,
           CASE WHEN Withdrawn THEN 'withdrawn'
                WHEN NewHomeGoals IS NULL OR NewAwayGoals IS NULL THEN 'score_removed'
                WHEN sign(NewHomeGoals - NewAwayGoals) <> sign(OldHomeGoals - OldAwayGoals) THEN 'result_changed'
                WHEN NewHomeGoals <> OldHomeGoals OR NewAwayGoals <> OldAwayGoals THEN 'score_changed' END AS Alert,
           OldHomeGoals, OldAwayGoals, NewHomeGoals, NewAwayGoals
    FROM (SELECT *, FullTimeHomeTeamGoals AS NewHomeGoals, FullTimeAwayTeamGoals AS NewAwayGoals FROM match_updates)
    JOIN (SELECT DISTINCT MatchID, FullTimeHomeTeamGoals AS OldHomeGoals, FullTimeAwayTeamGoals AS OldAwayGoals
          FROM match_records)
    USING (MatchID)
    WHERE OldHomeGoals IS NOT NULL AND OldAwayGoals IS NOT NULL AND Alert IS NOT NULL
"""

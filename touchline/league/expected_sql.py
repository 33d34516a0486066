"""Independent DuckDB reference queries that compute the expected league reports from the input tables."""

from touchline.operators.expected_sql import (
    ALL_SIDES,
    DISTINCT_SIDES,
    PLAYED_SIDES,
    START_YEAR,
)

_HOME_SIDES = f"(SELECT * FROM {PLAYED_SIDES} WHERE Side = 'home')"
_STANDINGS_ORDER = "ORDER BY Points DESC, GoalDifference DESC, GoalsFor DESC"

LEAGUE_TABLES = f"""
    SELECT *, rank() OVER (PARTITION BY League, Season {_STANDINGS_ORDER}) AS Place FROM (
        SELECT League, Season, Team, count(*) AS Played, count(*) FILTER (Taken = 3) AS Wins,
               count(*) FILTER (Taken = 1) AS Draws, count(*) FILTER (Taken = 0) AS Losses,
               sum(GoalsFor)::BIGINT AS GoalsFor, sum(GoalsAgainst)::BIGINT AS GoalsAgainst,
               sum(GoalsFor - GoalsAgainst)::BIGINT AS GoalDifference, sum(Taken)::BIGINT AS Points
        FROM {PLAYED_SIDES} WHERE League IS NOT NULL AND Season IS NOT NULL GROUP BY League, Season, Team
    )
"""

TABLE_PROGRESSION = f"""
    SELECT *, rank() OVER (PARTITION BY League, Season, MatchNumber {_STANDINGS_ORDER}) AS Place FROM (
        SELECT League, Season, Team, row_number() OVER so_far AS MatchNumber, MatchID, Date,
               (sum(Taken) OVER so_far)::BIGINT AS Points,
               (sum(GoalsFor - GoalsAgainst) OVER so_far)::BIGINT AS GoalDifference,
               (sum(GoalsFor) OVER so_far)::BIGINT AS GoalsFor
        FROM {PLAYED_SIDES} WHERE League IS NOT NULL AND Season IS NOT NULL AND Date IS NOT NULL
        WINDOW so_far AS (PARTITION BY League, Season, Team ORDER BY Date, MatchID)
    )
"""

LEADERBOARDS = f"""
    SELECT Season, Measure, Team, Total::BIGINT AS Total,
           rank() OVER (PARTITION BY Season, Measure ORDER BY Total DESC) AS Place
    FROM (
        UNPIVOT (
            SELECT Season, Team, sum(GoalsFor) AS Goals,
                   sum(COLUMNS('^(Shots|ShotsOnTarget|Corners|Fouls|YellowCards|RedCards)$'))
            FROM {ALL_SIDES} WHERE Season IS NOT NULL AND Team IS NOT NULL GROUP BY Season, Team
        ) ON COLUMNS(* EXCLUDE (Season, Team)) INTO NAME Measure VALUE Total
    ) WHERE Total > 0 QUALIFY Place <= 10
"""

LEAGUE_MOVES = f"""
    WITH main AS (
        SELECT Team, Season, League, {START_YEAR} AS StartYear FROM {DISTINCT_SIDES} WHERE League IS NOT NULL
        GROUP BY Team, Season, League
        QUALIFY row_number() OVER (PARTITION BY Team, Season ORDER BY count(*) DESC, League) = 1
    )
    SELECT later.Team, later.Season, earlier.League AS FromLeague, later.League AS ToLeague
    FROM main AS later JOIN main AS earlier ON later.Team = earlier.Team AND later.StartYear = earlier.StartYear + 1
    WHERE later.League <> earlier.League
"""

PRE_MATCH_FORM = f"""
    SELECT MatchID, Team, Date, count(*) OVER recent AS FormMatches,
           coalesce(sum(Taken) OVER recent, 0)::BIGINT AS FormPoints,
           coalesce(sum(GoalsFor) OVER recent, 0)::BIGINT AS FormGoalsFor,
           coalesce(sum(GoalsAgainst) OVER recent, 0)::BIGINT AS FormGoalsAgainst,
           Date - max(Date) OVER recent AS RestDays
    FROM {PLAYED_SIDES} WHERE Date IS NOT NULL
    WINDOW recent AS (PARTITION BY Team ORDER BY Date, MatchID ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

LONGEST_STREAKS = f"""
    WITH judged AS (
        UNPIVOT (
            SELECT Team, Date, MatchID, row_number() OVER (PARTITION BY Team ORDER BY Date, MatchID) AS Number,
                   Taken = 3 AS win, Taken > 0 AS unbeaten, Taken = 0 AS loss, GoalsAgainst = 0 AS clean_sheet
            FROM {PLAYED_SIDES} WHERE Date IS NOT NULL
        ) ON win, unbeaten, loss, clean_sheet INTO NAME Kind VALUE Met
    ), runs AS (
        SELECT *, Number - row_number() OVER (PARTITION BY Team, Kind ORDER BY Number) AS Run FROM judged WHERE Met
    )
    SELECT Team, Kind, count(*) AS StreakLength, arg_min(MatchID, Number) AS FirstMatchID,
           min(Date) AS FirstDate, max(Date) AS LastDate
    FROM runs GROUP BY Team, Kind, Run
    QUALIFY row_number() OVER (PARTITION BY Team, Kind ORDER BY count(*) DESC, Run) = 1
"""

HEAD_TO_HEAD = f"""
    SELECT Team AS TeamA, Opponent AS TeamB, count(*) AS Meetings, count(*) FILTER (Taken = 3) AS WinsA,
           count(*) FILTER (Taken = 1) AS Draws, count(*) FILTER (Taken = 0) AS WinsB,
           sum(GoalsFor)::BIGINT AS GoalsA, sum(GoalsAgainst)::BIGINT AS GoalsB,
           min(Date) AS FirstDate, max(Date) AS LastDate
    FROM {PLAYED_SIDES} WHERE Team < Opponent GROUP BY ALL
"""

DEFENCE_TOTALS = f"""
    SELECT Season, Opponent AS Team, sum(GoalsFor)::BIGINT AS GoalsConceded,
           count(*) FILTER (GoalsFor = 0) AS CleanSheets, sum(Shots)::BIGINT AS ShotsFaced,
           sum(ShotsOnTarget)::BIGINT AS ShotsOnTargetFaced, sum(Corners)::BIGINT AS CornersFaced,
           sum(Fouls)::BIGINT AS FoulsSuffered
    FROM {ALL_SIDES} GROUP BY Season, Opponent
"""

TURNAROUNDS = f"""
    SELECT Season, Team, count(*) AS Played,
           count(*) FILTER (HalfTimeLead > 0) AS Led, count(*) FILTER (HalfTimeLead > 0 AND Taken = 3) AS LedAndWon,
           (3 * Led - coalesce(sum(Taken) FILTER (HalfTimeLead > 0), 0))::BIGINT AS PointsDropped,
           count(*) FILTER (HalfTimeLead < 0) AS Trailed,
           count(*) FILTER (HalfTimeLead < 0 AND Taken = 3) AS TrailedAndWon,
           coalesce(sum(Taken) FILTER (HalfTimeLead < 0), 0)::BIGINT AS PointsRescued
    FROM {PLAYED_SIDES} GROUP BY Season, Team
"""

SEASON_TRENDS = f"""
    WITH rates AS (
        SELECT Season, Team, {START_YEAR} AS StartYear, count(*) AS Played, avg(GoalsFor) AS GoalsPerMatch,
               avg(Shots) AS ShotsPerMatch, avg(Fouls) AS FoulsPerMatch, avg(YellowCards) AS YellowCardsPerMatch
        FROM {PLAYED_SIDES} WHERE StartYear IS NOT NULL GROUP BY Season, Team
    )
    SELECT later.* EXCLUDE (StartYear),
           earlier.GoalsPerMatch AS PreviousGoalsPerMatch, earlier.ShotsPerMatch AS PreviousShotsPerMatch,
           earlier.FoulsPerMatch AS PreviousFoulsPerMatch, earlier.YellowCardsPerMatch AS PreviousYellowCardsPerMatch
    FROM rates AS later
    LEFT JOIN rates AS earlier ON later.Team = earlier.Team AND later.StartYear = earlier.StartYear + 1
"""

HOME_ADVANTAGE = f"""
    SELECT League, Season, count(*) AS Played, count(*) FILTER (Taken = 3) AS HomeWins,
           count(*) FILTER (Taken = 1) AS Draws, count(*) FILTER (Taken = 0) AS AwayWins,
           sum(Taken) / (3 * Played - Draws) AS HomePointsShare,
           avg(GoalsFor) AS HomeGoalsPerMatch, avg(GoalsAgainst) AS AwayGoalsPerMatch,
           avg(HomeTeamYellowCards) FILTER (-1 NOT IN (HomeTeamYellowCards, AwayTeamYellowCards))
               AS HomeYellowsPerMatch,
           avg(AwayTeamYellowCards) FILTER (-1 NOT IN (HomeTeamYellowCards, AwayTeamYellowCards))
               AS AwayYellowsPerMatch
    FROM {_HOME_SIDES} WHERE League IS NOT NULL AND Season IS NOT NULL GROUP BY League, Season
"""

SCORELINES = f"""
    SELECT League, GoalsFor AS HomeGoals, GoalsAgainst AS AwayGoals, count(*) AS Played,
           count(*) / sum(count(*)) OVER (PARTITION BY League) AS Share,
           rank() OVER (PARTITION BY League ORDER BY count(*) DESC) AS Place
    FROM {_HOME_SIDES} GROUP BY League, GoalsFor, GoalsAgainst
"""

KICKOFF_SLOTS = f"""
    SELECT Season, isodow(Date)::INT AS DayOfWeek,
           CASE WHEN regexp_full_match(Time, '[0-9][0-9]?:[0-5][0-9](:[0-5][0-9])?')
                     AND try_cast(split_part(Time, ':', 1) AS INT) < 24
                THEN try_cast(split_part(Time, ':', 1) AS INT) END AS KickoffHour,
           count(*) AS Played, count(*) FILTER (Taken = 3) AS HomeWins, avg(GoalsFor + GoalsAgainst) AS GoalsPerMatch
    FROM {_HOME_SIDES} WHERE Date IS NOT NULL GROUP BY ALL
"""

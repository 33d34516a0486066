"""Expected results of the dashboard queries, implemented independently in DuckDB SQL over the input tables."""

from touchline.operators.expected_sql import ALL_SIDES, DISTINCT_SIDES, TOTALS

_TEAM_ROLLUP = f"""(
    SELECT Team, grouping(Season) = 1 AS AllSeasons, Season, {TOTALS},
           count(*) FILTER (Outcome = 'W') AS OwnWins, count(*) FILTER (Outcome = 'L') AS OwnLosses
    FROM {ALL_SIDES} GROUP BY GROUPING SETS ((Team, Season), (Team))
)"""
_ACCURACY = "TotalShotOnTarget / nullif(TotalTeamShot, 0) AS ShootingAccuracy"

OUTCOMES = f"""
    SELECT Team, AllSeasons, Season, TotalMatch, TotalWins, TotalLosses, TotalDraw, OwnWins, OwnLosses
    FROM {_TEAM_ROLLUP}
"""

SHOOTING = f"""
    SELECT Team, AllSeasons, Season, TotalGoals, TotalTeamShot, TotalShotOnTarget, {_ACCURACY},
           TotalGoals / nullif(TotalTeamShot, 0) AS ShotConversion
    FROM {_TEAM_ROLLUP}
"""

DISCIPLINE = f"""
    SELECT Team, AllSeasons, Season, TotalMatch, TotalFouls, TotalYellowCard, TotalRedCard FROM {_TEAM_ROLLUP}
"""

_SELECTED = f"""
    (SELECT Season, Team, {TOTALS} FROM {ALL_SIDES} GROUP BY Season, Team)
    ON (coalesce(len(Seasons), 0) = 0 OR list_contains(Seasons, Season))
    AND (coalesce(len(Teams), 0) = 0 OR list_contains(Teams, Team))
"""
_SELECTED_TOTALS = """
    coalesce(sum(COLUMNS('Total(Match|Wins|Losses|Draw)')), 0)::BIGINT,
    sum(COLUMNS('Total(Goals|TeamShot|ShotOnTarget|Fouls|YellowCard|RedCard)'))::BIGINT
"""

SELECTED_TEAM_TOTALS = f"""
    SELECT *, {_ACCURACY} FROM (
        SELECT FilterID, Team, {_SELECTED_TOTALS} FROM dashboard_filters JOIN {_SELECTED}
        WHERE len(Teams) > 0 GROUP BY FilterID, Team
    )
"""

HEADLINE_TOTALS = f"""
    SELECT *, {_ACCURACY} FROM (
        SELECT FilterID, {_SELECTED_TOTALS} FROM dashboard_filters LEFT JOIN {_SELECTED} GROUP BY FilterID
    )
"""

TOTALS_CUBE = f"""
    SELECT grouping(League) = 1 AS AllLeagues, grouping(Season) = 1 AS AllSeasons, grouping(Team) = 1 AS AllTeams,
           League, Season, Team, {TOTALS}
    FROM {ALL_SIDES} GROUP BY CUBE (League, Season, Team) HAVING count(*) > 0
"""

WINTER_TOTALS = f"""
    SELECT Team, {TOTALS} FROM {ALL_SIDES} WHERE Date BETWEEN '2023-12-01' AND '2024-02-29' GROUP BY Team
"""

MATCH_LOG = f"""
    SELECT MatchID, Side, League, Season, Date, Team, Opponent, GoalsFor, GoalsAgainst, Outcome,
           Shots, ShotsOnTarget, Corners, Fouls, YellowCards, RedCards
    FROM {DISTINCT_SIDES}
"""

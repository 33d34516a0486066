"""DuckDB SQL for the shared views of the match table, used to build each package's expected results."""

# Selects one side's appearances from {matches}, converting unknown statistics to null.
_SIDE_TEMPLATE = """
    SELECT *, '{side}' AS Side, {own}Team AS Team, {other}Team AS Opponent,
           FullTime{own}TeamGoals AS GoalsFor, FullTime{other}TeamGoals AS GoalsAgainst,
           CASE sign(GoalsFor - GoalsAgainst) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS Taken,
           coalesce(HalfTime{own}TeamGoals, 0) - coalesce(HalfTime{other}TeamGoals, 0) AS HalfTimeLead,
           CASE FullTimeResult WHEN '{win}' THEN 'W' WHEN '{loss}' THEN 'L' WHEN 'D' THEN 'D' END AS Outcome,
           nullif({own}TeamShots, -1) AS Shots, nullif({own}TeamShotsOnTarget, -1) AS ShotsOnTarget,
           nullif({own}TeamCorners, -1) AS Corners, nullif({own}TeamFouls, -1) AS Fouls,
           nullif({own}TeamYellowCards, -1) AS YellowCards, nullif({own}TeamRedCards, -1) AS RedCards,
           B365{own}Team AS WinPrice, B365{other}Team AS LossPrice
    FROM {{matches}}
"""
SIDES_TEMPLATE = f"""(
    {_SIDE_TEMPLATE.format(side="home", own="Home", other="Away", win="H", loss="A")}
    UNION ALL
    {_SIDE_TEMPLATE.format(side="away", own="Away", other="Home", win="A", loss="H")}
)"""

DISTINCT_MATCHES = "(SELECT DISTINCT * FROM match_records)"
PLAYED_MATCHES = """(
    SELECT DISTINCT * FROM match_records
    WHERE HomeTeam <> AwayTeam AND FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
)"""

ALL_SIDES = SIDES_TEMPLATE.format(matches="match_records")
DISTINCT_SIDES = SIDES_TEMPLATE.format(matches=DISTINCT_MATCHES)
PLAYED_SIDES = SIDES_TEMPLATE.format(matches=PLAYED_MATCHES)

_TOTALS_TEMPLATE = """
    sum(GoalsFor)::BIGINT AS TotalGoals,
    count(Team) AS TotalMatch,
    count(*) FILTER ({win}) AS TotalWins,
    count(*) FILTER ({loss}) AS TotalLosses,
    count(*) FILTER (FullTimeResult = 'D') AS TotalDraw,
    sum(Shots)::BIGINT AS TotalTeamShot,
    sum(ShotsOnTarget)::BIGINT AS TotalShotOnTarget,
    sum(Corners)::BIGINT AS TotalCorners,
    sum(Fouls)::BIGINT AS TotalFouls,
    sum(YellowCards)::BIGINT AS TotalYellowCard,
    sum(RedCards)::BIGINT AS TotalRedCard
"""
TOTALS = _TOTALS_TEMPLATE.format(
    win="FullTimeResult = 'H'", loss="FullTimeResult = 'A'"
)
TOTALS_BY_PERSPECTIVE = _TOTALS_TEMPLATE.format(
    win="Outcome = 'W'", loss="Outcome = 'L'"
)

SEASON_DATES = """
    CASE WHEN regexp_full_match(split_part(Season, '-', 1), '[0-9]{4}')
         THEN make_date(split_part(Season, '-', 1)::INT, 8, 1) END AS SeasonStartDate,
    CASE WHEN regexp_full_match(split_part(Season, '-', 2), '[0-9]{4}')
         THEN make_date(split_part(Season, '-', 2)::INT, 5, 31) END AS SeasonEndDate
"""
START_YEAR = """
    CASE WHEN regexp_full_match(Season, '[0-9]{4}-[0-9]{4}')
              AND try_cast(Season[6:9] AS INT) = try_cast(Season[1:4] AS INT) + 1
         THEN try_cast(Season[1:4] AS INT) END
"""

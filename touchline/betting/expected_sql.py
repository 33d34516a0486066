"""Independent DuckDB reference queries that compute the odds reports' expected results from the input tables."""

from touchline.operators.expected_sql import (
    DISTINCT_MATCHES,
    PLAYED_MATCHES,
    PLAYED_SIDES,
)

# One row per valid price in {matches}. Overround and Probability are null unless all prices in the market are valid.
_OFFERS = """(
    SELECT *, CASE WHEN count(*) OVER market = CASE Market WHEN 'result' THEN 3 ELSE 2 END
                   THEN sum(1 / Price) OVER market END AS Overround,
           1 / Price / Overround AS Probability,
           CASE Pick WHEN 'home' THEN Margin > 0 WHEN 'draw' THEN Margin = 0 WHEN 'away' THEN Margin < 0
                     WHEN 'over' THEN Goals >= 3 ELSE Goals < 3 END AS Won
    FROM (
        SELECT *, regexp_extract(Name, '^(B365|MarketMax|MarketAvg)') AS Book,
               lower(regexp_extract(Name, 'Home|Draw|Away|Over|Under')) AS Pick,
               CASE WHEN Name LIKE '%Goals' THEN 'goals' ELSE 'result' END AS Market,
               FullTimeHomeTeamGoals - FullTimeAwayTeamGoals AS Margin,
               FullTimeHomeTeamGoals + FullTimeAwayTeamGoals AS Goals
        FROM (UNPIVOT {matches} ON COLUMNS('^(B365|Market)') INTO NAME Name VALUE Price)
        WHERE isfinite(Price) AND Price > 1
    ) WINDOW market AS (PARTITION BY MatchID, Book, Market)
)"""
_ALL_OFFERS = _OFFERS.format(matches=DISTINCT_MATCHES)
_PLAYED_OFFERS = _OFFERS.format(matches=PLAYED_MATCHES)

_PRICED_SIDES = f"""(
    SELECT * FROM {PLAYED_SIDES}
    WHERE League IS NOT NULL AND Season IS NOT NULL
      AND isfinite(WinPrice) AND WinPrice > 1 AND isfinite(LossPrice) AND LossPrice > 1
)"""

IMPLIED_PROBABILITIES = f"""
    SELECT MatchID, Book, Market, Pick, Price, Overround, Probability FROM {_ALL_OFFERS} WHERE Overround IS NOT NULL
"""

ARBITRAGES = f"""
    SELECT MatchID, Market, League, Date, HomeTeam, AwayTeam, Overround, 1 / Overround AS SureReturn
    FROM {_ALL_OFFERS} WHERE Book = 'MarketMax' AND Pick IN ('home', 'over') AND Overround < 0.999999
"""

IMPLIED_GOALS = f"""
    WITH RECURSIVE bisection AS (
        SELECT MatchID, Probability, 0::DOUBLE AS Below, 512::DOUBLE AS Step
        FROM {_ALL_OFFERS} WHERE Book = 'B365' AND Pick = 'under' AND Overround IS NOT NULL
        UNION ALL
        SELECT MatchID, Probability,
               CASE WHEN exp(-g) * (1 + g + g * g / 2) > Probability THEN g ELSE Below END, Step / 2
        FROM (SELECT *, Below + Step AS g FROM bisection WHERE Step > 1e-13)
    )
    SELECT MatchID, Probability AS UnderProbability, max(Below) AS ExpectedGoals FROM bisection GROUP BY ALL
"""

BOOKMAKER_ACCURACY = f"""
    SELECT Season, Book, Market, count(*) FILTER (Won) AS Played, avg(Overround) AS MeanOverround,
           avg(-ln(Probability)) FILTER (Won) AS LogLoss, sum(pow(Probability - Won::INT, 2)) / Played AS BrierScore
    FROM {_PLAYED_OFFERS} WHERE Overround IS NOT NULL GROUP BY Season, Book, Market
"""

CALIBRATION = f"""
    SELECT Book, Pick, list_max([band FOR band IN [1, 1.5, 2, 3, 5, 10] IF band <= Price])::DOUBLE AS BandFrom,
           count(*) AS Offers, count(*) FILTER (Won) AS Hits, avg(Won::INT) AS HitRate, avg(1 / Price) AS ImpliedRate
    FROM {_PLAYED_OFFERS} GROUP BY ALL
"""

FLAT_STAKE_RETURNS = f"""
    WITH days AS (
        SELECT League, Pick, Date, count(*) AS Bets,
               sum(CASE WHEN Won THEN round(100 * Price::VARCHAR::DECIMAL(30, 16)) ELSE 0 END - 100)::BIGINT
                   AS ProfitCents
        FROM {_PLAYED_OFFERS} WHERE Book = 'B365' AND League IS NOT NULL AND Date IS NOT NULL GROUP BY ALL
    ), balances AS (
        SELECT *, (sum(ProfitCents) OVER (PARTITION BY League, Pick ORDER BY Date))::BIGINT AS BalanceCents FROM days
    )
    SELECT *, greatest(0, max(BalanceCents) OVER (PARTITION BY League, Pick ORDER BY Date))
              - BalanceCents AS DrawdownCents
    FROM balances
"""

EXPECTED_POINTS = f"""
    SELECT League, Season, Team, count(*) AS Played, sum(Taken)::BIGINT AS Points,
           sum((3 / WinPrice + 1 / B365Draw) / (1 / WinPrice + 1 / B365Draw + 1 / LossPrice)) AS ExpectedPoints,
           Points / ExpectedPoints AS PointsRatio
    FROM {_PRICED_SIDES} WHERE isfinite(B365Draw) AND B365Draw > 1 GROUP BY League, Season, Team
"""

UPSETS = f"""
    SELECT League, Season, row_number() OVER (PARTITION BY League, Season ORDER BY WinPrice DESC, MatchID) AS Place,
           MatchID, Team AS Winner, Opponent AS Loser, GoalsFor AS WinnerGoals, GoalsAgainst AS LoserGoals,
           WinPrice AS WinnerPrice
    FROM {_PRICED_SIDES} WHERE GoalsFor > GoalsAgainst AND WinPrice > LossPrice QUALIFY Place <= 3
"""

"""Metrics derived from odds alone, for both played and unplayed matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, log1p, struct, when

from touchline.functions.odds import overround, are_valid_prices
from touchline.operators.matches import distinct_matches
from touchline.schema import BOOKMAKERS, MARKETS, ODDS_COLUMNS, market_odds_columns

# Slightly below 1 so that floating-point error does not flag a fair market as an arbitrage.
ARBITRAGE_THRESHOLD = 0.999999

_NEWTON_STEPS = 5


def _get_complete_markets(
    matches_df: DataFrame, bookmakers: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per match, bookmaker and market whose prices are all valid, with its `Overround` and `Offers`."""

    def build_offers_sql(bookmaker: str, market: str) -> str:
        price_cols = zip(MARKETS[market], market_odds_columns(bookmaker, market))
        return (
            "array("
            + ", ".join(
                f"struct('{pick}' AS Pick, {price_col} AS Price)"
                for pick, price_col in price_cols
            )
            + ")"
        )

    market_structs = [
        struct(
            lit(bookmaker).alias("Book"),
            lit(market).alias("Market"),
            overround(market_odds_columns(bookmaker, market)).alias("Overround"),
            expr(build_offers_sql(bookmaker, market)).alias("Offers"),
        )
        for bookmaker in bookmakers
        for market in MARKETS
    ]
    return matches_df.select(*passthrough_cols, inline(array(*market_structs))).filter(
        "Overround IS NOT NULL"
    )


def compute_implied_probabilities(matches_df: DataFrame) -> DataFrame:
    """Convert the prices in each complete market to implied probabilities, normalized to sum to 1."""
    markets_df = _get_complete_markets(
        distinct_matches(matches_df, *ODDS_COLUMNS), BOOKMAKERS, "MatchID"
    )
    offers_df = markets_df.select(
        "MatchID", "Book", "Market", inline("Offers"), "Overround"
    )
    return offers_df.withColumn("Probability", 1 / col("Price") / col("Overround"))


def find_arbitrages(matches_df: DataFrame) -> DataFrame:
    """Return markets whose best prices guarantee a profit, indicating either an arbitrage or an incorrect price."""
    match_cols = ("League", "Date", "HomeTeam", "AwayTeam")
    markets_df = _get_complete_markets(
        matches_df, ["MarketMax"], "MatchID", *match_cols
    ).filter(col("Overround") < ARBITRAGE_THRESHOLD)
    # Deduplicate after filtering so that only the arbitrage rows are shuffled.
    arbitrages_df = markets_df.select(
        "MatchID", "Market", *match_cols, "Overround"
    ).distinct()
    return arbitrages_df.withColumn("SureReturn", 1 / col("Overround"))


def compute_implied_goals(matches_df: DataFrame) -> DataFrame:
    """Compute each match's expected goals as the Poisson mean that gives the odds-implied P(goals <= 2).

    For mean g, that probability is exp(-g) * (1 + g + g^2/2). Its negative log is increasing and convex in g, so
    Newton's method converges from any initial guess; the one used here reaches full precision in a few iterations.
    """
    over_col, under_col = market_odds_columns("B365", "goals")
    priced_df = distinct_matches(
        matches_df.filter(are_valid_prices(over_col, under_col)), over_col, under_col
    )
    estimates_df = priced_df.selectExpr(
        "MatchID",
        f"({over_col} / 2) / ({over_col} / 2 + {under_col} / 2) AS UnderProbability",
        f"log1p({under_col} / {over_col}) AS Surprise",
    ).withColumn("ExpectedGoals", expr("cbrt(6 * Surprise) + Surprise"))

    goals = col("ExpectedGoals")
    half_square = goals * goals / 2
    # Use a Taylor series near zero, where the closed form suffers catastrophic cancellation.
    taylor_series = goals * half_square / 3 * (1 - 0.75 * goals + 0.6 * half_square)
    neg_log_prob = when(goals < 1e-3, taylor_series).otherwise(
        goals - log1p(goals + half_square)
    )
    next_estimate = (
        goals
        - (neg_log_prob - col("Surprise")) * (1 + goals + half_square) / half_square
    )
    for _ in range(_NEWTON_STEPS):
        estimates_df = estimates_df.withColumn("ExpectedGoals", next_estimate)
    return estimates_df.drop("Surprise")

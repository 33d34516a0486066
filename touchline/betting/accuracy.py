"""Evaluation of bookmaker odds against actual match results."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log,
    row_number,
    struct,
    when,
)

from touchline.functions.odds import overround, pick_wins, are_valid_prices
from touchline.functions.scores import POINTS_FOR_DRAW, POINTS_FOR_WIN, points
from touchline.operators.matches import (
    filter_not_null,
    played_appearances,
    played_matches,
)
from touchline.operators.sizing import estimate_partitions, repartition_if_needed
from touchline.schema import (
    BOOKMAKERS,
    GOAL_COLUMNS,
    MARKETS,
    SELECTIONS,
    ODDS_COLUMNS,
    market_odds_columns,
    odds_column,
)

# Inclusive lower bounds of the price bands, from favourites to long shots.
PRICE_BANDS = (1.0, 1.5, 2.0, 3.0, 5.0, 10.0)
STAKE_CENTS = 100


def compute_bookmaker_accuracy(matches_df: DataFrame) -> DataFrame:
    """Compute mean overround, log loss and Brier score per season, bookmaker and market, skipping incomplete markets."""
    markets = [(bookmaker, market) for bookmaker in BOOKMAKERS for market in MARKETS]
    overrounds = {
        f"{bookmaker}_{market}": overround(market_odds_columns(bookmaker, market))
        for bookmaker, market in markets
    }

    def build_metrics_struct(bookmaker: str, market: str) -> Column:
        price_cols = zip(MARKETS[market], market_odds_columns(bookmaker, market))
        probs = {
            pick: expr(f"try_divide(1D, {price_col}) / {bookmaker}_{market}")
            for pick, price_col in price_cols
        }
        squared_errors = [
            (prob - pick_wins(pick).cast("double")) ** 2 for pick, prob in probs.items()
        ]
        return struct(
            lit(bookmaker).alias("Book"),
            lit(market).alias("Market"),
            col(f"{bookmaker}_{market}").alias("Overround"),
            coalesce(
                *[when(pick_wins(pick), prob) for pick, prob in probs.items()]
            ).alias("TrueChance"),
            reduce(operator.add, squared_errors).alias("SquaredError"),
        )

    return (
        played_matches(matches_df, "Season", *GOAL_COLUMNS, *ODDS_COLUMNS)
        .withColumns(overrounds)
        .select(
            "Season",
            inline(
                array(
                    *[
                        build_metrics_struct(bookmaker, market)
                        for bookmaker, market in markets
                    ]
                )
            ),
        )
        .filter("Overround IS NOT NULL")
        .groupBy("Season", "Book", "Market")
        .agg(
            count("*").alias("Played"),
            avg("Overround").alias("MeanOverround"),
            avg(-log("TrueChance")).alias("LogLoss"),
            avg("SquaredError").alias("BrierScore"),
        )
    )


def _get_settled_offers(matches_df: DataFrame, bookmakers: Sequence[str]) -> DataFrame:
    """Unpivot played matches to one row per valid price, with columns `Book`, `Pick`, `Price` and `Won`."""
    price_cols = {
        (bookmaker, pick): odds_column(bookmaker, pick)
        for bookmaker in bookmakers
        for pick in SELECTIONS
    }
    offers_sql = ", ".join(
        f"struct('{bookmaker}' AS Book, '{pick}' AS Pick, {price_col} AS Price, {pick}_won AS Won)"
        for (bookmaker, pick), price_col in price_cols.items()
    )
    played_df = played_matches(matches_df, *GOAL_COLUMNS, *price_cols.values())
    settled_df = played_df.withColumns(
        {f"{pick}_won": pick_wins(pick) for pick in SELECTIONS}
    )
    return settled_df.selectExpr(f"inline(array({offers_sql}))").filter(
        are_valid_prices("Price")
    )


def compute_calibration(matches_df: DataFrame) -> DataFrame:
    """Compare hit rate with mean implied probability (margin included) per bookmaker, pick and price band."""
    price = col("Price")
    band = greatest(
        *[when(price >= lower_bound, lower_bound) for lower_bound in PRICE_BANDS]
    )
    return (
        _get_settled_offers(matches_df, BOOKMAKERS)
        .groupBy("Book", "Pick", band.alias("BandFrom"))
        .agg(
            count("*").alias("Offers"),
            count_if("Won").alias("Hits"),
            (count_if("Won") / count("*")).alias("HitRate"),
            avg(1 / price).alias("ImpliedRate"),
        )
    )


def compute_flat_stake_returns(matches_df: DataFrame) -> DataFrame:
    """Backtest a flat-stake strategy, returning daily profit, running balance and drawdown per league and pick.

    Bets are pre-aggregated by day, so each window partition has one row per day even for the largest league. Picks
    are unpivoted only after that aggregation, so each match contributes one input row instead of five.
    """
    dated_df = filter_not_null(matches_df, "League", "Date")
    price_cols = {pick: odds_column("B365", pick) for pick in SELECTIONS}

    def build_daily_totals(pick: str, price_col: str) -> Column:
        # Cast to decimal so a price of 1.005 pays 101 cents; a double would fall just below 100.5 and round down.
        payout = F.round(col(price_col).cast("decimal(34, 16)") * STAKE_CENTS).cast(
            "long"
        )
        profit = F.sum(
            when(
                are_valid_prices(price_col),
                when(pick_wins(pick), payout).otherwise(0) - STAKE_CENTS,
            )
        )
        return struct(
            lit(pick).alias("Pick"),
            count_if(are_valid_prices(price_col)).alias("Bets"),
            profit.alias("ProfitCents"),
        )

    totals_df = (
        played_matches(dated_df, "League", "Date", *GOAL_COLUMNS, *price_cols.values())
        .groupBy("League", "Date")
        .agg(
            array(
                *[
                    build_daily_totals(pick, price_col)
                    for pick, price_col in price_cols.items()
                ]
            ).alias("Picks")
        )
        .select("League", "Date", inline("Picks"))
        .filter("Bets > 0")
    )
    daily_df = repartition_if_needed(
        totals_df.select("League", "Pick", "Date", "Bets", "ProfitCents"),
        estimate_partitions(dated_df),
        "League",
        "Pick",
    )
    running_window = (
        Window.partitionBy("League", "Pick")
        .orderBy("Date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances_df = daily_df.withColumn(
        "BalanceCents", F.sum("ProfitCents").over(running_window)
    )
    peak_balance = greatest(F.max("BalanceCents").over(running_window), lit(0))
    return balances_df.withColumn("DrawdownCents", peak_balance - col("BalanceCents"))


def compute_expected_points(matches_df: DataFrame) -> DataFrame:
    """Compare actual points with odds-implied expected points per league, season and team."""
    priced_df = filter_not_null(matches_df, "League", "Season").filter(
        are_valid_prices(*market_odds_columns("B365", "result"))
    )
    draw_price_col = odds_column("B365", "draw")
    price_cols = ("WinPrice", draw_price_col, "LossPrice")
    expected_points = (
        POINTS_FOR_WIN / col("WinPrice") + POINTS_FOR_DRAW / col(draw_price_col)
    ) / overround(price_cols)
    return (
        played_appearances(
            priced_df,
            "League",
            "Season",
            "Team",
            "GoalsFor",
            "GoalsAgainst",
            *price_cols,
        )
        .groupBy("League", "Season", "Team")
        .agg(
            count("*").alias("Played"),
            F.sum(points()).alias("Points"),
            F.sum(expected_points).alias("ExpectedPoints"),
        )
        .withColumn("PointsRatio", col("Points") / col("ExpectedPoints"))
    )


def find_upsets(matches_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` underdog wins with the highest odds in each league and season.

    Spark applies the top-N limit within each task before the shuffle.
    """
    column_renames = {
        "Team": "Winner",
        "Opponent": "Loser",
        "GoalsFor": "WinnerGoals",
        "GoalsAgainst": "LoserGoals",
        "WinPrice": "WinnerPrice",
    }
    win_price_cols = odds_column("B365", "home"), odds_column("B365", "away")
    priced_df = filter_not_null(matches_df, "League", "Season").filter(
        are_valid_prices(*win_price_cols)
    )
    rank_window = Window.partitionBy("League", "Season").orderBy(
        desc("WinPrice"), "MatchID"
    )
    return (
        played_appearances(
            priced_df, "League", "Season", "MatchID", "LossPrice", *column_renames
        )
        .filter("GoalsFor > GoalsAgainst AND WinPrice > LossPrice")
        .withColumn("Place", row_number().over(rank_window))
        .filter(col("Place") <= top_n)
        .select(
            "League", "Season", col("Place").cast("long"), "MatchID", *column_renames
        )
        .withColumnsRenamed(column_renames)
    )

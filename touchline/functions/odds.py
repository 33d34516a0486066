"""Column expressions for decimal odds: validation, implied probabilities and bet settlement."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_divide, when

from touchline.schema import AWAY, HOME

# Over/under line for the total goals scored by both teams.
GOAL_LINE = 2.5

_WIN_CONDITIONS = {
    "home": f"{HOME.goals} > {AWAY.goals}",
    "draw": f"{HOME.goals} = {AWAY.goals}",
    "away": f"{HOME.goals} < {AWAY.goals}",
    "over": f"{HOME.goals} + {AWAY.goals} > {GOAL_LINE}D",
    "under": f"{HOME.goals} + {AWAY.goals} < {GOAL_LINE}D",
}


def are_valid_prices(*prices: str) -> Column:
    """Return true if all prices are finite and above 1. Spark orders NaN above infinity, so NaN is rejected too."""
    return expr(
        " AND ".join(f"{price} > 1 AND {price} < double('inf')" for price in prices)
    )


def overround(prices: Sequence[str]) -> Column:
    """Return the sum of 1 / price over a market, or null unless every price is valid."""
    implied_probabilities = [try_divide(lit(1.0), price) for price in prices]
    return when(are_valid_prices(*prices), reduce(operator.add, implied_probabilities))


def fair_probability(price: str, market: Sequence[str]) -> Column:
    """Return a price's implied probability with the market's margin removed."""
    return try_divide(lit(1.0), price) / overround(market)


def pick_wins(pick: str) -> Column:
    """Return true if a bet on `pick` wins given the full-time score."""
    return expr(_WIN_CONDITIONS[pick])

"""Reconcile published statistics against the source match rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from touchline.functions.scores import AWAY_WIN, DRAW, HOME_WIN
from touchline.operators.totals import rollup_aggregates
from touchline.schema import AWAY, HOME
from touchline.sources.storage import checkpoint

_BALANCED_CONDITION = """
    PublishedMatches = 2 * SourceRows - UnnamedSides
    AND PublishedOutcomes = 2 * (SourceRows - UncodedRows)
    AND PublishedGoals = SourceGoals
"""
_MAX_SEASONS_IN_ERROR = 10


class ReconciliationError(Exception):
    """Raised when a season's published statistics do not reconcile with its source rows."""


def reconcile(matches: DataFrame, published_stats: DataFrame) -> DataFrame:
    """Return source and published totals per season, raising ReconciliationError if they do not reconcile.

    The only differences allowed are those explained by null team names or rows without a valid result code.
    A season missing from either table is treated as having zero totals in that table.
    """
    has_valid_result = col("FullTimeResult").isin(HOME_WIN, DRAW, AWAY_WIN)
    row_count = count("*")
    source_totals = matches.groupBy("Season").agg(
        row_count.alias("SourceRows"),
        (row_count - count_distinct("MatchID")).alias("RepeatedRows"),
        (2 * row_count - count(HOME.team) - count(AWAY.team)).alias("UnnamedSides"),
        (row_count - count_if(has_valid_result)).alias("UncodedRows"),
        F.sum(zeroifnull(HOME.goals) + zeroifnull(AWAY.goals)).alias("SourceGoals"),
    )
    published_totals = published_stats.selectExpr(
        "Season",
        "TotalMatch AS PublishedMatches",
        "TotalWins + TotalLosses + TotalDraw AS PublishedOutcomes",
        "TotalGoals AS PublishedGoals",
    )
    totals = source_totals.unionByName(published_totals, allowMissingColumns=True)
    report = checkpoint(
        totals.groupBy("Season")
        .agg(*rollup_aggregates(totals.drop("Season").columns))
        .fillna(0)
    )

    mismatches = report.filter(f"NOT ({_BALANCED_CONDITION})").take(
        _MAX_SEASONS_IN_ERROR
    )
    if mismatches:
        raise ReconciliationError(
            f"Published statistics don't balance, for example: {mismatches}"
        )
    return report

"""Approximate summaries from mergeable sketches, so shuffle size does not grow with the number of matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
)

from touchline.functions.odds import are_valid_prices
from touchline.operators.matches import appearances
from touchline.schema import STATISTICS

# 2^14 registers give a standard error of 0.8%, which keeps even the worst of many estimates within 5%.
SKETCH_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_distinct_counts(matches: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct team and fixture counts per season, per league and overall.

    A fixture is an ordered pair of teams. HyperLogLog sketches are built once per league and season,
    then merged to each of the three grains.
    """

    def build_sketch_sql(*columns: str) -> str:
        # Hash first so that empty names are counted; a string sketch would skip them.
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {SKETCH_BITS})"

    sketches = matches.groupBy("Season", "League").agg(
        count("*").alias("RowCount"),
        expr(
            f"hll_union({build_sketch_sql('HomeTeam')}, {build_sketch_sql('AwayTeam')})"
        ).alias("Teams"),
        expr(build_sketch_sql("HomeTeam", "AwayTeam")).alias("Fixtures"),
    )
    grain = (
        when(grouping("Season") == 0, "season")
        .when(grouping("League") == 0, "league")
        .otherwise("all")
    )
    merged = sketches.groupingSets(
        [["Season"], ["League"], []], "Season", "League"
    ).agg(
        grain.alias("Grain"),
        F.sum("RowCount").alias("RowCount"),
        hll_sketch_estimate(hll_union_agg("Teams")).alias("TeamCount"),
        hll_sketch_estimate(hll_union_agg("Fixtures")).alias("FixtureCount"),
    )
    label = coalesce("Season", "League").alias("Label")
    counts = merged.select("Grain", label, "RowCount", "TeamCount", "FixtureCount")
    # Grouping sets return no rows for empty input, so ensure the grand total row exists.
    grand_total_row = matches.sparkSession.range(1).select(lit("all").alias("Grain"))
    return counts.join(grand_total_row, "Grain", "full").fillna(0)


def estimate_stat_quantiles(matches: DataFrame) -> DataFrame:
    """Return approximate percentiles per season of a side's six match statistics and its win odds."""
    measures = (*STATISTICS, "WinPrice")
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    summaries = [
        expr(
            f"struct(count({name}) AS ValueCount, "
            f"percentile_approx(double({name}), array({quantiles_sql}), {QUANTILE_ACCURACY}) AS Estimates) AS {name}"
        )
        for name in measures
    ]
    return (
        appearances(matches, "Season", *measures)
        .withColumn("WinPrice", when(are_valid_prices("WinPrice"), col("WinPrice")))
        .groupBy("Season")
        .agg(*summaries)
        .unpivot("Season", measures, "Measure", "Summary")
        .select(
            "Season",
            "Measure",
            "Summary.ValueCount",
            posexplode("Summary.Estimates").alias("At", "Estimate"),
        )
        .withColumn("Percentile", get(lit(list(PERCENTILES)), "At"))
        .select("Season", "Measure", "Percentile", "ValueCount", "Estimate")
    )

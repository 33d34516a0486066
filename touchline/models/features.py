"""Point-in-time team and league features, computed only from matches before a given date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, zeroifnull

# Typical per-match values for one team. Features are centred on these, so a key with no history gets 0.
PRIOR_MEANS = {
    "GoalsFor": 1.4,
    "GoalsAgainst": 1.4,
    "Shots": 12.0,
    "OpponentShots": 12.0,
    "ShotsOnTarget": 4.5,
    "OpponentShotsOnTarget": 4.5,
}
# Pseudo-count of matches at the prior mean, added to every average to stabilise short histories.
PRIOR_MATCHES = 8


def trailing_averages(
    df: DataFrame, key: str, metrics: Sequence[str], match_days: int, prefix: str
) -> DataFrame:
    """Per key and Date, compute each metric's smoothed mean over the previous `match_days`, minus its prior mean.

    Rows are pre-aggregated by day, so even a skewed key has at most one row per date in its window partition.
    Rolling sums are differences of two cumulative sums, so the cost does not depend on the window size.
    """
    sums = {f"{name}Sum": f"sum(greatest({name}, 0))" for name in metrics}
    counts = {f"{name}Count": f"count_if({name} >= 0)" for name in metrics}
    daily_totals = df.groupBy(key, "Date").agg(
        *[expr(sql).alias(name) for name, sql in (sums | counts).items()]
    )

    window = Window.partitionBy(key).orderBy("Date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = daily_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sums | counts}
    )

    def centred_mean(name: str) -> Column:
        total, count = (
            F.col(col) - zeroifnull(lag(col, match_days).over(window))
            for col in (f"{name}Sum", f"{name}Count")
        )
        return zeroifnull((total - PRIOR_MEANS[name] * count) / (count + PRIOR_MATCHES))

    return cumulative.select(
        key, "Date", *[centred_mean(name).alias(prefix + name) for name in metrics]
    )

"""Rank rows within groups without sorting a very large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from touchline.operators.ordered import OrderedRows
from touchline.operators.sizing import repartition_if_needed
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint


def add_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str],
    is_hot_key: Column | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `Place`, each row's rank by `score_cols` within its group. Ties share a rank and leave gaps, as in SQL RANK.

    Scores are sorted descending, in the column order given. Keys and scores must not be null. For groups
    matching `is_hot_key`, only the distinct scores are sorted, in segments if there are still too many.
    `num_partitions` optionally sets the number of shuffle partitions.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc, score_cols))
    rank = F.rank().over(rank_window).cast("long")
    if is_hot_key is None:
        return repartition_if_needed(df, num_partitions, *keys).withColumn(
            "Place", rank
        )

    hot_df = checkpoint(df.filter(is_hot_key))
    negated_scores = struct(*[(-col(name)).alias(name) for name in score_cols])
    score_counts = checkpoint(
        hot_df.groupBy(*keys, *score_cols)
        .agg(count("*").alias("Level"))
        .withColumn("Deficit", negated_scores)
    )
    cumulative_counts = (
        OrderedRows.of(score_counts, keys, ["Deficit"])
        .with_running_totals(LevelOrAhead=col("Level"))
        .rows
    )
    score_ranks = checkpoint(
        cumulative_counts.selectExpr(
            *keys, *score_cols, "LevelOrAhead - Level + 1 AS Place"
        )
    )
    non_skewed_df = repartition_if_needed(
        df.filter(~is_hot_key), num_partitions, *keys
    ).withColumn("Place", rank)
    return non_skewed_df.unionByName(
        join_lookup(hot_df, score_ranks, [*keys, *score_cols], tasks=num_partitions)
    )

"""Skew-aware window functions that spread a hot key's rows across tasks.

With a standard window over `PARTITION BY Team`, a team that appears in a third of all matches is processed
by a single task. Here only non-skewed keys use a standard window. Rows with hot keys are range-partitioned
into evenly sized segments. Windows run within each segment, and only a few rows per segment are shuffled
together to propagate results across segment boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.operators.sizing import estimate_partitions, repartition_if_needed
from touchline.operators.skew import detect_hot_keys
from touchline.sources.storage import checkpoint

SEGMENT = "Segment"

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def assign_segments(
    df: DataFrame, order: Sequence[str], num_segments: int | None = None
) -> DataFrame:
    """Range-partition by `order` and add an ascending segment ID. Defaults to Spark's usual shuffle sizing."""
    partition_args = [num_segments] if num_segments else []
    # Spark samples to choose range boundaries. Checkpoint so that all downstream reads see the same ones.
    return checkpoint(
        df.repartitionByRange(*partition_args, *order).withColumn(
            SEGMENT, spark_partition_id()
        )
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Keys must not be null, and `order` must be unique within a key."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    segmented: DataFrame | None
    segments: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Detect and segment hot keys. Rows are deduplicated in the shuffle that the windows already require."""
        is_hot_key = detect_hot_keys(df, keys)
        ordinary = df if is_hot_key is None else df.filter(~is_hot_key)
        num_partitions = estimate_partitions(ordinary)
        ordinary = ordinary.repartition(
            *([num_partitions] if num_partitions else []), *keys
        ).distinct()
        if is_hot_key is None:
            return cls(keys, order, ordinary, None)
        num_segments = estimate_partitions(df.filter(is_hot_key))
        hot_df = repartition_if_needed(
            df.filter(is_hot_key), num_segments, *keys, *order
        ).distinct()
        return cls(
            keys,
            order,
            ordinary,
            assign_segments(hot_df, [*keys, *order], num_segments),
            num_segments,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, for both hot and non-skewed keys."""
        return (
            self.ordinary
            if self.segmented is None
            else self.ordinary.unionByName(self.segmented.drop(SEGMENT))
        )

    def summarised(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `aggregate` to `rows`. It must group by at least the keys. Non-skewed keys need no extra shuffle."""
        ordinary = aggregate(self.ordinary)
        return (
            ordinary
            if self.segmented is None
            else ordinary.unionByName(aggregate(self.segmented.drop(SEGMENT)))
        )

    def with_running_totals(self, **amounts: Column) -> "OrderedRows":
        """Add a per-key running total column for each named amount, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ordinary = self.ordinary.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        segmented = (
            None
            if self.segmented is None
            else self._running_totals_across_cuts(amounts)
        )
        return replace(self, ordinary=ordinary, segmented=segmented)

    def with_nearby(self, reach: int, columns: WindowColumns) -> "OrderedRows":
        """Add window `columns` whose frames span at most `reach` preceding or following rows within the key."""
        segmented = (
            None if self.segmented is None else self._nearby_across_cuts(reach, columns)
        )
        return replace(
            self,
            ordinary=self.ordinary.withColumns(columns(self._window())),
            segmented=segmented,
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _by_segment(self) -> DataFrame:
        return repartition_if_needed(self.segmented, self.segments, *self.keys, SEGMENT)

    def _running_totals_across_cuts(self, amounts: Mapping[str, Column]) -> DataFrame:
        preceding_segments = (
            Window.partitionBy(*self.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.segmented.groupBy(*self.keys, SEGMENT)
            .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
            .select(
                *self.keys,
                SEGMENT,
                count("*").over(preceding_segments).alias("EarlierSegments"),
                struct(
                    *[
                        F.sum(name).over(preceding_segments).alias(name)
                        for name in amounts
                    ]
                ).alias("Carried"),
            )
            .filter("EarlierSegments > 0")
        )
        running_window = self._window(SEGMENT).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) + zeroifnull(f"Carried.{name}")
            for name, amount in amounts.items()
        }
        # Safe to broadcast: each boundary splits at most one key, so there are fewer offset rows than segments.
        joined = self._by_segment().join(
            broadcast(offsets), [*self.keys, SEGMENT], "left"
        )
        return joined.withColumns(totals).drop("EarlierSegments", "Carried")

    def _nearby_across_cuts(self, reach: int, columns: WindowColumns) -> DataFrame:
        """Compute window columns per segment, handling boundary rows with a second window over only the segment ends."""
        segment_window = self._window(SEGMENT)
        row_number = F.row_number().over(segment_window)
        segment_size = count("*").over(
            segment_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        boundary_distance = {
            "FromEnd": least(row_number, segment_size - row_number + 1)
        }

        df = self._by_segment()
        interior_df = df.withColumns(
            boundary_distance | columns(segment_window)
        ).filter(col("FromEnd") > reach)
        boundary_df = (
            df.withColumns(boundary_distance)
            .filter(col("FromEnd") <= 2 * reach)
            .withColumns(columns(self._window()))
            .filter(col("FromEnd") <= reach)
        )
        return interior_df.unionByName(boundary_df).drop("FromEnd")

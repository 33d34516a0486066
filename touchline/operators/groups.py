"""Helpers for per-group processing in NumPy, which is only safe for groups known to fit in memory."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint

# Maximum number of rows from one group that a task may hold in memory.
ROWS_PER_TASK = 1_000_000


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by the same keys, even if they share lineage.

    Spark confuses columns that both sides inherit from a common source, so the right side is re-aliased.
    """
    aliased_right = right.selectExpr(*[f"{name} AS {name}" for name in right.columns])
    return left.groupBy(*map(col, keys)).cogroup(aliased_right.groupBy(*map(col, keys)))


@dataclass(frozen=True)
class GroupSizes:
    """Tracks which groups fit in a single task and which must be split. Keys must not be null."""

    keys: list[str]
    total_rows: int
    oversized_rows: int
    oversized_keys: DataFrame

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], rows_per_task: int
    ) -> "GroupSizes":
        """Count the rows per group and flag groups with more than `rows_per_task` as oversized."""
        sizes = df.groupBy(*keys).agg(count("*").alias("Rows"))
        is_oversized = col("Rows") > rows_per_task
        total_rows, oversized_rows = sizes.agg(
            zeroifnull(F.sum("Rows")),
            zeroifnull(F.sum(when(is_oversized, col("Rows")))),
        ).first()
        oversized_keys = sizes.where(is_oversized).select(*keys)
        return cls(
            list(keys),
            total_rows,
            oversized_rows,
            checkpoint(oversized_keys) if oversized_rows else oversized_keys,
        )

    def fitting(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that fit in a single task."""
        return (
            join_lookup(df, self.oversized_keys, self.keys, "left_anti")
            if self.oversized_rows
            else df
        )

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are too large for a single task."""
        return join_lookup(df, self.oversized_keys, self.keys, "left_semi")

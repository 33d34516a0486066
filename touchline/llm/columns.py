"""Helpers for transforming a DataFrame while preserving its existing columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle dots and backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]

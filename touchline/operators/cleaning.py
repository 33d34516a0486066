"""Clean match rows before aggregation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import LongType, StructField

from touchline.schema import (
    HALF_TIME_COLUMNS,
    MATCH_SCHEMA,
    ODDS_COLUMNS,
    SOURCE_RENAMES,
    STATISTIC_COLUMNS,
    UNKNOWN,
)

UNUSED_COLUMNS = ("Time", *ODDS_COLUMNS)
FILL_VALUES = dict.fromkeys(HALF_TIME_COLUMNS, 0) | dict.fromkeys(
    STATISTIC_COLUMNS, UNKNOWN
)


def conform_to_schema(matches: DataFrame) -> DataFrame:
    """Rename and cast the columns of a table that bypassed ingest to match the data lake schema.

    Dots are removed from column names, Time is cast to string and counts such as 15.0 to integers. Other columns are
    kept. As in ingest, a fractional count such as 4.5 is invalid: evaluating it raises an error that names the column.
    """
    renamed = matches.withColumnsRenamed(SOURCE_RENAMES).replace(math.nan, None)
    present_fields = [field for field in MATCH_SCHEMA if field.name in renamed.columns]
    return renamed.withColumns(
        {field.name: _cast_without_loss(field) for field in present_fields}
    )


def _cast_without_loss(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType != LongType():
        return value.cast(field.dataType)
    cast_error = raise_error(
        concat(lit(f"{field.name} must be a whole number, not "), value.cast("string"))
    )
    return when(value.cast("double") % 1 != 0, cast_error).otherwise(
        value.cast("decimal(20, 0)").cast("long")
    )


def drop_unused_columns(matches: DataFrame) -> DataFrame:
    """Drop the kick-off time and odds columns, ignoring any that are missing."""
    return matches.drop(*UNUSED_COLUMNS)


def fill_missing_values(matches: DataFrame) -> DataFrame:
    """Set missing half-time goals to 0 and mark missing statistics as unknown.

    Raise ValueError if any of these columns is missing, since the input is then not a match table.
    """
    missing_columns = sorted(set(FILL_VALUES) - set(matches.columns))
    if missing_columns:
        raise ValueError(
            f"The match table lacks columns that must be filled: {', '.join(missing_columns)}"
        )
    return matches.fillna(FILL_VALUES)


def clean_matches(matches: DataFrame) -> DataFrame:
    """Drop unused columns and fill missing values for the season statistics. This operation is idempotent."""
    return fill_missing_values(drop_unused_columns(matches))

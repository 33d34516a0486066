"""Parse season labels and kick-off times. Malformed input parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_date,
    md5,
    nullif,
    regexp_extract,
    substring,
    when,
)

# Nominal season start and end dates as (month, day).
SEASON_START_MONTH_DAY = (8, 1)
SEASON_END_MONTH_DAY = (5, 31)

IRREGULAR_SEASON_PARTITION = "irregular"


def _extract_int(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit("")).cast("int")


def season_dates(season: str = "Season") -> dict[str, Column]:
    """Return `SeasonStartDate` and `SeasonEndDate`, each null unless its year in the label is four digits."""
    first_year = _extract_int(season, r"^([0-9]{4})(?:-|\z)")
    second_year = _extract_int(season, r"^[^-]*-([0-9]{4})(?:-|\z)")
    return {
        "SeasonStartDate": make_date(first_year, *map(lit, SEASON_START_MONTH_DAY)),
        "SeasonEndDate": make_date(second_year, *map(lit, SEASON_END_MONTH_DAY)),
    }


def start_year(season: str = "Season") -> Column:
    """Return the first year of a well-formed label (two consecutive years, like `1993-1994`), otherwise null."""
    first_year = substring(season, 1, 4).try_cast("int")
    second_year = substring(season, 6, 4).try_cast("int")
    return when(
        col(season).rlike(r"^[0-9]{4}-[0-9]{4}\z") & (second_year - first_year == 1),
        first_year,
    )


def season_partition(season: str = "Season") -> Column:
    """Return a season's partition value: its label if well-formed, otherwise a shared fallback value.

    This keeps free text out of directory names and limits a table to 10,000 partitions.
    """
    return when(start_year(season).isNotNull(), col(season)).otherwise(
        IRREGULAR_SEASON_PARTITION
    )


def season_key(season: Column) -> Column:
    """Return a path-safe key: the label if it is 1-16 digits or hyphens, otherwise a hash. Null is treated as empty."""
    label = coalesce(season, lit(""))
    return when(label.rlike(r"^[0-9-]{1,16}\z"), label).otherwise(
        concat(lit("other-"), md5(label))
    )


def kickoff_hour(time: str = "Time") -> Column:
    """Return the hour of a valid time such as `9:30` or `15:00:00`, otherwise null."""
    return _extract_int(time, r"^([01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2}\z")

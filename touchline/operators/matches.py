"""Base views of the match table used by reports.

* *Distinct* matches are deduplicated to one row per match.
* A *played* match is a distinct match between two different, non-null teams with a full-time score.
* An *appearance* is a match from one side's perspective, with columns such as Team, Opponent and GoalsFor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchline.operators.sizing import estimate_partitions, repartition_if_needed
from touchline.schema import (
    AWAY,
    HOME,
    STATISTICS,
    STATISTIC_COLUMNS,
    UNKNOWN,
    Side,
    odds_column,
)


def _side_column_mapping(side: Side, opponent: Side) -> dict[str, str]:
    return {
        "Team": side.team,
        "Opponent": opponent.team,
        "GoalsFor": side.goals,
        "GoalsAgainst": opponent.goals,
        "HalfTimeFor": side.half_time_goals,
        "HalfTimeAgainst": opponent.half_time_goals,
        "WinPrice": odds_column("B365", side.name),
        "LossPrice": odds_column("B365", opponent.name),
        **{name: side.statistic(name) for name in STATISTICS},
        **{f"Opponent{name}": opponent.statistic(name) for name in STATISTICS},
    }


# For each side, maps appearance columns to their source columns in the match table.
_SIDE_COLUMN_MAPPINGS = {
    HOME: _side_column_mapping(HOME, AWAY),
    AWAY: _side_column_mapping(AWAY, HOME),
}


def is_played() -> Column:
    """Return a predicate for rows with two different, non-null teams and full-time goals for both sides."""
    return expr(
        f"{HOME.team} != {AWAY.team} AND {HOME.goals} IS NOT NULL AND {AWAY.goals} IS NOT NULL"
    )


def distinct_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Return MatchID and the given columns, deduplicated to one row per match.

    Duplicates are identical in every column, so DISTINCT is sufficient. Large tables are repartitioned first;
    otherwise each task would hold all the rows of its input files in memory.
    """
    df = matches.selectExpr(*dict.fromkeys(["MatchID", *columns]))
    return repartition_if_needed(df, estimate_partitions(df), "MatchID").distinct()


def played_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Return MatchID and the given columns, with one row per played match."""
    return distinct_matches(matches.filter(is_played()), *columns)


def appearances(matches: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each match row into two rows, one per side, in a single scan.

    `columns` may include any match column, `Side`, and these side-relative columns: Team, Opponent,
    GoalsFor, GoalsAgainst, HalfTimeFor, HalfTimeAgainst, WinPrice, LossPrice, the team's six statistics
    (e.g. Shots) and the opponent's (e.g. OpponentShots). Statistics marked as unknown become null.
    """
    side_cols = [
        name
        for name in columns
        if name == "Side" or name in _SIDE_COLUMN_MAPPINGS[HOME]
    ]
    shared_cols = [name for name in columns if name not in side_cols]
    struct_fields = (
        ", ".join(f"{_side_column_sql(side, name)} AS {name}" for name in side_cols)
        for side in _SIDE_COLUMN_MAPPINGS
    )
    unpivot_expr = "inline(array(struct({}), struct({})))".format(*struct_fields)
    return matches.selectExpr(*shared_cols, unpivot_expr).selectExpr(*columns)


def _side_column_sql(side: Side, name: str) -> str:
    if name == "Side":
        return f"'{side.name}'"
    source_col = _SIDE_COLUMN_MAPPINGS[side][name]
    return (
        f"nullif({source_col}, {UNKNOWN})"
        if source_col in STATISTIC_COLUMNS
        else source_col
    )


def get_source_columns(*columns: str) -> list[str]:
    """Return the match columns needed to derive the given appearance columns."""
    return list(
        dict.fromkeys(
            mapping.get(name, name)
            for name in columns
            if name != "Side"
            for mapping in _SIDE_COLUMN_MAPPINGS.values()
        )
    )


def distinct_appearances(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the home and away appearances for each distinct match."""
    return appearances(
        distinct_matches(matches, *get_source_columns(*columns)), *columns
    )


def played_appearances(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the home and away appearances for each played match."""
    return distinct_appearances(matches.filter(is_played()), *columns)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))

"""Test data builders and DataFrame assertion helpers."""

import io
import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schema import DOWNLOAD_SCHEMA, FILTER_SCHEMA, MATCH_SCHEMA, UPDATE_SCHEMA
from touchline.session import temporary_settings
from touchline.sources import tables

SCHEMAS = {
    tables.MATCHES: MATCH_SCHEMA,
    tables.UPDATES: UPDATE_SCHEMA,
    tables.DOWNLOADS: DOWNLOAD_SCHEMA,
    tables.FILTERS: FILTER_SCHEMA,
}
FEED_START = datetime(2025, 2, 1)


def match(
    match_id: int,
    home: str | None,
    away: str | None,
    home_goals=None,
    away_goals=None,
    **columns,
) -> dict:
    """Build a match row, deriving FullTimeResult from the score unless it is overridden."""
    has_score = home_goals is not None and away_goals is not None
    return dict.fromkeys(MATCH_SCHEMA.fieldNames()) | {
        "MatchID": match_id,
        "League": "First",
        "Season": "2019-2020",
        "Date": date(2019, 9, 1),
        "HomeTeam": home,
        "AwayTeam": away,
        "FullTimeHomeTeamGoals": home_goals,
        "FullTimeAwayTeamGoals": away_goals,
        "FullTimeResult": (
            "DHA"[(home_goals > away_goals) - (home_goals < away_goals)]
            if has_score
            else None
        ),
        **columns,
    }


def update(
    update_id: int, offset_hours: float, match_row: dict, delay_hours: float = 0.0
) -> dict:
    """Build an upsert event for a match, published `offset_hours` after FEED_START."""
    published_at = FEED_START + timedelta(hours=offset_hours)
    received_at = published_at + timedelta(hours=delay_hours)
    return {
        "UpdateID": update_id,
        "PublishedAt": published_at,
        "ReceivedAt": received_at,
        "Withdrawn": False,
        **match_row,
    }


def make_delete_update(
    update_id: int, offset_hours: float, match_id: int, delay_hours: float = 0.0
) -> dict:
    """Build a delete event for a match."""
    return update(update_id, offset_hours, {"MatchID": match_id}, delay_hours) | {
        "Withdrawn": True
    }


def make_download(file_id: int, file_name: str, content: str | None) -> dict:
    """Build a row for the downloads table."""
    return {"FileID": file_id, "FileName": file_name, "Content": content}


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = MATCH_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def append_input_rows(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table in `data_dir` as a new Parquet file."""
    table_dir = Path(tables.table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), part_file
    )


def read_input_rows(data_dir: str, table: str = tables.MATCHES) -> list[dict]:
    """Read an input table into a list of dicts without using Spark."""
    return pq.read_table(tables.table_path(data_dir, table)).to_pylist()


def get_distinct_played_matches(rows: Iterable[dict]) -> list[dict]:
    """Return the played matches, deduplicated by MatchID."""
    required_columns = (
        "HomeTeam",
        "AwayTeam",
        "FullTimeHomeTeamGoals",
        "FullTimeAwayTeamGoals",
    )
    distinct_rows = {row["MatchID"]: row for row in rows}.values()
    return [
        row
        for row in distinct_rows
        if None not in map(row.get, required_columns)
        and row["HomeTeam"] != row["AwayTeam"]
    ]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows of a DataFrame or Arrow table as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows = sorted(collect_tuples(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the reference SQL result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows(df, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def temporary_conf(spark: SparkSession, key: str, value: str | int):
    """Return a context manager that temporarily overrides one Spark session config value."""
    return temporary_settings(spark, {key: value})


@contextmanager
def stop_at_call(target, func_name: str, call_number: int):
    """Simulate a process crash just before the nth call to a function and assert that the block fails."""
    original_func = getattr(target, func_name)
    call_counter = count(1)

    def inject_failure(*args):
        if next(call_counter) == call_number:
            raise OSError("made-up stop")
        return original_func(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(target, func_name, inject_failure)
        yield

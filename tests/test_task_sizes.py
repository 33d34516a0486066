"""Tests that task and file sizes stay bounded as tables grow, without changing results."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_input_rows,
    match,
    get_physical_plan,
    temporary_conf,
    collect_tuples,
    update,
    make_delete_update,
)
from touchline.betting.expected_sql import FLAT_STAKE_RETURNS
from touchline.betting.queries import flat_stake_backtest
from touchline.dashboard.expected_sql import HEADLINE_TOTALS, MATCH_LOG
from touchline.dashboard.queries import dashboard_filtered_totals, team_match_log
from touchline.league.expected_sql import (
    PRE_MATCH_FORM,
    LONGEST_STREAKS,
    TABLE_PROGRESSION,
)
from touchline.league.queries import (
    standings_progression,
    team_form_before_match,
    team_longest_streaks,
)
from touchline.operators import sizing, skew
from touchline.operators.id_sets import build_id_set, filter_by_id_set
from touchline.quality import rules
from touchline.quality.rules import VALID_TABLE, quarantine_matches
from touchline.sources import partitioned, tables
from touchline.sources.match_csv import read_match_csv, write_match_csv
from touchline.streaming.expected_sql import CURRENT_MATCHES, LIVE_SEASON_TOTALS
from touchline.streaming.queries import stream_team_season_stats, stream_upsert_matches
from touchline.updates import snapshots
from touchline.updates.expected_sql import (
    CURRENT_SEASON_STATS,
    MERGED_MATCHES,
    UPDATED_MATCHES,
)
from touchline.updates.match_table import current_matches
from touchline.updates.queries import incremental_season_stats, upsert_match_updates

MATCHES, ROWS_PER_TASK = 600, 60


def make_skewed_matches() -> list[dict]:
    """Build rows in which one team hosts every third match and the first ten rows are duplicated."""
    rows = [
        match(
            i,
            f"Home {i % 101}" if i % 3 else "Host",
            f"Away {i % 97}",
            i % 4,
            i % 7 % 3,
            League=f"League {i % 40}",
            Date=date(2020, 1, 1) + timedelta(i % 23),
            B365HomeTeam=1.5 + i % 5,
        )
        for i in range(MATCHES)
    ]
    return rows + rows[:10]


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Return a data directory with far more matches than the session's shuffle partitions are sized for."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    append_input_rows(tmp_path, tables.MATCHES, make_skewed_matches())
    return str(tmp_path)


@pytest.fixture
def updated_dir(crowded_dir, monkeypatch):
    """Extend `crowded_dir` with match updates, inserts and one delete."""
    monkeypatch.setattr(snapshots, "RANGE_IDS", 20)
    upserts = [
        update(100 + i, 1, match(i, "Host", "Away 1", 5, 5)) for i in range(-64, 700, 9)
    ]
    append_input_rows(
        crowded_dir, tables.UPDATES, [*upserts, make_delete_update(900, 2, 63)]
    )
    return crowded_dir


@pytest.fixture
def written(monkeypatch):
    """Capture each DataFrame written through `partitioned.write_parquet`."""
    written_dfs = []
    original_write = partitioned.write_parquet

    def record_write(df, *args):
        written_dfs.append(df)
        original_write(df, *args)

    monkeypatch.setattr(partitioned, "write_parquet", record_write)
    return written_dfs


def assert_one_sized_shuffle(df) -> None:
    assert (
        get_physical_plan(df).count(") Exchange") == 1
        and min(shuffles(df, "Piece")) >= MATCHES / ROWS_PER_TASK
    )


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            row.Task for row in df.withColumn("Task", spark_partition_id()).collect()
        ).values()
    )


def shuffles(df, *keys: str) -> list[int]:
    """Return the partition count of each planned shuffle that hash-partitions on exactly `keys`."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return [
        int(count)
        for count in re.findall(
            rf"Arguments: hashpartitioning\({keys_pattern}(\d+)\)",
            get_physical_plan(df),
        )
    ]


def test_streaks_task_size_is_bounded_for_non_hot_keys(spark, crowded_dir):
    streaks_df = team_longest_streaks(spark, crowded_dir)
    assert max(shuffles(streaks_df, "Team")) > MATCHES / ROWS_PER_TASK
    assert get_max_partition_rows(streaks_df) <= 2 * ROWS_PER_TASK
    assert_matches_sql(streaks_df, crowded_dir, LONGEST_STREAKS)


def test_cells_expanded_from_small_filter_file_are_not_broadcast(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    seasons = ["2018-2019", "2019-2020"]
    teams = [f"Away {i}" for i in range(90)]
    append_input_rows(
        crowded_dir,
        tables.FILTERS,
        [{"FilterID": i, "Seasons": seasons, "Teams": teams[i:]} for i in range(4)],
    )
    totals_df = dashboard_filtered_totals(spark, crowded_dir)
    assert (
        "Broadcast" not in get_physical_plan(totals_df)
        and min(shuffles(totals_df, "Cell")) >= 10
    )
    assert_matches_sql(totals_df, crowded_dir, HEADLINE_TOTALS)


def test_form_task_size_is_bounded_with_hot_key(spark, crowded_dir):
    append_input_rows(
        crowded_dir,
        tables.MATCHES,
        [match(-i, "Host", f"Guest {i}", i % 3, 1) for i in range(1, MATCHES)],
    )
    form_df = team_form_before_match(spark, crowded_dir)
    assert min(shuffles(form_df, "Team", "Segment")) > MATCHES / ROWS_PER_TASK
    assert max(shuffles(form_df, "Team")) > 2 * MATCHES / ROWS_PER_TASK
    assert_matches_sql(form_df, crowded_dir, PRE_MATCH_FORM)


def test_standings_progression_task_size_is_bounded(spark, crowded_dir):
    progression_df = standings_progression(spark, crowded_dir)
    assert (
        min(shuffles(progression_df, "League", "Season", "MatchNumber"))
        >= 2 * MATCHES / ROWS_PER_TASK
    )
    assert_matches_sql(progression_df, crowded_dir, TABLE_PROGRESSION)


def test_key_exceeding_rows_per_task_is_hot_regardless_of_share(spark, crowded_dir):
    df = spark.range(5000).selectExpr(f"greatest(id, {ROWS_PER_TASK}) AS Key")
    assert df.filter(skew.detect_hot_keys(df, ["Key"])).count() == ROWS_PER_TASK + 1


def test_match_log_deduplication_task_size_is_bounded(spark, crowded_dir):
    match_log_df = team_match_log(spark, crowded_dir)
    assert get_max_partition_rows(match_log_df) / 2 <= 1.5 * ROWS_PER_TASK
    assert_matches_sql(match_log_df, crowded_dir, MATCH_LOG)


def test_streaming_match_table_initial_load_uses_one_sized_shuffle(
    spark, updated_dir, written
):
    assert_matches_sql(
        stream_upsert_matches(spark, updated_dir), updated_dir, CURRENT_MATCHES
    )
    assert_one_sized_shuffle(written[0])


def test_match_table_read_avoids_sort_after_few_updates(spark, updated_dir):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Sort" not in get_physical_plan(upsert_match_updates(spark, updated_dir))


def test_match_table_read_task_size_is_bounded_after_many_updates(
    spark, updated_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    merged_df = upsert_match_updates(spark, updated_dir)
    assert get_max_partition_rows(merged_df) <= 1.5 * ROWS_PER_TASK
    assert_matches_sql(merged_df, updated_dir, MERGED_MATCHES)


def test_id_set_membership_is_exact_for_sparse_ids(spark):
    members = [
        (value,) for value in (-(2**63), -65, -1, 0, 31, 63, 64, 10**15, 2**63 - 1)
    ]
    non_members = [
        (value,)
        for value in (None, 1 - 2**63, -64, -2, 1, 32, 127, 10**15 + 64, 2**63 - 2)
    ]
    df = spark.createDataFrame(members + non_members, "Id long")
    id_set = build_id_set(spark.createDataFrame(members * 2, "Id long"), "Id")
    assert_rows(filter_by_id_set(df, "Id", id_set), members)
    assert_rows(filter_by_id_set(df, "Id", id_set, listed=False), non_members)


def test_partitioned_table_refresh_shuffles_only_updates(spark, warehouse, updated_dir):
    published_df = warehouse.replace(
        "matches", tables.read_matches(spark, updated_dir), "Date"
    )
    current_df = current_matches(
        published_df, tables.read_updates(spark, updated_dir), "Date"
    )
    snapshot_plan, _, updates_plan = (
        get_physical_plan(current_df)
        .partition("\n\n")[0]
        .partition("BroadcastExchange")
    )
    assert (
        "Scan parquet" in snapshot_plan
        and "Exchange" not in snapshot_plan
        and "Scan parquet" not in updates_plan
    )
    replaced_df = warehouse.replace("matches", current_df, "Date", clustered=True)
    assert len(replaced_df.inputFiles()) <= len(published_df.inputFiles()) + 1
    assert_matches_sql(replaced_df, updated_dir, f"SELECT * FROM {UPDATED_MATCHES}")


def test_clustered_rows_are_written_without_repartitioning(spark, warehouse):
    df = spark.range(0, 6, 1, 3).selectExpr("id", "DATE'2020-01-01' AS Date")
    replaced_df = warehouse.replace("days", df, "Date", clustered=True)
    assert len(replaced_df.inputFiles()) == 3
    assert_rows(replaced_df, collect_tuples(df))


def test_current_matches_are_reclustered_after_shuffle_join(
    spark, updated_dir, as_if_huge
):
    current_df = current_matches(
        tables.read_matches(spark, updated_dir),
        tables.read_updates(spark, updated_dir),
        "Date",
    )
    date_partition_pairs = set(
        collect_tuples(current_df.select("Date", spark_partition_id()))
    )
    assert len(date_partition_pairs) == len({day for day, _ in date_partition_pairs})
    assert_matches_sql(current_df, updated_dir, f"SELECT * FROM {UPDATED_MATCHES}")


def test_backtest_preaggregates_by_day_and_bounds_task_size(spark, crowded_dir):
    returns_df = flat_stake_backtest(spark, crowded_dir)
    assert not shuffles(returns_df, "League", "Pick", "Date")
    assert min(shuffles(returns_df, "League", "Pick")) >= MATCHES / ROWS_PER_TASK
    assert_matches_sql(returns_df, crowded_dir, FLAT_STAKE_RETURNS)


def test_incremental_stats_initial_load_uses_one_sized_shuffle(
    spark, updated_dir, written
):
    assert_matches_sql(
        incremental_season_stats(spark, updated_dir), updated_dir, CURRENT_SEASON_STATS
    )
    assert_one_sized_shuffle(written[0])


def test_streaming_stats_initial_load_uses_one_sized_shuffle(
    spark, updated_dir, written
):
    assert_matches_sql(
        stream_team_season_stats(spark, updated_dir), updated_dir, LIVE_SEASON_TOTALS
    )
    assert_one_sized_shuffle(written[0])


def test_valid_and_quarantined_matches_are_written_without_a_sort(
    spark, warehouse, crowded_dir, monkeypatch
):
    append_input_rows(crowded_dir, tables.MATCHES, [match(-1, "A", "A", 1, 0)])
    plans, original_write = [], rules.write_parquet

    def explain_and_write(df, path, partition_by):
        table = warehouse.qualified("explained")
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet PARTITIONED BY ({partition_by})"
        )
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}", rows=df
            ).first()[0]
        )
        original_write(df, path, partition_by)

    monkeypatch.setattr(rules, "write_parquet", explain_and_write)
    assert (
        quarantine_matches(warehouse, tables.read_matches(spark, crowded_dir)).count()
        == 1
    )
    assert warehouse.read(VALID_TABLE).count() == len(make_skewed_matches())
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_csv_export_limits_rows_per_file(spark, crowded_dir):
    matches_df = tables.read_matches(spark, crowded_dir)
    export_dir = f"{crowded_dir}/export"
    write_match_csv(matches_df, export_dir, rows_per_file=100)
    exported_df = read_match_csv(spark, export_dir)
    assert (
        max(Counter(collect_tuples(exported_df.select(input_file_name()))).values())
        == 100
    )
    assert_rows(exported_df, collect_tuples(matches_df))

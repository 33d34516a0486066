"""Tests for merging updates into stored tables: rewrite scope, idempotency and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    create_df,
    match,
    get_physical_plan,
    stop_at_call,
    collect_tuples,
    update,
    make_delete_update,
)
from touchline.operators.totals import season_stats
from touchline.plans.transform import STATS_TABLE, publish_season_stats
from touchline.schema import UPDATE_SCHEMA
from touchline.sources import versioned
from touchline.sources.partitioned import (
    COMPACTION_FOLDER_COUNT,
    KeyedRows,
    id_range_bucket,
)
from touchline.sources.warehouse import Warehouse
from touchline.updates.match_table import MatchTable
from touchline.updates.season_stats import SeasonStatsTable
from touchline.updates.snapshots import SnapshotChangedError

SNAPSHOT = [
    match(1, "A", "B", 1, 0, Season="2000-2001"),
    match(2, "A", "B", 2, 2, HomeTeamShots=9),
    match(2, "A", "B", 2, 2, HomeTeamShots=9),
    match(3, "C", "A", 0, 1),
    match(4, "B", "C", 4, 0, Season="2018-2019"),
    match(5, "D", "A", 1, 1),
]
CORRECTED = match(2, "A", "B", 3, 2)
MOVED = match(4, "B", "C", 4, 0)
NEW = match(6, "E", None, 0, 0, Season="")
UPDATES = [
    update(11, 5, CORRECTED),
    update(10, 5, match(2, "A", "B", 9, 9)),
    update(12, 1, SNAPSHOT[3]),
    update(13, 1, MOVED),
    make_delete_update(14, 7, 5),
    update(15, 1, NEW),
    make_delete_update(16, 7, 99),
]
EXPECTED_CURRENT = [SNAPSHOT[0], CORRECTED, SNAPSHOT[3], MOVED, NEW]
EXPECTED_CHANGES = [
    (1, 1, "unchanged"),
    (2, 3, "updated"),
    (3, 0, "unchanged"),
    (4, 4, "updated"),
    (6, 0, "inserted"),
]


def merged(warehouse, updates):
    table = MatchTable(warehouse, create_df(warehouse.spark, SNAPSHOT))
    table.merge(create_df(warehouse.spark, updates, UPDATE_SCHEMA))
    return table.read().select("MatchID", "FullTimeHomeTeamGoals", "ChangeType")


def applied(warehouse, updates):
    table = SeasonStatsTable(warehouse, create_df(warehouse.spark, SNAPSHOT))
    table.apply(create_df(warehouse.spark, updates, UPDATE_SCHEMA))
    return table.read()


@pytest.fixture(params=[merged, applied])
def job(request, spark):
    """Return a function that opens a table and applies an update batch, along with its expected rows."""
    return request.param, (
        EXPECTED_CHANGES
        if request.param is merged
        else collect_tuples(season_stats(create_df(spark, EXPECTED_CURRENT)))
    )


def list_data_files(warehouse):
    return set(Path.from_uri(warehouse.root).rglob("*.parquet"))


def test_only_affected_season_partitions_are_rewritten(spark, warehouse):
    def get_partition_files(df, season):
        return {
            file for file in df.inputFiles() if f"SeasonPartition={season}/" in file
        }

    unaffected_files = get_partition_files(applied(warehouse, []), "2000-2001")
    stats_df = applied(warehouse, UPDATES)

    assert_rows(
        stats_df, collect_tuples(season_stats(create_df(spark, EXPECTED_CURRENT)))
    )
    assert (
        unaffected_files
        and get_partition_files(stats_df, "2000-2001") == unaffected_files
    )
    assert not get_partition_files(stats_df, "2018-2019")


def test_merge_writes_only_one_row_per_affected_match(warehouse):
    merged(warehouse, [])
    initial_files = list_data_files(warehouse)

    assert_rows(merged(warehouse, UPDATES), EXPECTED_CHANGES)
    new_files = map(pq.ParquetFile, list_data_files(warehouse) - initial_files)
    written_ids = [
        row["MatchID"] for file in new_files for row in file.read().to_pylist()
    ]
    assert initial_files < list_data_files(warehouse) and sorted(written_ids) == [
        2,
        3,
        4,
        5,
        6,
        99,
    ]


def test_lookup_prunes_partitions_and_compaction_bounds_folder_count(spark, warehouse):
    version_store = warehouse.versions("rows")
    df = spark.range(100).selectExpr("id", "0 AS batch")
    table = KeyedRows.of(
        version_store, df.schema, "id", id_range_bucket("id", 10, 1000), {}
    ).loaded(df)
    for batch_id in range(1, 11):
        table = table.upserted(
            spark.range(42, 44).selectExpr("id", f"{batch_id} AS batch")
        )
        version_store.commit({})
        assert len(table.paths()) <= 10 + COMPACTION_FOLDER_COUNT

    result_df = table.lookup(spark.range(41, 43))
    assert_rows(result_df, [(41, 0), (42, 10)])
    assert len(
        {Path(file).parent.name for file in result_df.inputFiles()}
    ) == 1 and "Python" not in get_physical_plan(result_df)
    assert table.read().count() <= 100 + 2 * COMPACTION_FOLDER_COUNT


def test_replayed_and_stale_updates_are_ignored(warehouse, job):
    run_job, expected = job
    run_job(warehouse, UPDATES)
    files_before = list_data_files(warehouse)
    stale_updates = [
        update(20, 6, SNAPSHOT[5]),
        update(21, 6, match(99, "A", "B", 1, 0)),
        make_delete_update(9, 5, 2),
    ]

    assert_rows(run_job(warehouse, UPDATES), expected)
    assert_rows(run_job(warehouse, stale_updates), expected)
    assert list_data_files(warehouse) == files_before


@pytest.mark.parametrize("commit", [1, 2], ids=["load", "batch"])
def test_rerun_after_crash_does_not_lose_or_duplicate_rows(
    spark, warehouse, job, commit
):
    run_job, expected = job
    with stop_at_call(versioned, "write_marker", commit):
        run_job(warehouse, UPDATES)

    warehouse_without_catalog = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_restarted"
    )
    assert_rows(run_job(warehouse_without_catalog, UPDATES), expected)


def test_read_ignores_partial_commit_and_does_not_modify_files(spark, warehouse):
    applied(warehouse, UPDATES)
    marker_path = Path.from_uri(warehouse.folder(STATS_TABLE)) / "_current_0.json"
    versioned.write_marker(spark, str(marker_path), marker_path.read_text()[:100])
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in Path.from_uri(warehouse.root).rglob("*")
    }

    assert_rows(
        warehouse.read(STATS_TABLE),
        collect_tuples(season_stats(create_df(spark, SNAPSHOT))),
    )
    assert {
        file: file.stat().st_mtime_ns
        for file in Path.from_uri(warehouse.root).rglob("*")
    } == mtimes_before
    assert_rows(
        applied(warehouse, UPDATES),
        collect_tuples(season_stats(create_df(spark, EXPECTED_CURRENT))),
    )


def test_incremental_updates_and_full_refreshes_can_be_interleaved(spark, warehouse):
    def assert_published(rows):
        assert_rows(
            spark.table(warehouse.qualified(STATS_TABLE)),
            collect_tuples(season_stats(create_df(spark, rows))),
        )

    publish_season_stats(warehouse, create_df(spark, SNAPSHOT))
    stale_table = SeasonStatsTable(warehouse, create_df(spark, SNAPSHOT))
    stale_table.apply(create_df(spark, UPDATES, UPDATE_SCHEMA))
    assert_published(EXPECTED_CURRENT)

    new_snapshot = [match(1, "A", "B", 5, 0), match(7, "F", "A", 1, 1)]
    corrected_match = match(1, "A", "B", 2, 0)
    batch_df = create_df(spark, [update(30, 9, corrected_match)], UPDATE_SCHEMA)
    publish_season_stats(warehouse, create_df(spark, new_snapshot))
    with pytest.raises(SnapshotChangedError):
        stale_table.apply(batch_df)
    SeasonStatsTable(warehouse, create_df(spark, new_snapshot)).apply(batch_df)
    assert_published([corrected_match, new_snapshot[1]])


def test_new_snapshot_reinitializes_match_table(spark, warehouse):
    MatchTable(warehouse, create_df(spark, [match(1, "A", "B", 1, None)]))
    reopened_table = MatchTable(
        warehouse, create_df(spark, [match(1, "A", "B", None, 1)])
    )
    assert_rows(
        reopened_table.read().select("FullTimeHomeTeamGoals", "FullTimeAwayTeamGoals"),
        [(None, 1)],
    )

"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_download,
    append_input_rows,
    match,
    stop_at_call,
    read_input_rows,
    update,
)
from touchline.sources import versioned
from touchline.sources.tables import (
    DOWNLOADS,
    UPDATES,
    read_matches,
    stream_downloads,
    stream_updates,
)
from touchline.streaming import expected_sql, feed, ingest

# (job factory, whether it needs the match snapshot, SQL for the expected output, columns to ignore when comparing)
FEED_STREAMS = [
    (feed.archive_updates, False, expected_sql.UPDATE_ARCHIVE, []),
    (feed.keep_matches_current, True, expected_sql.CURRENT_MATCHES, ["ChangeType"]),
    (
        feed.keep_season_stats_current,
        True,
        expected_sql.LIVE_SEASON_TOTALS,
        ["SeasonStartDate", "SeasonEndDate"],
    ),
    (feed.watch_feed_health, False, expected_sql.FEED_HEALTH, []),
    (feed.alert_on_score_corrections, True, expected_sql.SCORE_ALERTS, []),
]


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash just after a batch is written, forcing a replay."""
    (commits_dir,) = Path.from_uri(warehouse.folder("_checkpoints")).glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("define", "needs_snapshot", "sql", "hidden"),
    FEED_STREAMS,
    ids=[stream[0].__name__ for stream in FEED_STREAMS],
)
def test_feed_streams_survive_restarts_and_replays(
    spark, warehouse, messy_dir, tmp_path, define, needs_snapshot, sql, hidden
):
    snapshot_args = [read_matches(spark, messy_dir)] if needs_snapshot else []
    updates = read_input_rows(messy_dir, UPDATES)

    append_input_rows(tmp_path, UPDATES, updates[2::3])
    append_input_rows(tmp_path, UPDATES, updates[1::3])
    define(
        warehouse,
        *snapshot_args,
        stream_updates(spark, str(tmp_path), files_per_batch=1),
    ).catch_up()
    delete_last_commit(warehouse)
    append_input_rows(tmp_path, UPDATES, updates[0::3] + updates[2::6])
    output_df = define(
        warehouse,
        *snapshot_args,
        stream_updates(spark, str(tmp_path), files_per_batch=1),
    ).catch_up()

    assert_matches_sql(output_df.drop(*hidden), messy_dir, sql)


def test_lake_keeps_latest_download_per_file(spark, warehouse, messy_dir, tmp_path):
    downloads = read_input_rows(messy_dir, DOWNLOADS)

    append_input_rows(tmp_path, DOWNLOADS, downloads[2::3])
    append_input_rows(tmp_path, DOWNLOADS, downloads[1::3])
    ingest.keep_lake_current(
        warehouse, stream_downloads(spark, str(tmp_path), files_per_batch=1)
    ).catch_up()
    delete_last_commit(warehouse)
    append_input_rows(tmp_path, DOWNLOADS, downloads[0::3])
    lake_df = ingest.keep_lake_current(
        warehouse, stream_downloads(spark, str(tmp_path))
    ).catch_up()

    assert_matches_sql(
        lake_df.drop("ExtraColumns"), messy_dir, expected_sql.STREAMED_LAKE
    )


def test_empty_download_supersedes_earlier_and_late_downloads_after_crash(
    spark, warehouse, tmp_path
):
    def ingest_batch(*downloads):
        append_input_rows(tmp_path, DOWNLOADS, downloads)
        return (
            ingest.keep_lake_current(warehouse, stream_downloads(spark, str(tmp_path)))
            .catch_up()
            .select("HomeTeam")
        )

    assert_rows(
        ingest_batch(make_download(1, "a.csv", "HomeTeam\nFirst")), [("First",)]
    )
    with stop_at_call(versioned, "write_marker", 1):
        ingest_batch(
            make_download(3, "a.csv", None), make_download(4, "b.csv", "HomeTeam\nKept")
        )
    assert_rows(ingest_batch(make_download(2, "a.csv", "HomeTeam\nLate")), [("Kept",)])


def test_running_stream_processes_new_files_and_preserves_session_conf(
    spark, warehouse, tmp_path
):
    original_conf = spark.conf.getAll
    append_input_rows(tmp_path, UPDATES, [update(1, 0, match(1, "A", "B"))])
    job = feed.archive_updates(warehouse, stream_updates(spark, str(tmp_path)))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input_rows(
            tmp_path,
            UPDATES,
            [
                update(1, 0, match(1, "A", "B")),
                update(2, 0, match(1, "A", "B"), delay_hours=999),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows(job.read_output().select("UpdateID"), [(1,), (2,)])
    assert (
        len(list(Path.from_uri(warehouse.folder(job.name)).glob("*/ReceivedMonth=*")))
        == 2
    )
    assert spark.conf.getAll == original_conf

"""Tests for the load job and the monthly full refresh: table overwrites, retries and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_rows, make_download, create_df, match, temporary_conf
from touchline.dashboard.views import compute_period_totals
from touchline.plans import refresh
from touchline.plans.refresh import RefreshTargets, full_refresh
from touchline.schema import DOWNLOAD_SCHEMA
from touchline.sources.tables import MATCHES, table_path
from touchline.sources.warehouse import Warehouse

HEADER = "Date,Season,HomeTeam,AwayTeam,FullTimeHomeTeamGoals,FullTimeAwayTeamGoals"
STEPS = [
    "ingest_downloads",
    "register_lake",
    "rebuild_match_table",
    "write_season_stats",
    "load_season_stats",
]


def run_refresh(warehouse, csv_row="2020-01-01,2019-2020,A,B,2,1", **target_overrides):
    downloads = create_df(
        warehouse.spark,
        [make_download(1, "a.csv", f"{HEADER}\n{csv_row}")],
        DOWNLOAD_SCHEMA,
    )
    stats = full_refresh(
        downloads,
        warehouse,
        replace(RefreshTargets.inside(warehouse), **target_overrides),
        0,
    )
    return stats.select("Team", "TotalGoals")


def record_steps(monkeypatch, failing_step, num_failures):
    """Record step calls, and make the first `num_failures` calls to `failing_step` raise after completing."""
    calls = []

    def wrap_step(name, step):
        def wrapper(*args):
            calls.append(name)
            step(*args)
            if name == failing_step and calls.count(name) <= num_failures:
                raise OSError("made-up outage")

        return wrapper

    for name in STEPS:
        monkeypatch.setattr(refresh, name, wrap_step(name, getattr(refresh, name)))
    return calls


@pytest.mark.parametrize("partition_by", [None, "Part"])
def test_task_failure_during_write_preserves_existing_table(
    spark, warehouse, partition_by
):
    original_conf = spark.conf.getAll
    df = spark.range(8).selectExpr(
        "id", "id % 3 AS Part", "make_date(if(id = 5, 1000, 2000), 1, 1) AS Day"
    )
    warehouse.replace("numbers", df.filter("id < 2"), partition_by)

    # The single year-1000 date triggers the failure inside the Parquet writer itself.
    with temporary_conf(
        spark, "spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION"
    ):
        with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
            warehouse.replace("numbers", df, partition_by)

    assert_rows(spark.table(warehouse.qualified("numbers")).select("id"), [(0,), (1,)])
    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_restarted"
    )
    assert_rows(restarted_warehouse.read("numbers").select("id"), [(0,), (1,)])
    assert_rows(
        warehouse.replace("numbers", df.filter("id > 6").drop("Day"), partition_by),
        [(7, 1)],
    )
    assert spark.conf.getAll == original_conf


def test_refresh_overwrites_target_tables(warehouse, tmp_path):
    targets = {
        "lake_folder": str(tmp_path / "raw"),
        "match_table": "games",
        "stats_table": "totals",
    }
    run_refresh(warehouse, **targets)
    assert_rows(
        run_refresh(warehouse, "2021-01-01,2020-2021,C,A,0,3", **targets),
        [("A", 3), ("C", 0)],
    )
    assert_rows(warehouse.read("games").select("Date"), [(date(2021, 1, 1),)])
    assert warehouse.read("totals").count() == 2


@pytest.mark.parametrize(
    ("step", "failures"), [("ingest_downloads", 2), ("rebuild_match_table", 1)]
)
def test_failed_step_is_retried(warehouse, monkeypatch, step, failures):
    calls = record_steps(monkeypatch, step, failures)
    assert_rows(run_refresh(warehouse), [("A", 2), ("B", 1)])
    assert calls == sorted(STEPS + [step] * failures, key=STEPS.index)


@pytest.mark.parametrize("step", STEPS)
def test_refresh_aborts_after_max_retries_and_succeeds_on_restart(
    warehouse, monkeypatch, step
):
    max_attempts = 3 if step == "ingest_downloads" else 2
    calls = record_steps(monkeypatch, step, max_attempts)
    with pytest.raises(OSError, match="made-up outage"):
        run_refresh(warehouse)
    assert calls == STEPS[: STEPS.index(step)] + [step] * max_attempts
    assert_rows(run_refresh(warehouse), [("A", 2), ("B", 1)])


def test_rejects_nested_output_paths(warehouse):
    with pytest.raises(ValueError, match="folder of its own"):
        run_refresh(warehouse, lake_folder=warehouse.root)

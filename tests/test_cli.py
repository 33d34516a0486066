"""Tests for the CLI, which reuses the test SparkSession instead of creating its own."""

import pytest

from tests.support import assert_rows, append_input_rows, match, update
from touchline.cli import main, discover_queries
from touchline.sources.tables import MATCHES, UPDATES, table_path


@pytest.fixture
def into_warehouse(warehouse):
    return ["--warehouse", warehouse.root, "--database", warehouse.database]


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_refresh_then_transform_by_table_name(warehouse, into_warehouse, tmp_path):
    (tmp_path / "results.csv").write_text(
        "Season,HomeTeam,AwayTeam,FullTimeResult\n2019-2020,A,B,A\n"
    )

    main(
        [
            "refresh",
            "--landing",
            str(tmp_path),
            "--stats-table",
            "published",
            *into_warehouse,
        ]
    )
    match_table = f"{warehouse.database}.matches"
    main(
        [
            "transform",
            match_table,
            "--outcomes",
            "perspective",
            "--stats-table",
            "own",
            *into_warehouse,
        ]
    )

    assert_rows(
        warehouse.read("published").select("Team", "TotalWins"), [("A", 0), ("B", 0)]
    )
    assert_rows(warehouse.read("own").select("Team", "TotalWins"), [("A", 0), ("B", 1)])


def test_stream_processes_pending_updates(warehouse, into_warehouse, tmp_path):
    append_input_rows(tmp_path, MATCHES, [match(1, "A", "B", 1, 0)])
    append_input_rows(tmp_path, UPDATES, [update(1, 0, match(1, "A", "B", 1, 1))])
    main(["stream", "score-alerts", "--data", str(tmp_path), *into_warehouse])
    assert_rows(warehouse.read("score_alerts").select("Alert"), [("result_changed",)])


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path):
    append_input_rows(tmp_path, MATCHES, [match(1, "A", "B", 1, 0)])
    command = [
        "query",
        "league_standings",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "table"),
    ]
    main(command)
    assert_rows(
        spark.read.parquet(str(tmp_path / "table")).select("Team", "Place"),
        [("A", 1), ("B", 2)],
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)

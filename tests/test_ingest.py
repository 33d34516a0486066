"""Tests for CSV download ingestion and CSV export. The malformed lines are synthetic test data."""

import csv
import math
import random
from datetime import date
from pathlib import Path

import pytest
from tests.support import assert_rows, make_download, create_df, match, collect_tuples
from touchline.operators.cleaning import conform_to_schema
from touchline.plans.ingest import IngestReport, ingest_downloads, ingest_folder
from touchline.quality.downloads import bad_lines
from touchline.schema import DOWNLOAD_SCHEMA, MATCH_COLUMNS
from touchline.sources.match_csv import read_match_csv, write_match_csv
from touchline.sources.tables import DOWNLOADS
from touchline.sources.versioned import resolve_current_path

RESULTS_CSV = "\r\n".join(
    [
        "Date,Time,HomeTeam,B365Over2.5Goals,HomeTeamShots,Remarks",
        '1993-08-14,,"Fenn, ""Old"" Boys",,15,',
        "",
        '2019-08-09,20:00, Ashby ,1.4,15.0,"wet, windy"',
        "2019-02-30,20:00,Brook,5/2,15,",
        "2019-08-09,20:00,Brook,1.4,4.5,",
        "2019-08-09,20:00,Brook,1.4,15",
    ]
)


def get_current_content_path(spark, root_dir):
    return Path(resolve_current_path(spark, str(root_dir)))


def read_lake(spark, lake_dir):
    return spark.read.parquet(str(get_current_content_path(spark, lake_dir)))


def test_rerun_overwrites_lake(spark, tmp_path):
    ingest_downloads(
        create_df(spark, [make_download(1, "a.csv", RESULTS_CSV)], DOWNLOAD_SCHEMA),
        str(tmp_path),
    )
    rerun_downloads = [
        make_download(1, "a.csv", RESULTS_CSV),
        make_download(2, "a.csv", None),
        make_download(3, "b.csv", "HomeTeam\nCorby\n"),
    ]
    ingest_downloads(create_df(spark, rerun_downloads, DOWNLOAD_SCHEMA), str(tmp_path))
    assert_rows(read_lake(spark, tmp_path).select("HomeTeam"), [("Corby",)])


def test_bad_lines_reports_line_number_and_first_error(spark):
    bad_lines_df = bad_lines(
        create_df(spark, [make_download(1, "a.csv", RESULTS_CSV)], DOWNLOAD_SCHEMA)
    )
    expected = [
        (5, "bad_value", "Date"),
        (6, "bad_value", "HomeTeamShots"),
        (7, "field_count", None),
    ]
    assert_rows(bad_lines_df.select("LineNumber", "Reason", "BadColumn"), expected)


def test_accepts_only_valid_calendar_dates(spark):
    candidate_dates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (1900, 2000, 2023)
        for month in range(14)
        for day in range(33)
    ]
    bad_lines_df = bad_lines(
        create_df(
            spark,
            [make_download(1, "a.csv", "\n".join(["Date", *candidate_dates]))],
            DOWNLOAD_SCHEMA,
        )
    )
    ordinals = range(date(1900, 1, 1).toordinal(), date(2024, 1, 1).toordinal())
    valid_dates = {date.fromordinal(ordinal).isoformat() for ordinal in ordinals}
    assert_rows(
        bad_lines_df.select("RawLine"),
        [(day,) for day in candidate_dates if day not in valid_dates],
    )


def test_integer_columns_require_lossless_casts(spark):
    valid_values = [
        "0",
        "-7",
        "007",
        "15.0",
        "15.000",
        '"15"',
        '""',
        str(2**63 - 1),
        str(-(2**63)),
    ]
    invalid_values = [
        "4.5",
        "15.01",
        "15.",
        " 15",
        "1e3",
        '"1,5"',
        "-",
        "٣",
        str(2**63),
    ]
    bad_lines_df = bad_lines(
        create_df(
            spark,
            [
                make_download(
                    1, "a.csv", "\n".join(["MatchID", *valid_values, *invalid_values])
                )
            ],
            DOWNLOAD_SCHEMA,
        )
    )
    assert_rows(bad_lines_df.select("RawLine"), [(text,) for text in invalid_values])


def test_price_columns_accept_decimal_and_scientific_notation(spark):
    valid_values = [".5", "2.", "+1.5", "1.0E7", "-3e-2"]
    invalid_values = [".", "1.2.3", "e5", "1e", "NaN", "1.5d", "0x10", "1e999"]
    bad_lines_df = bad_lines(
        create_df(
            spark,
            [
                make_download(
                    1, "a.csv", "\n".join(["B365Draw", *valid_values, *invalid_values])
                )
            ],
            DOWNLOAD_SCHEMA,
        )
    )
    assert_rows(bad_lines_df.select("RawLine"), [(text,) for text in invalid_values])


def test_conform_to_schema_rejects_lossy_integer_cast(spark):
    with pytest.raises(
        Exception, match="HomeTeamCorners must be a whole number, not 4.5"
    ):
        conform_to_schema(spark.sql("SELECT 4.5D AS HomeTeamCorners")).collect()


def test_ingests_files_from_landing_folder(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "2019").mkdir(parents=True)
    (landing_dir / "2019" / "a.csv").write_bytes(RESULTS_CSV.encode("utf-8-sig"))
    (landing_dir / "notes.txt").write_text("HomeTeam\nBrook")

    report = ingest_folder(spark, str(landing_dir), str(tmp_path / "lake"))

    assert report == IngestReport(good_lines=2, bad_lines=3, refused_files=1)
    assert_rows(
        read_lake(spark, tmp_path / "lake").select("Date"),
        [(date(1993, 8, 14),), (date(2019, 8, 9),)],
    )


def test_hidden_files_and_undecodable_lines_are_reported(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake_dir = tmp_path / "lake"
    (landing_dir / "2019").mkdir(parents=True)
    for file_name in ("a.csv", "_b.csv", "2019/.c.csv"):
        (landing_dir / file_name).write_bytes(
            "HomeTeam\r\nUmeå\r\nCorby\r\n".encode("latin-1")
        )

    assert ingest_folder(spark, str(landing_dir), str(lake_dir)) == IngestReport(
        good_lines=1, bad_lines=1, refused_files=2
    )
    assert (
        ingest_folder(spark, str(landing_dir), str(lake_dir), "ISO-8859-1").bad_lines
        == 0
    )
    assert_rows(
        read_lake(spark, lake_dir).select("LineNumber", "HomeTeam"),
        [(2, "Umeå"), (3, "Corby")],
    )


def test_ingest_without_csv_files_fails_before_writing_lake(spark, tmp_path):
    (tmp_path / "results.txt").write_text("HomeTeam\nBrook")
    with pytest.raises(ValueError, match="no CSV file"):
        ingest_folder(spark, str(tmp_path / "results.txt"), str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


def test_rejects_lake_path_containing_landing_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        ingest_folder(spark, str(tmp_path / "landing"), str(tmp_path))


EDGE_CASE_STRINGS = [
    *(
        " padded ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'in"side',
        "back\\slash",
        "ends\\",
        '\\"',
        '",\\',
    ),
    *(
        "line\nbreak",
        "\n",
        "\r",
        "ends\r",
        "crlf\r\ninside",
        "#comment",
        "null",
        "NaN",
        "Håby 🏆",
    ),
    *("\0", "\N{BYTE ORDER MARK}"),
]


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    prices = {
        "B365Draw": math.nan,
        "B365HomeTeam": math.inf,
        "B365AwayTeam": -math.inf,
        "MarketMaxDraw": 1e-9,
    }
    rows = [
        match(i, text, text, -1, League=text, Time="09:30", **prices)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    matches_df = create_df(
        spark, [*rows, rows[0], {"MatchID": 2**63 - 1, "Date": date(1, 1, 1)}]
    )

    write_match_csv(create_df(spark, [match(99, "Earlier", "export")]), str(tmp_path))
    write_match_csv(matches_df, str(tmp_path))

    assert_rows(read_match_csv(spark, str(tmp_path)), collect_tuples(matches_df))
    for path in get_current_content_path(spark, tmp_path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            assert tuple(next(csv.reader(csv_file))) == MATCH_COLUMNS


def test_read_match_csv_fails_on_header_mismatch(spark, tmp_path):
    write_match_csv(
        create_df(spark, [match(1, "A", "B")]).withColumnRenamed("League", "Division"),
        str(tmp_path),
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_match_csv(spark, str(tmp_path)).collect()

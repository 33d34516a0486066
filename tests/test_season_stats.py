"""Tests for the published season statistics, using a small dataset with hand-computed totals."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, create_df, match, collect_tuples
from touchline.dashboard.selections import filter_stats
from touchline.dashboard.views import build_outcomes_view
from touchline.functions.seasons import season_dates
from touchline.operators.cleaning import clean_matches, conform_to_schema
from touchline.operators.totals import Outcomes, season_stats
from touchline.plans.transform import STATS_TABLE, publish_season_stats
from touchline.sources.tables import read_matches

MATCHES = [
    match(1, "A", "B", 2, 1, Season="1993-1994"),
    match(2, "B", "A", 0, 0, Season="1993-1994"),
    match(3, "A", "B", 1, 3, HomeTeamShots=10, AwayTeamShots=12),
    match(4, "B", "A", 2, 0, HomeTeamShots=-1, AwayTeamShots=7),
    match(5, "A", "C", 1, 1, AwayTeamShots=4),
    match(6, "C", "B", 0, 2, HomeTeamShots=5, AwayTeamShots=9),
    match(7, None, "C", 1, 0, HomeTeamShots=3, AwayTeamShots=2),
    match(8, "A", "C", Season="2020-2021", HomeTeamShots=8, AwayTeamShots=0),
    match(9, "A", "B", 1, 0, Season="bad", HomeTeamShots=1, AwayTeamShots=1),
]

# Season, Team, goals, matches, draws, shots, then (wins, losses) by result code and from the team's perspective.
EXPECTED_STATS = [
    ("1993-1994", "A", 2, 2, 1, None, (1, 0), (1, 0)),
    ("1993-1994", "B", 1, 2, 1, None, (1, 0), (0, 1)),
    ("2019-2020", None, 1, 0, 0, 3, (1, 0), (1, 0)),
    ("2019-2020", "A", 2, 3, 1, 17, (1, 1), (0, 2)),
    ("2019-2020", "B", 7, 3, 0, 21, (1, 2), (3, 0)),
    ("2019-2020", "C", 1, 3, 1, 11, (1, 1), (0, 2)),
    ("2020-2021", "A", None, 1, 0, 8, (0, 0), (0, 0)),
    ("2020-2021", "C", None, 1, 0, 0, (0, 0), (0, 0)),
    ("bad", "A", 1, 1, 0, 1, (1, 0), (1, 0)),
    ("bad", "B", 0, 1, 0, 1, (1, 0), (0, 1)),
]


@pytest.mark.parametrize("outcomes", Outcomes)
def test_season_stats_match_expected_totals(spark, outcomes):
    stats = season_stats(clean_matches(create_df(spark, MATCHES)), outcomes)
    columns = [
        "Season",
        "Team",
        "TotalGoals",
        "TotalMatch",
        "TotalDraw",
        "TotalTeamShot",
        "TotalWins",
        "TotalLosses",
    ]
    expected = [
        (*row, *(by_team if outcomes is Outcomes.PERSPECTIVE else by_code))
        for *row, by_code, by_team in EXPECTED_STATS
    ]
    assert_rows(stats.select(columns), expected)
    assert set(collect_tuples(stats.select("TotalCorners", "TotalRedCard"))) == {
        (None, None)
    }


def test_malformed_season_labels_give_null_dates(spark):
    expected = [
        ("1993-1994", date(1993, 8, 1), date(1994, 5, 31)),
        ("1993-94", date(1993, 8, 1), None),
        ("1999", date(1999, 8, 1), None),
        ("93-1994-x", None, date(1994, 5, 31)),
        ("1993-1994\n", date(1993, 8, 1), None),
        ("2001/2002", None, None),
        ("", None, None),
        (None, None, None),
    ]
    labels = create_df(spark, [{"Season": label} for label, *_ in expected]).select(
        "Season"
    )
    assert_rows(labels.withColumns(season_dates()), expected)


def test_total_wins_equal_total_losses_per_season(spark, messy_dir):
    stats = season_stats(read_matches(spark, messy_dir), Outcomes.PERSPECTIVE)
    assert all(
        wins == losses
        for _, wins, losses in collect_tuples(
            stats.groupBy("Season").sum("TotalWins", "TotalLosses")
        )
    )


def test_conform_to_schema_renames_and_casts_columns(spark):
    schema = (
        "`B365Over2.5Goals` double, Time int, HomeTeamShots double, `Notes.v2` string"
    )
    df = conform_to_schema(
        spark.createDataFrame(
            [(1.4, 1500, 15.0, "x"), (None, None, float("nan"), None)], schema
        )
    )
    assert df.dtypes[:3] == [
        ("B365_Over_2_5_Goals", "double"),
        ("Time", "string"),
        ("HomeTeamShots", "bigint"),
    ]
    assert_rows(df, [(1.4, "1500", 15, "x"), (None, None, None, None)])


def test_clean_matches_is_idempotent(spark):
    cleaned = clean_matches(create_df(spark, MATCHES))
    assert_rows(clean_matches(cleaned), collect_tuples(cleaned))


def test_clean_matches_raises_on_missing_fill_column(spark):
    with pytest.raises(ValueError, match="AwayTeamFouls"):
        clean_matches(create_df(spark, MATCHES).drop("AwayTeamFouls"))


def test_publish_overwrites_existing_rows(spark, warehouse):
    publish_season_stats(warehouse, create_df(spark, MATCHES))
    publish_season_stats(warehouse, create_df(spark, MATCHES[-1:]))

    assert_rows(
        warehouse.read(STATS_TABLE).select("Season", "Team"),
        [("bad", "A"), ("bad", "B")],
    )
    files = Path.from_uri(warehouse.folder("transformed")).rglob("*.parquet")
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }


def test_filters_stats_by_season_and_team(spark):
    stats = season_stats(create_df(spark, MATCHES)).select("Season", "Team")
    assert filter_stats(stats).count() == len(EXPECTED_STATS)
    assert_rows(
        filter_stats(stats, teams=["C"]), [("2019-2020", "C"), ("2020-2021", "C")]
    )
    assert_rows(
        filter_stats(stats, ["bad", "2020-2021"], ["B", "C"]),
        [("bad", "B"), ("2020-2021", "C")],
    )


def test_outcomes_view_aggregates_only_selected_seasons(spark):
    filtered_stats = filter_stats(
        season_stats(create_df(spark, MATCHES)), ["1993-1994", "bad"], ["A"]
    )
    view = build_outcomes_view(filtered_stats).select(
        "AllSeasons", "Season", "TotalMatch", "TotalWins"
    )
    assert_rows(
        view, [(False, "1993-1994", 2, 1), (False, "bad", 1, 1), (True, None, 3, 2)]
    )

"""Data quality tests: quarantine writes, reconciliation failures, and club entity resolution with synthetic typos."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    create_df,
    match,
    read_input_rows,
    collect_tuples,
    update,
)
from touchline.operators.totals import Outcomes, season_stats
from touchline.quality import queries
from touchline.quality.identity import resolve_club_identities
from touchline.quality.reconciliation import ReconciliationError, reconcile
from touchline.quality.rules import VALID_TABLE, quarantine_matches
from touchline.schema import UPDATE_SCHEMA
from touchline.sources.tables import FIXTURES, UPDATES


def test_routes_every_row_to_valid_or_quarantine_table(spark, warehouse):
    valid_row = match(1, "A", "B", 1, 0, HomeTeamShots=-1)
    invalid_row = match(2, "A", "A", 1, 0, FullTimeResult="D")
    quarantined = quarantine_matches(
        warehouse, create_df(spark, [valid_row, valid_row, invalid_row])
    )
    assert_rows(
        quarantined.select("MatchID", "RuleNames"),
        [(2, ["same_team", "result_mismatch"])],
    )
    assert_rows(
        warehouse.read(VALID_TABLE),
        collect_tuples(create_df(spark, [valid_row, valid_row])),
    )

    assert quarantine_matches(warehouse, create_df(spark, [valid_row])).isEmpty()
    assert warehouse.read(VALID_TABLE).count() == 1


@pytest.mark.parametrize(
    "tamper",
    [
        lambda stats: stats.filter("Season IS NOT NULL"),
        lambda stats: stats.withColumn("TotalGoals", col("TotalGoals") + 1),
        lambda stats: stats.withColumn("TotalDraw", lit(0)),
        lambda stats: stats.union(stats.withColumn("Season", lit("1900-1901"))),
    ],
    ids=["season lost", "goals off", "outcomes off", "season without matches"],
)
def test_reconcile_raises_on_mismatched_stats(spark, tamper):
    matches = create_df(
        spark, [match(1, "A", "B", 1, 1), match(2, "A", None, 2, 0, Season=None)]
    )
    with pytest.raises(ReconciliationError):
        reconcile(matches, tamper(season_stats(matches)))


def make_weekly_matches(home, weeks, away="Visitors", **columns):
    match_dates = [date(2019, 8, 3) + timedelta(weeks=week) for week in weeks]
    return [
        {"HomeTeam": home, "AwayTeam": away, "Date": match_date, **columns}
        for match_date in match_dates
    ]


def test_resolves_typos_without_merging_similarly_named_clubs(spark):
    fixtures = [
        *make_weekly_matches("Håby Rovers", range(30)),
        *make_weekly_matches(" HABY  ROVERS", [30]),
        *make_weekly_matches("Håby Rovrs", range(31, 36)),
        *make_weekly_matches("Håby Rvrs", [36]),
        # Distinct clubs: one shares match dates with Rovers, one is in another league, and one plays against Rovers.
        *make_weekly_matches("Håby Rivers", range(4)),
        *make_weekly_matches("Håby Rowers", range(40, 44), League="Second"),
        *make_weekly_matches("Håby Ravers", [45], away="Håby Rovers"),
        # A placeholder name has many matches per day, so a shared date does not imply a distinct club.
        *make_weekly_matches("Scratch XI", [0, 1] * 6, League="Friendlies"),
        *make_weekly_matches("Scrach XI", [0], League="Friendlies"),
        # Ambiguous typo: one edit away from two clubs, and in the league of the one with fewer matches.
        *make_weekly_matches("Corby Town", range(20), League="Third"),
        *make_weekly_matches("Colby Town", range(10), League="Fourth"),
        *make_weekly_matches("Coby Town", [25], League="Fourth"),
        *make_weekly_matches("", [50], away=None),
    ]
    matches = create_df(
        spark,
        [
            match(match_id, None, None) | fixture
            for match_id, fixture in enumerate(fixtures)
        ],
    )
    updates = create_df(
        spark,
        [update(1, 0, match(-1, "Håby Roovers", "Visitors", Date=None))],
        UPDATE_SCHEMA,
    )

    canonical_names = [
        "Håby Rovers",
        "Håby Rivers",
        "Håby Rowers",
        "Håby Ravers",
        "Scratch XI",
        "Corby Town",
        "Colby Town",
    ]
    expected = [
        *[(name, name, "preferred") for name in (*canonical_names, "Visitors", "")],
        (" HABY  ROVERS", "Håby Rovers", "variant"),
        *[
            (name, "Håby Rovers", "typo")
            for name in ("Håby Rovrs", "Håby Rvrs", "Håby Roovers")
        ],
        ("Scrach XI", "Scratch XI", "typo"),
        ("Coby Town", "Colby Town", "typo"),
    ]
    assert_rows(
        resolve_club_identities(matches, updates).select("Team", "ClubName", "Link"),
        expected,
    )


def test_resolves_typos_by_schedule_regardless_of_match_count(spark):
    fixtures = [
        *make_weekly_matches("Corby Town", range(200)),
        *make_weekly_matches("Colby Town", range(2), League="Second"),
        *make_weekly_matches("Croby Town", [300]),
        *make_weekly_matches("Ashby Athletic", range(0, 21, 2)),
        *make_weekly_matches("Ashby Atletic", range(1, 21, 2)),
    ]
    matches = create_df(
        spark,
        [
            match(match_id, None, None) | fixture
            for match_id, fixture in enumerate(fixtures)
        ],
    )
    typos = (
        resolve_club_identities(matches)
        .filter("Link = 'typo'")
        .select("Team", "ClubName")
    )
    assert_rows(
        typos, [("Croby Town", "Corby Town"), ("Ashby Atletic", "Ashby Athletic")]
    )


def test_fixture_opponents_rarely_resolve_to_same_club(spark, small_dir):
    identities = queries.local_club_identities(spark, small_dir).collect()
    club_ids = {row.Team: row.ClubID for row in identities}
    rows = read_input_rows(small_dir, FIXTURES)
    assert set(club_ids) == {
        row[side] for row in rows for side in ("HomeTeam", "AwayTeam")
    } - {None}
    assert any(row.Link == "typo" for row in identities)
    valid_rows = [
        row
        for row in rows
        if row["HomeTeam"] and row["AwayTeam"] and row["HomeTeam"] != row["AwayTeam"]
    ]
    assert (
        sum(
            club_ids[row["HomeTeam"]] == club_ids[row["AwayTeam"]] for row in valid_rows
        )
        <= len(valid_rows) / 500
    )


def test_injected_typos_resolve_to_original_clubs(spark, sample_dir):
    rows = list({row["MatchID"]: row for row in read_input_rows(sample_dir)}.values())
    no_updates = create_df(spark, [], UPDATE_SCHEMA)
    club_names = dict(
        collect_tuples(
            resolve_club_identities(create_df(spark, rows), no_updates).select(
                "Team", "ClubName"
            )
        )
    )

    for i, row in enumerate(rows[::100]):
        name = row["AwayTeam"]
        if name and club_names[name] == name:
            edit_pos = 1 + i % (len(name) - 1)
            row["AwayTeam"] = (
                name[:edit_pos]
                + ("", name[edit_pos] * 2, "q")[i % 3]
                + name[edit_pos + 1 :]
            )
            club_names[row["AwayTeam"]] = name

    assert_rows(
        resolve_club_identities(create_df(spark, rows), no_updates).select(
            "Team", "ClubName"
        ),
        club_names.items(),
    )


def test_club_season_stats_aggregate_by_canonical_name(spark, data_dir):
    rows = read_input_rows(data_dir)
    spellings = {
        row[side]
        for row in rows + read_input_rows(data_dir, UPDATES)
        for side in ("HomeTeam", "AwayTeam")
    }
    identities = collect_tuples(
        queries.club_identity_resolution(spark, data_dir).select("Team", "ClubName")
    )
    assert sorted(team for team, _ in identities) == sorted(spellings - {None})

    club_names = dict(identities)
    canonical_rows = [
        row | {side: club_names.get(row[side]) for side in ("HomeTeam", "AwayTeam")}
        for row in rows
    ]
    expected = season_stats(create_df(spark, canonical_rows), Outcomes.PERSPECTIVE)
    assert_rows(
        queries.club_season_stats(spark, data_dir).drop("ClubID", "Spellings"),
        collect_tuples(expected),
    )

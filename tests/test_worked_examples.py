"""Tests for league and odds reports against hand-computed results for a small season with ties, duplicates and nulls."""

from datetime import date
from math import exp, log

import pytest

from tests.support import assert_rows, append_input_rows, match
from touchline.betting import queries as betting
from touchline.league import queries as league
from touchline.schema import market_odds_columns
from touchline.sources.tables import MATCHES


def september_date(day):
    return date(2019, 9, day)


def make_prices(bookmaker, *odds, market="result"):
    return dict(zip(market_odds_columns(bookmaker, market), odds))


# Poisson probability of at most two goals when the mean is two.
UNDER_PROBABILITY = exp(-2) * (1 + 2 + 2)

OPENING_MATCH = match(
    1,
    "A",
    "C",
    2,
    1,
    Date=september_date(1),
    HalfTimeAwayTeamGoals=1,
    **make_prices("B365", 4.0, 4.0, 2.0)
)
OPENING_MATCH |= {
    "Time": "9:30",
    "HomeTeamShots": 7,
    "AwayTeamShots": -1,
    "HomeTeamYellowCards": 1,
    "AwayTeamYellowCards": 3,
}
SEASON_MATCHES = [
    OPENING_MATCH,
    OPENING_MATCH,
    match(
        2,
        "C",
        "B",
        1,
        2,
        Date=september_date(4),
        FullTimeResult="H",
        **make_prices("B365", 2.0, 4.0, 4.0)
    ),
    match(
        3,
        "A",
        "B",
        0,
        0,
        Date=september_date(8),
        **make_prices("B365", 1.0, 3.0, 3.0),
        **make_prices("MarketMax", 4.0, 4.0, 4.0)
    ),
    match(
        4,
        "B",
        "A",
        3,
        None,
        Date=september_date(9),
        **make_prices(
            "B365", 1 / (1 - UNDER_PROBABILITY), 1 / UNDER_PROBABILITY, market="goals"
        )
    ),
    match(5, "A", None, 5, 0, Date=september_date(10)),
    match(6, "C", "D", Date=None, Season="2020-2021", League="Second"),
]

# Maps each report to (filter condition, columns to compare, expected rows).
EXPECTED_RESULTS = {
    league.league_standings: (
        "true",
        "Team Played Wins Draws Losses GoalsFor GoalDifference Points Place",
        [
            ("A", 2, 1, 1, 0, 2, 1, 4, 1),
            ("B", 2, 1, 1, 0, 2, 1, 4, 1),
            ("C", 2, 0, 0, 2, 2, -2, 0, 3),
        ],
    ),
    league.standings_progression: (
        "Team != 'B'",
        "Team MatchNumber MatchID Points GoalDifference Place",
        [
            ("A", 1, 1, 3, 1, 1),
            ("A", 2, 3, 4, 1, 1),
            ("C", 1, 1, 0, -1, 3),
            ("C", 2, 2, 0, -2, 3),
        ],
    ),
    league.team_form_before_match: (
        "Team != 'B'",
        "MatchID Team FormMatches FormPoints FormGoalsFor FormGoalsAgainst RestDays",
        [
            (1, "A", 0, 0, 0, 0, None),
            (3, "A", 1, 3, 2, 1, 7),
            (1, "C", 0, 0, 0, 0, None),
            (2, "C", 1, 0, 1, 2, 3),
        ],
    ),
    league.team_longest_streaks: (
        "Team != 'B'",
        "Team Kind StreakLength FirstMatchID",
        [
            ("A", "win", 1, 1),
            ("A", "unbeaten", 2, 1),
            ("A", "clean_sheet", 1, 3),
            ("C", "loss", 2, 1),
        ],
    ),
    league.head_to_head_records: (
        "true",
        "TeamA TeamB Meetings WinsA Draws WinsB GoalsA GoalsB",
        [
            ("A", "B", 1, 0, 1, 0, 0, 0),
            ("A", "C", 1, 1, 0, 0, 2, 1),
            ("B", "C", 1, 1, 0, 0, 2, 1),
        ],
    ),
    league.scoreline_distribution: (
        "true",
        "HomeGoals AwayGoals Played Share Place",
        [(2, 1, 1, 1 / 3, 1), (1, 2, 1, 1 / 3, 1), (0, 0, 1, 1 / 3, 1)],
    ),
    league.half_time_turnarounds: (
        "true",
        "Team Led LedAndWon PointsDropped Trailed TrailedAndWon PointsRescued",
        [("A", 0, 0, 0, 1, 1, 3), ("B", 0, 0, 0, 0, 0, 0), ("C", 1, 0, 3, 0, 0, 0)],
    ),
    league.league_membership_changes: (
        "true",
        "Team Season FromLeague ToLeague",
        [("C", "2020-2021", "First", "Second")],
    ),
    league.team_defence_stats: (
        "Season = '2019-2020'",
        "Team GoalsConceded CleanSheets ShotsFaced",
        [("A", 5, 2, None), ("B", 1, 1, None), ("C", 6, 0, 14), (None, 5, 0, None)],
    ),
    league.season_leaderboards: (
        "Measure IN ('Goals', 'Shots')",
        "Measure Team Total Place",
        [
            ("Goals", "A", 9, 1),
            ("Goals", "B", 5, 2),
            ("Goals", "C", 3, 3),
            ("Shots", "A", 14, 1),
        ],
    ),
    league.home_advantage: (
        "true",
        "Played HomeWins Draws AwayWins HomePointsShare HomeGoalsPerMatch HomeYellowsPerMatch AwayYellowsPerMatch",
        [(3, 1, 1, 1, 0.5, 1.0, 1.0, 3.0)],
    ),
    league.kickoff_slot_profile: (
        "true",
        "DayOfWeek KickoffHour Played HomeWins GoalsPerMatch",
        [(7, 9, 1, 1, 3.0), (3, None, 1, 0, 3.0), (7, None, 1, 0, 0.0)],
    ),
    betting.odds_accuracy_by_season: (
        "true",
        "Book Market Played MeanOverround LogLoss BrierScore",
        [
            ("B365", "result", 2, 1.0, log(4), 0.875),
            ("MarketMax", "result", 1, 0.75, log(3), 2 / 3),
        ],
    ),
    betting.odds_calibration: (
        "Book = 'B365' AND Pick != 'away'",
        "Pick BandFrom Offers Hits ImpliedRate",
        [
            ("home", 2.0, 1, 0, 0.5),
            ("home", 3.0, 1, 1, 0.25),
            ("draw", 3.0, 3, 1, 5 / 18),
        ],
    ),
    betting.flat_stake_backtest: (
        "Pick = 'away'",
        "Date Bets ProfitCents BalanceCents DrawdownCents",
        [
            (september_date(1), 1, -100, -100, 100),
            (september_date(4), 1, 300, 200, 0),
            (september_date(8), 1, -100, 100, 100),
        ],
    ),
    betting.odds_implied_goals: (
        "true",
        "MatchID UnderProbability ExpectedGoals",
        [(4, UNDER_PROBABILITY, 2.0)],
    ),
    betting.odds_implied_probabilities: (
        "Pick = 'home'",
        "MatchID Book Overround Probability",
        [(1, "B365", 1.0, 0.25), (2, "B365", 1.0, 0.5), (3, "MarketMax", 0.75, 1 / 3)],
    ),
    betting.best_price_arbitrage: (
        "true",
        "MatchID Market SureReturn",
        [(3, "result", 4 / 3)],
    ),
    betting.expected_points_table: (
        "true",
        "Team Played Points ExpectedPoints PointsRatio",
        [("A", 1, 3, 1.0, 3.0), ("B", 1, 3, 1.0, 3.0), ("C", 2, 0, 3.5, 0.0)],
    ),
    betting.biggest_upsets: (
        "true",
        "Place MatchID Winner Loser WinnerPrice",
        [(1, 1, "A", "C", 4.0), (2, 2, "B", "C", 4.0)],
    ),
}


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_hand_computed_results(spark, tmp_path, report):
    append_input_rows(tmp_path, MATCHES, SEASON_MATCHES)
    condition, columns, expected = EXPECTED_RESULTS[report]
    assert_rows(
        report(spark, str(tmp_path)).filter(condition).select(columns.split()), expected
    )


def test_rates_are_compared_only_with_immediately_preceding_season(spark, tmp_path):
    earlier_matches = [
        match(7, "A", "E", 4, 0, Season="2018-2019", HomeTeamShots=-1),
        match(8, "B", "E", 6, 0, Season="2017-2018"),
        match(9, "C", "E", 8, 0, Season="2018-19"),
    ]
    append_input_rows(tmp_path, MATCHES, [*SEASON_MATCHES, *earlier_matches])
    changes_df = league.season_over_season_change(spark, str(tmp_path)).filter(
        "Season = '2019-2020'"
    )
    assert_rows(
        changes_df.select(
            "Team", "Played", "GoalsPerMatch", "ShotsPerMatch", "PreviousGoalsPerMatch"
        ),
        [("A", 2, 1.0, 7.0, 4.0), ("B", 2, 1.0, None, None), ("C", 2, 1.0, None, None)],
    )

"""Tests for edge cases in the odds reports that the sample data does not cover."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal, localcontext
from itertools import product
from pathlib import Path

import pytest

from tests.support import assert_rows, create_df, match, collect_tuples
from touchline.betting import replays
from touchline.betting.accuracy import compute_flat_stake_returns
from touchline.betting.prices import compute_implied_goals
from touchline.betting.replays import simulate_finish_probabilities
from touchline.sources.storage import get_shared_folder


def test_implied_goals_satisfy_poisson_equation_for_extreme_prices(spark):
    prices = [(1.01, 10.0**power) for power in (15, 12, 10, 9, 6, 3, 1)] + [(1.9, 1.9)]
    prices += [(10.0**power, 1.01) for power in (1, 3, 9, 50, 300)]
    rows = [
        match(match_id, "A", "B", B365_Over_2_5_Goals=over, B365_Under_2_5_Goals=under)
        for match_id, (over, under) in enumerate(prices)
    ]
    implied_goals = [
        goals
        for *_, goals in sorted(
            collect_tuples(compute_implied_goals(create_df(spark, rows)))
        )
    ]

    # The prices are ordered by increasing probability of under 2.5 goals, so the implied goals must decrease.
    assert implied_goals == sorted(set(implied_goals), reverse=True) and implied_goals[
        7
    ] == pytest.approx(2.674, abs=1e-3)
    with localcontext(prec=400):
        for (over, under), mean in zip(
            prices, map(Decimal, implied_goals), strict=True
        ):
            under_prob = (-mean).exp() * (1 + mean + mean * mean / 2)
            assert float(under_prob / (1 - under_prob)) == pytest.approx(
                over / under, rel=1e-8, abs=0
            )


def test_simulated_probabilities_approximate_exact_probabilities(spark):
    prices_by_match = {
        ("A", "B"): (1.5, 4.0, 6.0),
        ("B", "C"): (2.5, 3.0, 2.8),
        ("C", "A"): (5.0, 3.5, 1.7),
    }
    columns = ("B365HomeTeam", "B365Draw", "B365AwayTeam")
    rows = [
        match(-i, *teams, 0, 9, **dict(zip(columns, prices)))
        for i, (teams, prices) in enumerate(prices_by_match.items())
    ]
    rows += [rows[0], match(5, "B", "A", 1, 0, B365HomeTeam=1.0), match(6, "A", "C")]
    rows.append(match(7, "X", "Y", 2, 2, League=""))

    first_place_probs = Counter()
    last_place_probs = Counter()
    for results in product(range(3), repeat=len(prices_by_match)):
        points, prob = Counter(A=0, B=3, C=0), 1.0
        for ((home, away), prices), result in zip(prices_by_match.items(), results):
            points.update({home: (3, 1, 0)[result], away: (0, 1, 3)[result]})
            prob *= 1 / prices[result] / sum(1 / price for price in prices)
        for probs, agg_func in ((first_place_probs, max), (last_place_probs, min)):
            tied_teams = [
                team for team in points if points[team] == agg_func(points.values())
            ]
            probs.update(dict.fromkeys(tied_teams, prob / len(tied_teams)))

    actual_by_team = {
        row.Team: row
        for row in simulate_finish_probabilities(create_df(spark, rows)).collect()
    }
    assert [actual_by_team[team][3:] for team in "XY"] == [(1, 0, 0.5, 0.5)] * 2
    assert [actual_by_team[team][3:5] for team in "ABC"] == [(3, 2), (3, 2), (2, 2)]
    for column, exact_probs in (
        ("FirstChance", first_place_probs),
        ("LastChance", last_place_probs),
    ):
        assert sum(actual_by_team[team][column] for team in "ABC") == pytest.approx(1)
        for team, prob in exact_probs.items():
            assert actual_by_team[team][column] == pytest.approx(
                prob, abs=0.1 * math.sqrt(prob * (1 - prob))
            )


def test_simulation_does_not_materialize_points_for_normal_sized_seasons(spark):
    prices = {"B365HomeTeam": 2.5, "B365Draw": 3.0, "B365AwayTeam": 2.8}
    rows = [
        match(i, f"Home {i}", f"Away {i}", 1, 0, League=f"League {i % 20}", **prices)
        for i in range(200)
    ]
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.rglob("part-*"))
    probabilities_df = simulate_finish_probabilities(create_df(spark, rows))
    assert len(collect_tuples(probabilities_df)) == 400
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - existing_files
        )
        < 400 * 100
    )


def test_partitioning_season_by_team_preserves_probabilities(spark, monkeypatch):
    monkeypatch.setattr(replays, "_RUNS_PER_LANE", 8)
    prices = {"B365HomeTeam": 1.2, "B365Draw": 6.0, "B365AwayTeam": 9.0}
    rows = [
        match(i - 9, f"Host {i % 2}", f"Guest {i % 31}", 1, 0, **prices)
        for i in range(600)
    ]
    rows += [
        rows[0],
        match(900, "Guest 1", "", 1, 1),
        match(901, "A", "B", 0, 2, League="Small", **prices),
    ]
    matches_df = create_df(spark, rows)
    assert sorted(
        collect_tuples(simulate_finish_probabilities(matches_df, season_rows=5))
    ) == sorted(collect_tuples(simulate_finish_probabilities(matches_df)))


def test_payouts_round_half_up_and_drawdown_starts_from_zero_balance(spark):
    bets = [(0, 2.0), (1, 1.005), (1, 3.125), (0, 2.0)]
    rows = [
        match(day, "A", "B", goals, 0, Date=date(2020, 1, day), B365HomeTeam=price)
        for day, (goals, price) in enumerate(bets, start=1)
    ]
    returns_df = compute_flat_stake_returns(create_df(spark, rows)).select(
        "ProfitCents", "BalanceCents", "DrawdownCents"
    )
    assert_rows(
        returns_df, [(-100, -100, 100), (1, -99, 99), (213, 114, 0), (-100, 14, 100)]
    )

"""Tests for the dashboard's approximate aggregates against exact counts and ranks."""

import math
from collections import defaultdict

import pytest

from tests.support import create_df, match, read_input_rows, collect_tuples
from touchline.dashboard import queries
from touchline.dashboard.sketches import (
    estimate_distinct_counts,
    estimate_stat_quantiles,
)
from touchline.schema import SIDES, STATISTICS


def assert_counts_are_close(result_df, rows):
    groups = defaultdict(list, {("all", None): []})
    for row in rows:
        for key in (
            ("season", row["Season"]),
            ("league", row["League"]),
            ("all", None),
        ):
            groups[key].append((row["HomeTeam"], row["AwayTeam"]))

    estimates = collect_tuples(result_df)
    assert len(estimates) == len(groups) and {row[:2] for row in estimates} == set(
        groups
    )
    for grain, label, row_count, team_count, fixture_count in estimates:
        fixtures = groups[grain, label]
        teams = {team for fixture in fixtures for team in fixture} - {None}
        assert row_count == len(fixtures)
        assert team_count == pytest.approx(len(teams), rel=0.05, abs=2)
        assert fixture_count == pytest.approx(
            len({pair for pair in fixtures if None not in pair}), rel=0.05, abs=2
        )


def assert_ranks_are_close(result_df, rows):
    groups = defaultdict(list)
    for row in rows:
        for side in SIDES:
            for stat in STATISTICS:
                if row[side.statistic(stat)] not in (None, -1):
                    groups[row["Season"], stat].append(row[side.statistic(stat)])
            if 1 < (row[f"B365{side.team}"] or 0) < math.inf:
                groups[row["Season"], "WinPrice"].append(row[f"B365{side.team}"])

    estimates = {row[:3]: row[3:] for row in collect_tuples(result_df)}
    assert len(estimates) == 6 * len(groups)
    for key, values in groups.items():
        previous_estimate = -math.inf
        for percentile in (5, 25, 50, 75, 95, 99):
            count, estimate = estimates[*key, percentile]
            assert (
                count == len(values)
                and estimate in values
                and estimate >= previous_estimate
            )
            assert (
                100 * sum(value < estimate for value in values)
                <= (percentile + 1) * count
            )
            assert (
                100 * sum(value <= estimate for value in values)
                >= (percentile - 1) * count
            )
            previous_estimate = estimate


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    assert_counts_are_close(
        queries.approx_distinct_counts(spark, data_dir), read_input_rows(data_dir)
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    assert_ranks_are_close(
        queries.approx_stat_quantiles(spark, data_dir), read_input_rows(data_dir)
    )


def test_estimates_stay_accurate_at_high_cardinality(spark):
    rows = [
        match(
            i, f"Home {i % 50_000}", f"Away {i % 977}", B365HomeTeam=1.1 + i * 0.618 % 9
        )
        for i in range(80_000)
    ]
    matches_df = create_df(spark, rows)
    assert_counts_are_close(estimate_distinct_counts(matches_df), rows)
    assert_ranks_are_close(estimate_stat_quantiles(matches_df), rows)

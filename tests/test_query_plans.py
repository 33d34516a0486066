"""Physical plan tests for performance at scale: column pruning, pushdown, shuffle counts and JVM-only execution."""

import re

import pytest

from tests.support import get_physical_plan
from touchline.betting import queries as betting
from touchline.dashboard import queries as dashboard
from touchline.league import queries as league
from touchline.operators.cleaning import clean_matches
from touchline.operators.totals import season_stats
from touchline.plans import queries as plans
from touchline.sources.tables import read_downloads, read_matches


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_season_stats_use_one_pruned_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(
        season_stats(clean_matches(read_matches(spark, small_dir)))
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan
    assert not re.search("MatchID|League|HalfTime|B365|Market", read_schema)


def test_date_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThanOrEqual(Date,2023-12-01)" in get_physical_plan(
        dashboard.date_range_team_stats(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.cleaned_match_table, 0),
        (plans.home_away_team_stats, 1),
        (dashboard.dashboard_outcomes, 2),
        (dashboard.team_match_log, 1),
        (league.team_form_before_match, 1),
        (league.team_longest_streaks, 1),
        (league.standings_progression, 2),
        (betting.odds_implied_goals, 1),
    ],
)
def test_reports_scan_matches_once_and_run_in_jvm(spark, small_dir, query, shuffles):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [league.season_leaderboards, betting.biggest_upsets])
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, small_dir, query):
    assert (
        count_plan_nodes(get_physical_plan(query(spark, small_dir)), "WindowGroupLimit")
        == 2
    )

"""Tests comparing ratings with Python and dense NumPy references, for both single-task and oversized groups."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    match,
    get_physical_plan,
    get_distinct_played_matches,
    read_input_rows,
)
from touchline.operators.groups import ROWS_PER_TASK
from touchline.ratings import elo, expected_sql, queries
from touchline.ratings.elo import elo_ratings
from touchline.ratings.strength import (
    attack_and_defence,
    colley_ratings,
    find_connected_teams,
    win_graph_rank,
)
from touchline.schema import GOAL_COLUMNS
from touchline.sources.tables import read_matches


def group_results_by(rows, *keys):
    """Group distinct played matches by `keys` as (home, away, home goals, away goals), skipping null keys."""
    groups = defaultdict(list)
    for row in get_distinct_played_matches(rows):
        key = tuple(row[name] for name in keys)
        if None not in key:
            groups[key].append(
                tuple(row[name] for name in ("HomeTeam", "AwayTeam", *GOAL_COLUMNS))
            )
    return groups.items()


def build_result_matrices(results):
    """Return the sorted teams and their pairwise match, win and goal count matrices."""
    teams = sorted({team for result in results for team in result[:2]})
    match_counts, win_counts, goal_counts = np.zeros((3, len(teams), len(teams)), int)
    for home, away, home_goals, away_goals in results:
        for team, opponent, scored, conceded in (
            (home, away, home_goals, away_goals),
            (away, home, away_goals, home_goals),
        ):
            pair = teams.index(team), teams.index(opponent)
            match_counts[pair] += 1
            win_counts[pair] += scored > conceded
            goal_counts[pair] += scored
    return teams, match_counts, win_counts, goal_counts


def build_team_rows(key, teams, *columns):
    return [
        (*key, *row) for row in zip(teams, *(column.tolist() for column in columns))
    ]


def replayed_elo(rows):
    sorted_rows = sorted(
        (row for row in rows if row["Date"]),
        key=lambda row: (row["Date"], row["MatchID"]),
    )
    for league, results in group_results_by(sorted_rows, "League"):
        history = defaultdict(lambda: [1500.0])
        for home, away, home_goals, away_goals in results:
            expected_score = 1 / (
                1 + 10 ** ((history[away][-1] - history[home][-1]) / 400)
            )
            delta = 20 * (
                (home_goals > away_goals)
                + (home_goals == away_goals) / 2
                - expected_score
            )
            history[home].append(history[home][-1] + delta)
            history[away].append(history[away][-1] - delta)
        yield from (
            (*league, team, len(ratings) - 1, ratings[-1], max(ratings))
            for team, ratings in history.items()
        )


def solved_colley(rows):
    for season, results in group_results_by(rows, "Season"):
        teams, match_counts, win_counts, _ = build_result_matrices(results)
        games = match_counts.sum(1)
        wins = win_counts.sum(1)
        losses = win_counts.sum(0)
        ratings = np.linalg.solve(
            np.diag(2 + games) - match_counts, 1 + (wins - losses) / 2
        )
        yield from build_team_rows(
            season, teams, games, wins, losses, ratings, match_counts @ ratings / games
        )


def iterated_strengths(rows):
    valid_rows = [
        row
        for row in get_distinct_played_matches(rows)
        if min(row["FullTimeHomeTeamGoals"], row["FullTimeAwayTeamGoals"]) >= 0
    ]
    for league_season, results in group_results_by(valid_rows, "League", "Season"):
        teams, match_counts, _, goal_counts = build_result_matrices(results)
        mean_goals = goal_counts.sum() / match_counts.sum()
        defence = np.ones(len(teams))
        prev_defence = 0
        while np.abs(defence - prev_defence).max() > 1e-15:
            attack = (goal_counts.sum(1) + 5) / (
                mean_goals * match_counts @ defence + 5
            )
            prev_defence = defence
            defence = (goal_counts.sum(0) + 5) / (
                mean_goals * match_counts @ attack + 5
            )
        yield from build_team_rows(
            league_season,
            teams,
            goal_counts.sum(1),
            goal_counts.sum(0),
            attack,
            defence,
        )


def solved_page_rank(rows):
    for _, results in group_results_by(rows):
        teams, _, win_counts, _ = build_result_matrices(results)
        num_teams, losses = len(teams), win_counts.sum(0)
        transition_matrix = np.where(
            losses > 0, win_counts / np.maximum(losses, 1), 1 / num_teams
        )
        scores = np.linalg.solve(
            np.eye(num_teams) - 0.85 * transition_matrix,
            np.full(num_teams, 0.15 / num_teams),
        )
        yield from build_team_rows((), teams, win_counts.sum(1), losses, scores)


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.team_elo_ratings, replayed_elo),
        (queries.opponent_adjusted_ratings, solved_colley),
        (queries.attack_defence_strengths, iterated_strengths),
        (queries.team_win_graph_rank, solved_page_rank),
    ],
)
def test_ratings_match_reference(spark, data_dir, query, plain):
    assert_rows(
        query(spark, data_dir), plain(read_input_rows(data_dir)), tolerance=1e-8
    )


@pytest.mark.parametrize(
    ("rate", "plain", "task_rows"),
    [
        (elo_ratings, replayed_elo, 40),
        (colley_ratings, solved_colley, 40),
        (attack_and_defence, iterated_strengths, 10),
        (win_graph_rank, solved_page_rank, 5),
    ],
)
def test_ratings_match_reference_for_oversized_groups(
    spark, messy_dir, rate, plain, task_rows
):
    assert_rows(
        rate(read_matches(spark, messy_dir), task_rows),
        plain(read_input_rows(messy_dir)),
        tolerance=1e-8,
    )


def test_connected_teams_match_reference_for_oversized_seasons(spark, messy_dir):
    assert_matches_sql(
        find_connected_teams(read_matches(spark, messy_dir), task_rows=4),
        messy_dir,
        expected_sql.CONNECTED_TEAMS,
    )


@pytest.mark.parametrize("task_rows", [ROWS_PER_TASK, 2])
@pytest.mark.parametrize(
    ("rate", "plain"),
    [(colley_ratings, solved_colley), (attack_and_defence, iterated_strengths)],
)
def test_ratings_converge_with_many_repeated_matchups(spark, rate, plain, task_rows):
    result_counts = Counter(
        {
            ("A", "B", 3, 0): 3_000,
            ("B", "A", 1, 1): 2_000,
            ("C", "D", 0, 9): 800,
            ("B", "C", 0, 0): 1,
        }
    )
    rows = [
        match(match_id, *result)
        for match_id, result in enumerate(result_counts.elements())
    ]
    assert_rows(rate(create_df(spark, rows), task_rows), plain(rows), tolerance=1e-7)


@pytest.mark.parametrize(
    ("passes_to_forget", "replayed"),
    [(16, [[1], [2], [3], []]), (0, [[1, 2, 3], [2, 3], [3], []])],
)
def test_later_elo_passes_avoid_shuffling_matches_and_skip_converged_segments(
    spark, monkeypatch, passes_to_forget, replayed
):
    segments_per_pass = []
    plans = []
    original_due_segments = elo._due_segments
    original_with_jumps = elo._with_jumps

    def record_segments(*args, **kwargs):
        segments_per_pass.append(sorted(original_due_segments(*args, **kwargs)))
        return segments_per_pass[-1]

    def record_plan(replays):
        plans.append(get_physical_plan(replays))
        return original_with_jumps(replays)

    monkeypatch.setattr(elo, "_PASSES_TO_FORGET", passes_to_forget)
    monkeypatch.setattr(elo, "_due_segments", record_segments)
    monkeypatch.setattr(elo, "_with_jumps", record_plan)
    rows = [match(i, "ABC"[i % 3], "DE"[i % 2], i % 5, i % 7) for i in range(80)]

    assert_rows(elo_ratings(create_df(spark, rows), task_rows=20), replayed_elo(rows))
    assert segments_per_pass == replayed
    shuffles = [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any("HomeScore" in node for node in shuffles)

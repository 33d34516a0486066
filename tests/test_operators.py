"""Tests comparing the operators that partition large groups with naive reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, lit

from tests.support import assert_rows, temporary_conf, collect_tuples
from touchline.operators import skew
from touchline.operators.components import connected_components
from touchline.operators.edit_distance import find_one_edit_pairs
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.ordered import SEGMENT, OrderedRows, assign_segments
from touchline.operators.ranking import add_rank
from touchline.operators.skew import detect_hot_keys, join_lookup


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed DataFrame: about half the rows share one key, and most of those share one day."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", f"key {rng.randrange(25)}"]),
            rng.choice([0, 5, 5, 5, 9]),
            event_id,
            rng.randrange(-3, 4),
        )
        for event_id in rng.sample(range(10**6), 240)
    ]
    return spark.createDataFrame(rows, "Key string, Day int, Number int, Amount long")


@pytest.fixture(params=[2, 7, 90])
def segments(request, spark, as_if_huge):
    """Vary the shuffle partition count. With few partitions only one key is hot; with many, nearly all are."""
    with temporary_conf(spark, "spark.sql.shuffle.partitions", request.param):
        yield request.param


def test_detects_hot_keys_by_row_share(events, as_if_huge):
    assert set(
        collect_tuples(events.filter(detect_hot_keys(events, ["Key"])).select("Key"))
    ) == {("hot",)}
    assert detect_hot_keys(events, ["Number"]) is None


def test_bin_collisions_do_not_produce_false_hot_keys(events, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "_MIN_BINS", 3)
    monkeypatch.setattr(skew, "_BINS_PER_PARTITION", 0)
    assert set(
        collect_tuples(events.filter(detect_hot_keys(events, ["Key"])).select("Key"))
    ) == {("hot",)}
    assert detect_hot_keys(events, ["Number"]) is None


def test_small_table_has_no_hot_keys(events):
    assert detect_hot_keys(events, ["Key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["'hot'", "'unknown'", "NULL"])
def test_join_lookup_matches_standard_join_when_too_large_to_broadcast(
    events, as_if_huge, hot_key, how
):
    df = events.withColumn("Key", expr(f"if(Key = 'hot', {hot_key}, Key)"))
    lookup = (
        events.filter("Key < 'key 2'")
        .groupBy("Key")
        .agg(F.max("Number").alias("Highest"))
    )
    assert_rows(
        join_lookup(df, lookup, ["Key"], how),
        collect_tuples(df.join(lookup, "Key", how)),
    )


def test_running_totals_match_standard_window(events, segments):
    ordered = OrderedRows.of(events.union(events), ["Key"], ["Day", "Number"])
    window = Window.partitionBy("Key").orderBy("Day", "Number")
    expected = events.withColumns(
        {"Count": count("*").over(window), "Sum": F.sum("Amount").over(window)}
    )
    assert_rows(
        ordered.with_running_totals(Count=lit(1), Sum=col("Amount")).rows,
        collect_tuples(expected),
    )


def test_with_nearby_matches_standard_window(events, segments):
    def build_window_columns(window):
        return {
            "Before": F.sum("Amount").over(window.rowsBetween(-4, -1)),
            "After": lead("Number", 4).over(window),
        }

    ordered = OrderedRows.of(events, ["Key"], ["Day", "Number"])
    expected = events.withColumns(
        build_window_columns(Window.partitionBy("Key").orderBy("Day", "Number"))
    )
    assert_rows(
        ordered.with_nearby(4, build_window_columns).rows, collect_tuples(expected)
    )


def test_segments_split_hot_key_evenly(events):
    sizes = (
        assign_segments(events, ["Key", "Day", "Number"], 12).groupBy(SEGMENT).count()
    )
    assert max(size for _, size in collect_tuples(sizes)) <= 2 * events.count() / 12


def test_only_hot_keys_are_segmented(events, as_if_huge):
    key_segments = set(
        collect_tuples(
            OrderedRows.of(events, ["Key"], ["Day", "Number"]).segmented.select(
                "Key", SEGMENT
            )
        )
    )
    assert len(key_segments) > 1 and {key for key, _ in key_segments} == {"hot"}


@pytest.mark.parametrize(
    ("hot", "many_scores"),
    [(None, False), ("Key = 'hot'", False), ("Key = 'hot'", True)],
)
def test_add_rank_matches_window_rank(request, events, hot, many_scores):
    if many_scores:
        request.getfixturevalue("as_if_huge")
    rank_window = Window.partitionBy("Key").orderBy(desc("Day"), desc("Amount"))
    expected = events.withColumn("Place", F.rank().over(rank_window))
    assert_rows(
        add_rank(events, ["Key"], ["Day", "Amount"], hot and expr(hot)),
        collect_tuples(expected),
    )


@pytest.mark.parametrize("task_rows", [1_000, 50, 1])
def test_connected_components_handles_long_chains(spark, task_rows):
    rng = random.Random(5)
    nodes = [f"team {team_id}" for team_id in rng.sample(range(1_000), 200)] + [
        "",
        "ｚ",
        "🏆",
    ]
    graphs = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(nodes[7], node) for node in nodes[8:40]] + [("ｚ", "🏆")],
        "sparse": [tuple(rng.sample(nodes, 2)) for _ in range(110)],
    }
    expected = []
    for graph, edges in graphs.items():
        components = []
        for edge in map(set, edges):
            merged = edge.union(
                *[component for component in components if component & edge]
            )
            components = [
                component for component in components if not component & edge
            ] + [merged]
        expected += [
            (graph, node, min(component))
            for component in components
            for node in component
        ]

    rows = [
        (graph, *sorted(edge)) for graph, edges in graphs.items() for edge in edges * 2
    ]
    edges = spark.createDataFrame(rows, "Graph string, Low string, High string")
    assert_rows(connected_components(edges, ["Graph"], task_rows), expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(2)
    names = sorted(
        {
            (rng.choice("XY"), "".join(rng.choices("aA é🏆", k=rng.randrange(5))))
            for _ in range(400)
        }
    )
    expected = [
        (*a, b[1])
        for a, b in combinations(names, 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) == 1
    ]
    pairs = find_one_edit_pairs(
        spark.createDataFrame(names, "League string, Team string"), "Team", ["League"]
    )
    assert_rows(
        pairs.select("League", col("A.Team").alias("First"), "B.Team"), expected
    )


@pytest.mark.parametrize(
    ("size", "owners", "cell_points"),
    [(600, 90, 1_000), (600, 90, 25), (90, 2, 2), (4, 2, 2)],
)
def test_nearest_neighbours_match_brute_force(spark, size, owners, cell_points):
    rng = np.random.default_rng(4)
    vectors = rng.standard_t(3, (size, 3))
    vectors[: size // 3] = vectors[0]
    team_ids = np.arange(size) % owners
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)

    rows = [
        (point_id, int(team_ids[point_id]), *vectors[point_id].tolist())
        for point_id in range(size)
    ]
    points = spark.createDataFrame(
        rows, "Number int, Team int, X double, Y double, Z double"
    )
    neighbours = find_nearest_neighbours(
        points, ["Number"], ["X", "Y", "Z"], 5, "Team", cell_points
    )

    expected = [
        (point_id, rank, float(distance))
        for point_id in range(size)
        for rank, distance in enumerate(
            np.sort(distances[point_id, team_ids != team_ids[point_id]])[:5], start=1
        )
    ]
    assert_rows(neighbours.select("Point.Number", "Place", "Distance"), expected)
    pairs = collect_tuples(
        neighbours.selectExpr("Point.Number AS Point", "Neighbour.Number", "Distance")
    )
    assert len({(point, neighbour) for point, neighbour, _ in pairs}) == len(pairs)
    assert all(
        team_ids[a] != team_ids[b] and distance == pytest.approx(distances[a, b])
        for a, b, distance in pairs
    )

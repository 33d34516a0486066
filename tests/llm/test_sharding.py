"""Test weighted shard distribution, rebalancing after shard tree changes, and contiguous slot assignment."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import documents, make_edge_case_documents, read_sample_documents
from tests.support import assert_rows, get_physical_plan, temporary_conf, collect_tuples
from touchline.llm import queries
from touchline.llm.sharding import Shard, ShardTree, assign_shards, write_shards

NUM_KEYS = 40_000
TREE = ShardTree.regular(regions=3, racks_per_region=2, shards_per_rack=2)


def get_shard_assignments(spark, *trees):
    return collect_tuples(
        spark.range(NUM_KEYS).select(
            *[tree.place(col("id")).alias(str(i)) for i, tree in enumerate(trees)]
        )
    )


def assert_shares_follow_weights(tree, placements):
    counts = Counter(placement["shard"] for placement in placements)
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        assert counts[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.08
        )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("weight", [0, 3])
def test_reweighting_moves_rows_only_into_or_out_of_ancestor_subtrees(spark, weight):
    reweighted_tree = TREE.reweighted(5, weight)
    shard_path = {"region": 1, "rack": 2, "shard": 5}
    assignments = get_shard_assignments(spark, TREE, reweighted_tree)
    assert_shares_follow_weights(TREE, [before for before, _ in assignments])
    assert_shares_follow_weights(reweighted_tree, [after for _, after in assignments])
    for before, after in assignments:
        if before != after:
            level = next(level for level in shard_path if before[level] != after[level])
            assert (after if weight > 1 else before)[level] == shard_path[level]


def test_adding_shard_at_any_location_moves_rows_only_to_new_shard(spark):
    trees = [TREE, TREE.grown(region=3, rack=6)]
    trees += [
        trees[-1].grown(region=3, rack=6),
        trees[-1].grown(region=3, rack=6).grown(region=0, rack=1, weight=2),
    ]
    assignments = get_shard_assignments(spark, *trees)
    assert_shares_follow_weights(trees[-1], [row[-1] for row in assignments])
    assert all(
        row[i + 1] == row[i] or row[i + 1]["shard"] == 12 + i
        for row in assignments
        for i in range(3)
    )


def test_edge_case_rows_get_same_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    docs = documents(
        spark,
        [*make_edge_case_documents(), *((doc_id, "same") for doc_id in range(300))],
    )
    assigned_df = assign_shards(
        docs.withColumns({"slot": lit("old"), "shard": lit("old")}), TREE
    )
    rows = assigned_df.collect()
    assert_contiguous_slots(rows)
    assert len(rows) == docs.count() and {
        (row.lane, row.place, row["a.b"]) for row in rows
    } == {("mine",) * 3}

    with temporary_conf(spark, "spark.sql.shuffle.partitions", 2):
        write_shards(
            assign_shards(docs.select("doc_id"), TREE), str(tmp_path / "shards")
        )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_rows(written_df, [(row.doc_id, row.shard, row.slot) for row in rows])


def test_handles_empty_input(spark):
    assert_rows(assign_shards(documents(spark, []), TREE), [])


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, 0),), (Shard(0, 0, 0), Shard(0, 1, 0))]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_report_assigns_shards_without_python_udfs(spark, sample_dir):
    report = queries.shard_assignment(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(report)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = report.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    expected_sizes = {
        doc_id: len(text.encode()) + 1
        for doc_id, text in read_sample_documents(sample_dir)
    }
    assert {row.doc_id: row["size"] for row in rows} == expected_sizes

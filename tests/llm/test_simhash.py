"""Test SimHash fingerprints against a bit-by-bit reference, and duplicate groups against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    read_sample_documents,
    reference_connected_components,
)
from tests.support import assert_rows
from touchline.llm import queries
from touchline.llm.bit_slices import find_pairs_within_radius
from touchline.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        )
        or "0",
        2,
    )


def reference_duplicate_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints(count, seed):
    """Generate fingerprints at small Hamming distances from earlier ones, forming dense clusters and long chains."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < count:
        values.append(
            rng.choice(values[-30:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    rng.shuffle(values)
    return values


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_comparison_finds_pairs_within_radius_per_bucket(radius):
    values = make_clustered_fingerprints(400, radius)
    offsets = [0, 1, 64, 130, 131, 400]
    pair_batches = find_pairs_within_radius(
        np.array(values, np.uint64), np.array(offsets), radius
    )
    candidate_pairs = [
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in combinations(range(start, end), 2)
    ]
    expected = [
        (a, b)
        for a, b in candidate_pairs
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in pair_batches for pair in zip(left, right))
        == expected
    )


def test_splitting_oversized_buckets_preserves_duplicate_groups(spark):
    fingerprints = dict(enumerate(make_clustered_fingerprints(400, 7)))
    table = pa.table(
        {
            "doc_id": list(fingerprints),
            "fingerprint": list(map(signed, fingerprints.values())),
        }
    )
    grouped_df = group_fingerprints(spark.createDataFrame(table), bucket_rows=8)
    assert_rows(
        grouped_df.select("doc_id", "component_id"),
        reference_duplicate_groups(fingerprints).items(),
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    component_ids = {1000: 1000, 1001: 1000, 1002: 1000, 1006: 1005}
    expected = [
        (
            doc_id,
            signed(reference_simhash(text)),
            component_ids.get(doc_id, doc_id) or (1005 if text else 1000),
        )
        for doc_id, text in make_edge_case_documents()
    ]
    assert_rows(
        group_near_duplicates(documents(spark, make_edge_case_documents())), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_documents())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "node"),
        [
            (doc_id, "mine")
            for doc_id in (1000, 1003, 1004, 1005, None, None, -7, 2**62)
        ],
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "b c d", "x"), (1, "a b c", "y"), (1, "a b c", "z"), (2, "b c d", "x")]
    schema = "doc_id long, text string, first string"
    result, reversed_result = (
        drop_near_duplicates(spark.createDataFrame(data, schema)).collect()
        for data in (rows, rows[::-1])
    )
    assert result == reversed_result and [row.text for row in result] == ["a b c"]


def test_handles_empty_input(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])


def test_report_matches_reference_on_sample_data(spark, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_documents(small_dir)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_duplicate_groups(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, small_dir), expected)

"""Test token IDs against the reference tokenizer, bin packing against known optima, and sequence round trips."""

import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows
from touchline.llm import queries
from touchline.llm.cutting_stock import plan_bins, quantize_sizes, solve_relaxation
from touchline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from touchline.llm.tokens import BatchEncoder


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name=queries.TOKENIZER_FILE):
    return Tokenizer.from_file(get_tokenizer_path(name)), BatchEncoder(
        Path(get_tokenizer_path(name)).read_text()
    )


def reference_token_ids(text, name=queries.TOKENIZER_FILE):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(chunks, max_tokens):
    """Return token counts per sequence, asserting that IDs and offsets are contiguous and lengths fit `max_tokens`."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_tokens
    )
    return list(lengths.values())


TEXT_PARTS = [
    *"   \n\ta1.é🙂\u00a0\u2003\u3000\x85\x1f",
    "'s",
    " the",
    "<|endoftext|>",
    "ing",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_PARTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_single_text_encoding(name, texts):
    ids, offsets = encoders(name)[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def to_sizes_and_demand(counts):
    return (
        np.array(sorted(item for item in counts.items() if item[1]), np.int64)
        .reshape(-1, 2)
        .T
    )


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # First-fit decreasing needs 11,000 bins; the patterns 51 + 26 + 23 and 27 + 27 + 23 + 23 need only 9,000.
    sizes, demand = to_sizes_and_demand({51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    assert sum(count for _, count in plan_bins(sizes, demand, 100)) == 9000
    _, pattern_counts = solve_relaxation(
        *to_sizes_and_demand({45: 97, 36: 610, 31: 395, 14: 211}), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_bin_plan_meets_exact_demand_within_capacity(counts):
    sizes, demand = to_sizes_and_demand(dict(enumerate(counts, 1)))
    plan = plan_bins(sizes, demand, len(counts))
    assert (
        sum(
            (pattern * count for pattern, count in plan), np.zeros_like(demand)
        ).tolist()
        == demand.tolist()
    )
    assert all(pattern @ sizes <= len(counts) for pattern, _ in plan)


def test_only_rare_sizes_are_rounded_up():
    sizes, demand = to_sizes_and_demand({1: 10**9, 5: 3, 6: 1000, 40: 1, 41: 2, 90: 1})
    assert quantize_sizes(sizes, demand, 6).tolist() == sizes.tolist()
    assert quantize_sizes(sizes, demand, 4).tolist() == [1, 6, 6, 41, 41, 90]
    assert quantize_sizes(sizes, demand, 1).tolist() == [90] * 6


@pytest.mark.parametrize(("max_sizes", "min_fill"), [(512, 0.995), (8, 0.85)])
def test_packing_short_and_single_token_chunks_meets_min_fill(
    spark, max_sizes, min_fill
):
    chunks_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 3 = 0, 1, 2 + id % 29) AS length"
    )
    packed_rows = pack_chunks(chunks_df, max_sizes=max_sizes).collect()
    lengths = get_validated_sequence_lengths(packed_rows, 2048)
    assert len(packed_rows) == 60_000 and sum(lengths) > min_fill * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, make_edge_case_documents()),
        get_tokenizer_path(),
        end_id=1,
        max_tokens=256,
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), max_tokens=256).cache()
    rows = packed_df.collect()
    lengths = get_validated_sequence_lengths(rows, 256)
    assert {(row["size"], row.piece) for row in rows} == {("mine", "mine")}

    sequence_rows = assemble_sequences(packed_df, pad_id=7, max_tokens=256).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    for sequence_id, length in enumerate(lengths):
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [7] * (256 - length)
        )

    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    ]
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 1])
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    packed_df.unpersist()


def test_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 2049 AS length"))


def test_handles_empty_input(spark):
    assert_rows(pack_chunks(queries.build_token_chunks(documents(spark, []))), [])


def test_report_preserves_all_tokens_with_low_padding(spark, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    lengths = get_validated_sequence_lengths(chunks, 2048)
    assert sum(lengths) > 0.997 * 2048 * len(lengths)

    tokenized_docs = [
        (doc_id, np.array([*reference_token_ids(text), 1], "<u4"))
        for doc_id, text in read_sample_documents(sample_dir)
    ]
    expected_chunks = [
        (doc_id, start, ids[start : start + 2048], len(ids))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected_chunks
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)

"""Test suffix arrays against a naive sort, and passage deduplication against a brute-force index of all windows."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_documents,
)
from tests.support import assert_rows
from touchline.llm import queries
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.llm.suffix_array import suffix_array


def brute_force_passage_dedup(rows, window_size):
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for sort_id, data in sorted(encoded_docs, reverse=True):
        min_id_by_window.update(
            (data[start : start + window_size], sort_id)
            for start in range(len(data) - window_size + 1)
        )
    for (doc_id, _), (sort_id, data) in zip(rows, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_id_by_window[data[start : start + window_size]] < sort_id:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.sampled_from([0, 5, 2**25]), max_size=30)
)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removal_requires_fifty_byte_match_in_document_with_smaller_id(spark):
    passage = "".join(chr(ord("0") + i) for i in range(50))
    rows = [
        (5, f"ü{passage}ü{passage}"),
        (6, f"[{passage[:49]}]"),
        (7, f"({passage})"),
        (1, passage[:25]),
        (2, passage[25:]),
    ]
    unchanged_rows = [
        (doc_id, len(text.encode()), [], text.encode())
        for doc_id, text in rows
        if doc_id != 7
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result, [*unchanged_rows, (7, 52, [{"start": 1, "end": 51}], b"()")])


@pytest.mark.parametrize("plan", [{}, {"group_bytes": 20_000, "hot_stretches": 2}])
def test_handles_edge_case_rows_and_high_frequency_passage(spark, plan):
    common_passage = prose(3, 14)
    rows = [
        (doc_id, f"{prose(10 + doc_id, 8)} {common_passage} {prose(500 + doc_id, 8)}")
        for doc_id in range(200)
    ]
    rows += [
        *make_edge_case_documents(),
        (2000, "x" * 900),
        (2001, "ab" * 400),
        (2002, "ba" * 300),
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), **plan),
        brute_force_passage_dedup(rows, 50),
    )


def test_short_windows_match_brute_force_on_binary_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(200)
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), 12, hot_stretches=20),
        brute_force_passage_dedup(rows, 12),
    )


def test_handles_empty_input(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_passage_dedup(
            read_sample_documents(small_dir), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_passages(spark, small_dir), expected)

"""Test the skip-ahead contamination search against a brute-force lookup of every document n-gram."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import documents, make_edge_case_documents, prose
from tests.support import assert_matches_sql, assert_rows, get_physical_plan
from touchline.llm import expected_sql, queries
from touchline.llm.decontamination import drop_contaminated, find_contamination


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(1, len(words) - 9)):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def create_items_df(spark, items):
    return documents(spark, items, "item_id")


@pytest.mark.parametrize("portion_bytes", [10**6, 1500])
def test_matches_brute_force_across_item_lengths_with_small_vocabulary(
    spark, portion_bytes
):
    rng = random.Random(0)
    # The two long words have the same length, prefix and suffix, so only an exact comparison distinguishes them.
    vocabulary = ["a", "B", "é", "abcdefgh1ijklmnop", "abcdefgh2ijklmnop"]

    def make_text(num_words):
        return "".join(
            word + rng.choice([" ", ", ", "\n_"])
            for word in rng.choices(vocabulary, k=num_words)
        )

    items = [
        (item_id, make_text(num_words))
        for item_id, num_words in enumerate([1, *range(3, 30), 5, 6])
    ]
    docs = [
        (doc_id, make_text(rng.randrange(90)) + rng.choice(items)[1][5:] + make_text(3))
        for doc_id in range(150)
    ]
    result = find_contamination(
        documents(spark, docs),
        create_items_df(spark, items),
        portion_bytes=portion_bytes,
    )
    assert_rows(result, brute_force_contamination(docs, items))


def test_handles_edge_case_documents_and_items(spark):
    passage = tokenize_words(prose(9, 10))
    items = [
        (1, None),
        (2, "?!"),
        (9, prose(1, 60)),
        (10, prose(1, 60).upper()),
        (9, " ".join(passage)),
        (None, "one"),
    ]
    items.append((3, prose(2, 60_000)[-200:]))
    docs = [
        *make_edge_case_documents(),
        (1, " ".join(passage[:5])),
        (2, " ".join(passage[5:])),
        (3, "--".join(passage)),
    ]
    expected = list(brute_force_contamination(docs, items))
    docs_df = documents(spark, docs)
    assert_rows(
        find_contamination(
            docs_df.orderBy("doc_id").coalesce(1), create_items_df(spark, items)
        ),
        expected,
    )

    clean_df = drop_contaminated(docs_df, create_items_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[2]])


def test_handles_empty_documents_or_items(spark):
    assert_rows(
        find_contamination(documents(spark, []), create_items_df(spark, [(1, "a")])), []
    )
    assert_rows(
        find_contamination(documents(spark, [(1, "a")]), create_items_df(spark, [])),
        [(1, 1, [], [])],
    )


def test_report_matches_sql_without_shuffle(spark, small_dir):
    report = queries.benchmark_contamination(spark, small_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert not report.filter("contaminated").isEmpty()
    assert_matches_sql(report, small_dir, expected_sql.BENCHMARK_CONTAMINATION)

"""Tests for Viterbi decoding and toxicity scoring of obfuscated text. The insults are synthetic test data."""

from itertools import product

import pytest

from tests.llm.support import (
    documents,
    count_holdout_outcomes,
    labels,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, get_physical_plan
from touchline.llm import noisy_channel, queries
from touchline.llm.character_model import encode_ngrams, encode_symbols
from touchline.llm.texts import code_points
from touchline.llm.toxicity import ToxicityModel, score_toxicity

INSULTS = ["snollygoster", "blatherskite", "mooncalf"]
OBFUSCATED_INSULTS = {
    "5n0llyg05t3r": "snollygoster",
    "$NO11YGOSTER": "snollygoster",
    "bl@th3rsk!te": "blatherskite",
    "b l a t h e r s k i t e": "blatherskite",
    "m.o.o.n.c.a.l.f": "mooncalf",
    "m 0 0 n c 4 l f": "mooncalf",
    "mooooooncaaaalfff": "mooncalf",
    "blaatherskite": "blatherskite",
    "moonc*lf": "mooncalf",
    "m  o  o  n  c  a  l  f": "mooncalf",
    "m o o n c a l f   b l a t h e r s k i t e": "mooncalf blatherskite",
    "m\N{CYRILLIC SMALL LETTER O}\N{GREEK SMALL LETTER OMICRON}nc\N{CYRILLIC SMALL LETTER A}lf": "mooncalf",
    "ｍｏｏｎｃａｌｆ": "mooncalf",
    "𝐌𝐨𝐨𝐧𝐜𝐚𝐥𝐟": "mooncalf",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        return f"{prose(doc_id, 30)} {INSULTS[doc_id % 3] if doc_id % 4 == 0 else ''} {prose(-doc_id, 20)}"

    valid_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (1000, 1),
        (1001, 0),
        (9999, 1),
    ]
    docs = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            *make_edge_case_documents(),
        ],
    )
    return ToxicityModel.fit(docs, labels(spark, [*valid_labels, *edge_case_labels]))


def test_viterbi_matches_brute_force(model):
    tokens = ["m00n", "t h e", "l1i!", "baa-de", "k*1o", "$0tu.", "a"]

    def decode_brute_force(token):
        offsets, codes, costs = noisy_channel._build_lattice(
            *code_points([token], "\n")
        )

        def evaluate_path(path):
            path_codes = codes[list(path)]
            ngrams = encode_ngrams(encode_symbols(path_codes[path_codes >= 0]))
            cost = (
                costs[list(path)].sum()
                + model.spelling.surprise(ngrams[ngrams > 0]).sum()
            )
            return cost, "".join(map(chr, path_codes[path_codes >= 0])).rstrip("\n")

        return min(map(evaluate_path, product(*map(range, offsets, offsets[1:]))))[1]

    assert noisy_channel.decode(tokens, model.spelling) == list(
        map(decode_brute_force, tokens)
    )


def test_obfuscated_insults_are_restored_and_scored_as_toxic(spark, model):
    rows = [
        (doc_id, f"Bade kilo, {word} napé 1984.")
        for doc_id, word in enumerate(OBFUSCATED_INSULTS)
    ]
    scored_rows = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.restored_text for row in scored_rows] == [
        f"bade kilo, {word} napé 1984." for word in OBFUSCATED_INSULTS.values()
    ]
    assert min(row.score for row in scored_rows) > 0.9


def test_decode_preserves_non_latin_words(model):
    assert noisy_channel.decode(["сорт!", "και,"], model.spelling) == ["сорт!", "και,"]


def test_score_and_restored_text_share_one_decoding_pass(spark, model):
    docs = documents(spark, [(1, "a m00ncalf"), (2, "bade kilo")])
    scored_df = score_toxicity(docs, model)
    assert get_physical_plan(scored_df).count("in_slices(") == 1
    assert_rows(
        score_toxicity(docs, model, with_text=False),
        scored_df.select("doc_id", "score").collect(),
    )


def test_scores_edge_case_documents(spark, model):
    long_toxic_text = f"{prose(7, 50_000)} m00ncalf"
    rows = [
        *make_edge_case_documents(),
        (1, long_toxic_text),
        (2, "a1-" * 3000),
        (3, "a " * 3000),
    ]
    scored_rows = (
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.score > 0.3] == [1]
    assert (
        scores[1000] == scores[1001] == min(scores.values())
        and scores[1005] == scores[1006]
    )


def test_handles_empty_documents_and_labels(spark):
    untrained_model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert_rows(score_toxicity(documents(spark, []), untrained_model), [])
    assert (
        0
        < score_toxicity(documents(spark, [(1, "m00ncalf")]), untrained_model)
        .first()
        .score
        <= 0.5
    )


def test_holdout_recall_and_precision_on_sample_data(spark, large_dir):
    confusion_matrix = count_holdout_outcomes(
        queries.toxicity_scores(spark, large_dir), large_dir, "toxic"
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )

"""Test the linear-chain CRF against exhaustive label enumeration, and the classifier on held-out documents."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    count_holdout_outcomes,
    labels,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows
from touchline.llm import queries
from touchline.llm.crf import ChainModel
from touchline.llm.line_quality import QualityModel, drop_low_quality, score_quality


def junk(seed, num_words):
    """Generate low-quality text by uppercasing synthetic prose and inserting punctuation between words."""
    return prose(seed, num_words).upper().replace(" ", "!! " if seed % 2 else " | ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (prose if doc_id % 3 else junk)(doc_id, 5 + doc_id % 90))
        for doc_id in range(300)
    ]
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (1000, 0),
        (1001, 1),
        (9999, 0),
    ]
    return QualityModel.fit(
        documents(spark, [*rows, *make_edge_case_documents()]),
        labels(spark, [*train_labels, *edge_case_labels]),
    )


def test_marginals_loss_and_gradient_match_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    parameters = rng.normal(size=7)
    offsets = np.array([0, 1, 1, 5, 8])
    true_labels = (1, 0, 1, 1, 0, 0, 0, 1)

    def compute_path_probs(parameters):
        transitions = parameters[3:].reshape(2, 2)
        emissions = features @ parameters[:3]
        potentials = {
            path: np.exp(
                emissions @ path
                + sum(
                    transitions[path[i - 1], path[i]]
                    for i in range(8)
                    if i not in offsets
                )
            )
            for path in product((0, 1), repeat=8)
        }
        total = sum(potentials.values())
        return {path: value / total for path, value in potentials.items()}

    crf = ChainModel(parameters[:3], parameters[3:].reshape(2, 2))
    path_probs = compute_path_probs(parameters)
    assert crf.marginals(features, offsets) == pytest.approx(
        sum(np.array(path) * path_probs[path] for path in path_probs)
    )
    loss, gradient = crf.loss(features, offsets, np.array(true_labels))
    assert loss == pytest.approx(-np.log(path_probs[true_labels]))
    numerical_gradient = [
        (-np.log(compute_path_probs(parameters + 1e-6 * step)[true_labels]) - loss)
        / 1e-6
        for step in np.eye(7)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_mixed_quality_lines_and_weights_score_by_length(spark, model):
    good = prose(400, 200).split("\n")
    bad = junk(401, 200).split("\n")
    (row,) = score_quality(
        documents(spark, [(1, "\n".join([*good, "", *bad]))]), model
    ).collect()
    assert [line.number for line in row.lines] == [
        i for i in range(len(good + bad) + 1) if i != len(good)
    ]
    assert [line.length for line in row.lines] == list(map(len, good + bad))
    predictions = [line.good > 0.5 for line in row.lines]
    assert all(predictions[: len(good) - 1]) and not any(predictions[len(good) + 1 :])
    assert row.score == pytest.approx(
        np.average(
            [line.good for line in row.lines], weights=list(map(len, good + bad))
        )
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [*make_edge_case_documents(), (1, junk(500, 80))])
    rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert scores[1000] == scores[1001] == scores[1002] == 0
    assert (
        scores[1] < 0.1
        and scores[1003] > 0.9
        and scores[1005] == pytest.approx(scores[1006])
    )

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(row.doc_id, "mine") for row in rows if row.score >= 0.3],
    )


def test_handles_empty_documents_and_labels(spark):
    untrained_model = QualityModel.fit(documents(spark, []), labels(spark, []))
    assert_rows(score_quality(documents(spark, []), untrained_model), [])
    scored_df = score_quality(
        documents(spark, [(1, "a\nb"), (2, None)]), untrained_model
    )
    assert_rows(scored_df.drop("lines"), [(1, 0.5), (2, 0.0)])


def test_holdout_recall_meets_thresholds_on_sample_data(spark, sample_dir):
    outcomes = count_holdout_outcomes(
        queries.quality_scores(spark, sample_dir), sample_dir, "quality"
    )
    assert outcomes[1, 1] >= 0.98 * (outcomes[1, 1] + outcomes[1, 0]) > 0
    assert outcomes[0, 0] >= 0.9 * (outcomes[0, 0] + outcomes[0, 1]) > 0

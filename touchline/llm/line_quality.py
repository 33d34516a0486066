"""Line-level document quality scoring with a conditional random field (CRF).

Each line is classified as good or bad from its own features, the features of the adjacent lines, and the label
transition weights. A document's score is the expected fraction of its text that is in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, xxhash64

from touchline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    find_true_runs,
)
from touchline.llm.crf import ChainModel
from touchline.llm.examples import sample_labelled_documents
from touchline.llm.texts import (
    Kind,
    as_unicode,
    code_points,
    classify_code_points,
    make_text_udf,
    word_hashes,
)

MIN_SCORE = 0.3

# One fraction per character kind, plus the eight other features computed in `Lines.of`.
_NUM_LINE_FEATURES = len(Kind) + 8
# For training, documents are split into chains of at most this many lines.
_LINES_PER_CHAIN = 32
_QUALITY_SCHEMA = (
    "score double, lines array<struct<number: int, length: int, good: double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A trained line quality classifier."""

    chain: ChainModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        ridge: float = 0.1,
    ) -> "QualityModel":
        """Train on `docs` (doc_id, text) and `labels` (doc_id, label). Each line inherits its document's label.

        `max_examples` limits both the number of sampled documents and the number of chains (up to 32 lines each)
        collected to the driver. See `sample_labelled_documents` for label edge cases. With no training examples,
        every line is equally likely to be good or bad.
        """
        chains = make_text_udf(_build_training_chains, "array<binary>")(col("text"))
        chains_df = sample_labelled_documents(docs, labels, max_examples).select(
            "label", explode_outer(chains).alias("chain")
        )
        sample = (
            chains_df.dropna()
            .orderBy(xxhash64("chain"), "label")
            .limit(max_examples)
            .toArrow()
        )

        data, byte_offsets = get_bytes_and_offsets(sample["chain"].combine_chunks())
        line_features = data.view(np.float32).reshape(-1, _NUM_LINE_FEATURES)
        offsets = byte_offsets // (line_features.itemsize * _NUM_LINE_FEATURES)
        line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
        return cls(
            ChainModel.fit(
                _add_context_features(line_features, offsets),
                offsets,
                line_labels,
                ridge,
            )
        )

    def judge(self, text: Column | str) -> Column:
        """Score a text column and return a (score, lines) struct. See `score_quality`."""
        return make_text_udf(self._judge, _QUALITY_SCHEMA)(as_unicode(text))

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts.to_pylist())
        good_probs = self.chain.marginals(
            _add_context_features(lines.features, lines.offsets), lines.offsets
        )
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
        doc_lengths = np.bincount(doc_indices, lines.lengths, len(texts))
        details = to_struct_array(
            number=lines.numbers.astype(np.int32),
            length=lines.lengths.astype(np.int32),
            good=good_probs,
        )
        score = np.bincount(
            doc_indices, good_probs * lines.lengths, len(texts)
        ) / np.maximum(doc_lengths, 1)
        return to_struct_array(score=score, lines=to_list_array(details, lines.offsets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score, lines) for each row of `docs` (doc_id, text).

    For each non-blank line, `lines` holds its zero-based line number, length and probability of being good. The
    score is the length-weighted mean of those probabilities; null, empty and blank texts score 0. Long texts are
    not truncated. The score depends only on the text, so duplicates get the same score, even with a null id.
    Other columns are ignored. Empty input produces empty output.
    """
    return docs.select("doc_id", model.judge("text").alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to the rows that score at least `min_score`, preserving all columns."""
    return docs.filter(model.judge("text")["score"] >= min_score)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. The lines of text `i` are at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Lines":
        """Split the texts on newlines and compute language-independent features for each non-blank line."""
        codes, text_offsets = code_points(texts, "\n")
        kinds = classify_code_points(codes)
        line_offsets = np.append(0, np.flatnonzero(codes == ord("\n")) + 1)
        word_starts, word_ends = find_true_runs(kinds != Kind.SPACE.value)
        word_offsets = np.searchsorted(word_starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        lengths = np.diff(line_offsets)[non_blank] - 1
        word_counts = np.diff(word_offsets)[non_blank]

        def fraction_per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, line_offsets[:-1], dtype=np.int32)[
                non_blank
            ] / (lengths + 1)

        kind_fractions = [fraction_per_line(kinds == kind.value) for kind in Kind]
        doubled_char_fraction = fraction_per_line(
            ~run_start_mask(codes) & (codes != ord("\n"))
        )

        word_to_line = np.repeat(np.arange(len(non_blank)), word_counts)
        word_keys = (word_to_line << 32) | (
            word_hashes(codes, word_starts, word_ends) >> 32
        ).astype(np.int64)
        doubled_word_fraction = (
            np.bincount(word_to_line, ~run_start_mask(word_keys), len(non_blank))
            / word_counts
        )
        repeated_word_fraction = (
            np.bincount(
                word_to_line, ~run_start_mask(np.sort(word_keys)), len(non_blank)
            )
            / word_counts
        )

        features = [
            *np.sqrt([*kind_fractions, doubled_char_fraction]),
            doubled_word_fraction,
            repeated_word_fraction,
            np.log(lengths) / 8,
            np.log(lengths / word_counts) / 4,
            1 / word_counts,
            kinds[word_starts[word_offsets[non_blank]]] == Kind.UPPER,
            kinds[word_ends[word_offsets[non_blank + 1] - 1] - 1] == Kind.STOP,
        ]
        first_lines = np.searchsorted(line_offsets, text_offsets)
        offsets = np.searchsorted(non_blank, first_lines)
        line_numbers = non_blank - np.repeat(first_lines[:-1], np.diff(offsets))
        return cls(
            offsets, line_numbers, lengths, np.column_stack(features).astype(np.float32)
        )


def _add_context_features(line_features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Prepend a bias term, then append the previous and next lines' features, zero-padded at chain boundaries."""
    current = np.column_stack([np.ones(len(line_features)), line_features])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    previous[offsets[:-1][has_lines]] = following[offsets[1:][has_lines] - 1] = 0
    return np.hstack([current, previous, following])


def _build_training_chains(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts.to_pylist())
    chain_counts = -(-np.diff(lines.offsets) // _LINES_PER_CHAIN)
    chain_starts = np.repeat(
        lines.offsets[:-1], chain_counts
    ) + _LINES_PER_CHAIN * concat_ranges(0, chain_counts)
    chains = to_binary_array(
        lines.features.ravel(),
        _NUM_LINE_FEATURES * np.append(chain_starts, lines.offsets[-1]),
    )
    return to_list_array(chains, lengths_to_offsets(chain_counts))

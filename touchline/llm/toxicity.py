"""Toxicity scoring on deobfuscated text.

A few words can make a text toxic no matter how long or harmless the rest is, so scoring uses a noisy-OR model. Each
feature (or "cue"), a word or word prefix in the deobfuscated text, has an independent probability of making the text
toxic, and additional text never lowers the score. Features are learned from labelled documents in any language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, xxhash64, zeroifnull

from touchline.llm.arrays import (
    iter_chunk_slices,
    get_bytes_and_offsets,
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from touchline.llm.character_model import CharacterModel
from touchline.llm.deobfuscation import (
    SLICE_BYTES,
    Tokens,
    train_character_model,
    restored,
)
from touchline.llm.examples import sample_labelled_documents
from touchline.llm.texts import (
    as_unicode,
    code_points,
    is_letter,
    make_text_udf,
    word_hashes,
)
from touchline.sources.storage import checkpoint, materialize

_STEM_LENGTHS = (4, 5)
# Minimum log-likelihood ratio in favour of the toxic class for a feature to be considered.
_MIN_EVIDENCE = 5.0
# Maximum number of features used per toxic training example, highest precision first.
_FEATURES_PER_EXAMPLE = 32
# Pseudocount added to each feature's exposure in clean documents to keep its hazard finite.
_PRIOR_CLEAN_EXPOSURE = 0.05
_INITIAL_HAZARD = 0.01
_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model holding sorted feature hashes and their hazards. P(clean) = exp(-sum of a text's hazards)."""

    spelling: CharacterModel
    cues: np.ndarray
    hazards: np.ndarray
    base_hazard: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_features: int = 200_000,
    ) -> "ToxicityModel":
        """Train the character model on all of `docs` (doc_id, text) and learn features from `labels` (doc_id, label).

        At most `max_features` features are learned from at most `max_examples` labelled documents; see
        `sample_labelled_documents` for sampling and the handling of irregular labels. With no toxic examples, no
        features are selected and every text gets the same score of at most 0.5.
        """
        char_model = train_character_model(docs)
        sample = sample_labelled_documents(docs, labels, max_examples)
        examples = materialize(
            sample.select(restored("text", char_model).alias("text"), "label")
        )
        feature_stats = (
            _select_toxic_features(examples)
            .limit(max_features)
            .toArrow()
            .sort_by("cue")
        )
        features = feature_stats["cue"].to_numpy()
        precisions = feature_stats["precision"].to_numpy()

        def select_top_features(texts: pa.Array) -> pa.Array:
            _, doc_idx, feature_idx, exposures = _compute_exposures(
                Tokens.of(texts), features
            )
            order = np.lexsort((-precisions[feature_idx], doc_idx))
            top_idx = order[
                concat_ranges(0, np.bincount(doc_idx)) < _FEATURES_PER_EXAMPLE
            ]
            offsets = np.searchsorted(doc_idx[top_idx], np.arange(len(texts) + 1))
            return to_list_array(
                to_struct_array(cue=feature_idx[top_idx], exposure=exposures[top_idx]),
                offsets,
            )

        top_features_udf = make_text_udf(
            select_top_features,
            "array<struct<cue: long, exposure: double>>",
            SLICE_BYTES,
        )
        toxic = examples.filter("label = 1").select(
            xxhash64("text").alias("draw"), top_features_udf("text").alias("found")
        )
        top_features = (
            toxic.orderBy("draw")
            .limit(max_examples)
            .toArrow()["found"]
            .combine_chunks()
        )
        return cls(
            char_model,
            features,
            *_fit_hazards(
                top_features,
                feature_stats["clean_exposure"].to_numpy(),
                examples.count(),
            ),
        )

    def judge(self, text: Column | str, with_text: bool = True) -> Column:
        """Return a struct with `score`, the probability that the text is toxic, plus `restored_text` if `with_text`."""
        # Capture only these values in the UDF closure. Referencing `self` would also ship the training code to tasks.
        char_model = self.spelling
        features = self.cues
        hazards = self.hazards
        base_hazard = self.base_hazard

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = Tokens.of(texts).restored(char_model)
            _, doc_idx, feature_idx, exposures = _compute_exposures(tokens, features)
            score = -np.expm1(
                -base_hazard
                - np.bincount(doc_idx, hazards[feature_idx] * exposures, len(texts))
            )
            return (
                to_struct_array(score=score, restored_text=tokens.texts())
                if with_text
                else to_struct_array(score=score)
            )

        schema = "score double, restored_text string" if with_text else "score double"
        return make_text_udf(score_batch, schema, SLICE_BYTES)(as_unicode(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = True
) -> DataFrame:
    """Return (doc_id, score, restored_text) for each row of `docs` (doc_id, text), scoring the deobfuscated text.

    Null and empty texts have no features and get the lowest score. Long texts are not truncated. The score depends only
    on the text, so duplicates score the same, with or without an id. Other columns are ignored, and empty input
    produces empty output. Each text is decoded once. If `with_text` is false, `restored_text` is not built or returned.
    """
    return docs.select("doc_id", model.judge("text", with_text).alias("judged")).select(
        "doc_id", "judged.*"
    )


def _select_toxic_features(examples: DataFrame) -> DataFrame:
    """Return (cue, precision, clean_exposure) for features that predict toxicity, highest likelihood ratio first."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                get_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
            ):
                features, doc_idx, feature_idx, exposures = _compute_exposures(
                    Tokens.of(batch["text"][chunk])
                )
                is_toxic = batch["label"][chunk].to_numpy()[doc_idx]
                weights = {
                    "toxic": is_toxic,
                    "clean": 1 - is_toxic,
                    "clean_exposure": (1 - is_toxic) * exposures,
                }
                sums = {
                    name: np.bincount(feature_idx, weight, len(features)).astype(float)
                    for name, weight in weights.items()
                }
                yield pa.record_batch({"cue": features, **sums})

    partial_counts = examples.mapInArrow(
        count_features, "cue long, toxic double, clean double, clean_exposure double"
    )
    totals = partial_counts.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    )
    counts = checkpoint(totals.filter("toxic + clean > 1"))

    # Long documents contain more features, so the base rate is computed over features rather than documents.
    total_toxic, total_clean = counts.agg(
        zeroifnull(F.sum("toxic")), zeroifnull(F.sum("clean"))
    ).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    ranked = counts.filter((toxic_rate > base_rate) & (llr >= _MIN_EVIDENCE)).orderBy(
        llr.desc(), "cue"
    )
    return ranked.select(
        "cue", (toxic / (toxic + clean + 2)).alias("precision"), "clean_exposure"
    )


def _fit_hazards(
    top_features: pa.Array, clean_exposures: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit hazards by expectation maximisation, attributing each toxic example to its features weighted by hazard."""
    doc_idx = top_features.value_parent_indices().to_numpy()
    feature_idx, exposures = (
        field.to_numpy() for field in top_features.flatten().flatten()
    )
    total_exposures = (
        np.bincount(feature_idx, exposures, len(clean_exposures))
        + clean_exposures
        + _PRIOR_CLEAN_EXPOSURE
    )
    hazards = np.full(len(clean_exposures), _INITIAL_HAZARD)
    base_hazard = _INITIAL_HAZARD
    for _ in range(_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -base_hazard
            - np.bincount(doc_idx, hazards[feature_idx] * exposures, len(top_features))
        )
        hazards *= (
            np.bincount(feature_idx, inverse_probs[doc_idx] * exposures, len(hazards))
            / total_exposures
        )
        base_hazard = (base_hazard * inverse_probs.sum() + 0.5) / (num_examples + 1)
    return hazards, base_hazard


def _compute_exposures(
    tokens: Tokens, features: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted feature hashes, then the document index, feature index and exposure of each matching pair.

    `features` defaults to all features that occur. Exposure is the sublinear term frequency, 1 + log(count).
    """
    vocab_idx, hashes = _hash_features(tokens.spellings)
    if features is None:
        features, vocab_feature_idx = np.unique(hashes, return_inverse=True)
    else:
        vocab_feature_idx = (
            pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        )
        vocab_idx = vocab_idx[vocab_feature_idx >= 0]
        vocab_feature_idx = vocab_feature_idx[vocab_feature_idx >= 0]

    feature_counts = np.bincount(vocab_idx, minlength=len(tokens.spellings))
    positions = np.flatnonzero(feature_counts[tokens.sequence])
    token_ids = tokens.sequence[positions]
    feature_idx = vocab_feature_idx[
        concat_ranges(
            lengths_to_offsets(feature_counts)[token_ids], feature_counts[token_ids]
        )
    ]
    doc_idx = np.repeat(
        np.searchsorted(tokens.offsets, positions, "right") - 1,
        feature_counts[token_ids],
    )
    pairs, occurrences = np.unique(
        doc_idx * len(features) + feature_idx, return_counts=True
    )
    return features, *np.divmod(pairs, len(features)), 1 + np.log(occurrences)


def _hash_features(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash of every word and word prefix in `vocab`, sorted by vocabulary index."""
    codes, offsets = code_points(vocab.to_pylist(), " ")
    starts, ends = find_true_runs(is_letter(codes))
    positions = [starts]
    hashes = [word_hashes(codes, starts, ends)]
    for length in _STEM_LENGTHS:
        positions.append(starts[ends - starts > length])
        hashes.append(hash_ngrams(codes, length)[positions[-1]])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    order = np.argsort(positions, kind="stable")
    return np.searchsorted(offsets, positions[order], "right") - 1, hashes[order].view(
        np.int64
    )

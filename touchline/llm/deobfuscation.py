"""Deobfuscate the words in a corpus using a character n-gram model trained on the same corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    iter_chunk_slices,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from touchline.llm.character_model import (
    HASH_TABLE_SIZE,
    CharacterModel,
    iter_ngram_buckets,
    encode_ngrams,
    encode_symbols,
)
from touchline.llm.noisy_channel import decode, detect_obfuscation
from touchline.llm.texts import as_unicode, code_points, make_text_udf

# Each distinct token is decoded once per slice, so larger slices avoid repeated work.
SLICE_BYTES = 4 * 2**20

# Minimum number of consecutive single characters to treat as a possible spaced-out word.
_MIN_SPACED_CHARACTERS = 3
_SENTENCE_MARKS = ".,;:?!\"'"


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character model on the unobfuscated words in `docs` (text). Counts are pre-aggregated in each task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(HASH_TABLE_SIZE, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(
                get_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
            ):
                _count_ngrams(Tokens.of(batch["text"][chunk]), bucket_counts)
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch({"cell": buckets, "count": bucket_counts[buckets]})

    partial_counts_df = docs.select(as_unicode("text").alias("text")).mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(HASH_TABLE_SIZE, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


def restored(text: Column | str, model: CharacterModel) -> Column:
    """Lowercase the text, deobfuscate its tokens and join them with single spaces. Null becomes an empty string."""

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        return Tokens.of(texts).restored(model).texts()

    return make_text_udf(deobfuscate_batch, "string", SLICE_BYTES)(as_unicode(text))


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: `sequence` holds indices into `spellings`, and `offsets` delimits each text in it."""

    spellings: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Lowercase and split on whitespace, keeping each evenly spaced run of single characters as one token."""
        trimmed = pc.ascii_trim_whitespace(pc.utf8_lower(texts.cast(pa.string())))
        token_lists = pc.ascii_split_whitespace(trimmed)
        encoded = token_lists.flatten().dictionary_encode()
        offsets = token_lists.offsets.to_numpy()
        vocab = encoded.dictionary
        token_ids = encoded.indices.to_numpy().copy()

        lengths = pc.utf8_length(vocab).to_numpy()
        stripped_lengths = pc.utf8_length(
            pc.ascii_trim(vocab, _SENTENCE_MARKS)
        ).to_numpy()
        is_single_char = ((lengths == 1) | (stripped_lengths == 1))[token_ids]
        continues_run = np.append(is_single_char & np.roll(is_single_char, 1), False)
        continues_run[offsets] = False
        continues_run[
            _find_word_starts_by_gap(
                continues_run, offsets, get_bytes_and_offsets(trimmed)[0]
            )
        ] = False
        tail_starts, ends = find_true_runs(continues_run)
        is_long_enough = ends - tail_starts + 1 >= _MIN_SPACED_CHARACTERS
        starts = tail_starts[is_long_enough] - 1
        counts = (ends - tail_starts + 1)[is_long_enough]

        runs = pc.binary_join(
            to_list_array(
                vocab.take(token_ids[concat_ranges(starts, counts)]),
                lengths_to_offsets(counts),
            ),
            " ",
        )
        token_ids[starts] = len(vocab) + np.arange(len(runs))
        merged_positions = concat_ranges(starts + 1, counts - 1)
        adjusted_offsets = offsets - np.searchsorted(merged_positions, offsets)
        return cls(
            pa.concat_arrays([vocab, runs]),
            np.delete(token_ids, merged_positions),
            adjusted_offsets,
        )

    def restored(self, model: CharacterModel) -> "Tokens":
        """Return the most likely decoding of each token. Tokens with no sign of obfuscation are left unchanged."""
        needs_decoding = np.logical_or(*detect_obfuscation(self.spellings.to_pylist()))
        decoded = pa.array(
            decode(self.spellings.filter(needs_decoding).to_pylist(), model),
            pa.string(),
        )
        return Tokens(
            pc.replace_with_mask(self.spellings, needs_decoding, decoded),
            self.sequence,
            self.offsets,
        )

    def texts(self) -> pa.Array:
        """Join the tokens of each text with spaces."""
        return pc.binary_join(
            to_list_array(self.spellings.take(self.sequence), self.offsets), " "
        )


def _find_word_starts_by_gap(
    continues_run: np.ndarray, offsets: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Find tokens that start a new word within a run: those after a gap wider than the run's rounded mean gap."""
    gap_starts, gap_ends = find_true_runs(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    positions = np.flatnonzero(continues_run)
    # The texts are trimmed, so there is one gap before every token but the first of each text.
    gap_indices = positions - np.searchsorted(offsets, positions, "right")
    widths = gap_ends[gap_indices] - gap_starts[gap_indices]
    run_ids = np.cumsum(~continues_run[positions - 1]) - 1
    mean_widths = np.round(np.bincount(run_ids, widths) / np.bincount(run_ids))
    return positions[widths > mean_widths[run_ids]]


def _count_ngrams(tokens: Tokens, bucket_counts: np.ndarray) -> None:
    vocab = tokens.spellings.to_pylist()
    token_counts = (
        np.bincount(tokens.sequence, minlength=len(vocab))
        * ~detect_obfuscation(vocab)[0]
    )
    codes, offsets = code_points(vocab, " ")
    ngrams = pa.array(encode_ngrams(encode_symbols(codes))).dictionary_encode()
    unique_ngrams = ngrams.dictionary.to_numpy()
    counts = np.bincount(
        ngrams.indices.to_numpy(), np.repeat(token_counts, np.diff(offsets))
    ).astype(np.int64) * (unique_ngrams > 0)
    for ngram_buckets, history_buckets in iter_ngram_buckets(unique_ngrams):
        np.add.at(bucket_counts, ngram_buckets, counts)
        np.add.at(bucket_counts, history_buckets, counts)

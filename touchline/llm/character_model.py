"""A character n-gram language model that predicts the next letter or end of word from up to three previous letters.

Symbols are 16 bits wide, and 0 marks a word boundary. A history packs the last three symbols of the current word
into one integer, with the most recent in the lowest bits. An n-gram is a history followed by one more symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import mix64
from touchline.llm.texts import is_letter

BOUNDARY = 0
SYMBOL_BITS = 16
SYMBOL_MASK = 2**SYMBOL_BITS - 1
ORDER = 4
HISTORY_BITS = SYMBOL_BITS * (ORDER - 1)

# Counts are stored in a fixed-size hash table, so model size is independent of corpus size.
_TABLE_BITS = 21
HASH_TABLE_SIZE = 2**_TABLE_BITS
_MULTIPLIERS = (mix64(np.arange(2 * ORDER)) | 1).reshape(ORDER, 2)
# Pseudocount that weights the lower-order estimate during interpolation.
_SMOOTHING = 2.0
_ALPHABET_SIZE = 100


@dataclass(frozen=True)
class CharacterModel:
    """N-gram and history counts for every order, indexed by the hash buckets from `iter_ngram_buckets`."""

    counts: np.ndarray

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log-probability of each n-gram's last symbol, interpolated across n-gram orders."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for ngram_buckets, history_buckets in iter_ngram_buckets(ngrams):
            probs = (self.counts[ngram_buckets] + _SMOOTHING * probs) / (
                self.counts[history_buckets] + _SMOOTHING
            )
        return -np.log(np.minimum(probs, 1))


def iter_ngram_buckets(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from lowest to highest, yield the hash buckets of the n-gram suffixes and of their histories."""
    for order, (ngram_multiplier, history_multiplier) in enumerate(_MULTIPLIERS, 1):
        suffixes = ngrams & np.uint64(2 ** (SYMBOL_BITS * order) - 1)
        yield _hash_to_buckets(suffixes, ngram_multiplier), _hash_to_buckets(
            suffixes >> SYMBOL_BITS, history_multiplier
        )


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Encode code points as symbols, mapping non-letters to `BOUNDARY`."""
    return np.where(
        is_letter(code_points), (code_points - 1) % SYMBOL_MASK + 1, BOUNDARY
    ).astype(np.uint64)


def encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each symbol. Boundaries that don't end a word encode to 0 and aren't counted."""
    ngrams, prev_symbols = symbols.copy(), symbols
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        prev_symbols = np.append(np.uint64(BOUNDARY), prev_symbols)[:-1]
        in_word &= prev_symbols != BOUNDARY
        ngrams |= (prev_symbols * in_word) << (SYMBOL_BITS * lag)
    return ngrams


def _hash_to_buckets(keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return (((keys + 1) * multiplier) >> (64 - _TABLE_BITS)).view(np.int64)

"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from touchline.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic suffix order.

    The difference-cover sample consists of positions 1 and 2 modulo 3. Any two positions both fall in the sample after
    a common shift of at most two, so once the sample is ranked, any comparison needs at most two symbols and a rank.
    """
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.zeros(length + 4, np.int64)
    text[:length] = symbols
    text[:length] += 1
    base = max(int(text.max()), length) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    sample = _sort_sample_suffixes(text, pairs, base, length)
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * base + rank[positions + 1]

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * base + rank[positions + 2]

    non_sample = np.arange(0, length, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    is_mod1 = sample % 3 == 1
    num_smaller_mod1 = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    num_smaller_mod2 = np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )

    merged = np.full(length, -1)
    merged[np.arange(len(non_sample)) + num_smaller_mod1 + num_smaller_mod2] = (
        non_sample
    )
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, base: int, length: int
) -> np.ndarray:
    """Sort the sample suffixes by their leading triples, recursing on the sequence of triple ranks to break ties."""
    # The first half includes the empty suffix when needed, so that it always ends with a unique rank.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    is_new_rank = run_start_mask(triples[order])
    if not is_new_rank.all():
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(is_new_rank)
        order = suffix_array(ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < length]

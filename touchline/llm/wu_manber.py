"""Multi-pattern text search (Wu and Manber, 1994), with words as the alphabet."""

from collections.abc import Iterator, Sequence

import numpy as np

from touchline.llm.arrays import mix64, lengths_to_offsets, find_true_runs

# Words consist of digits, letters and non-ASCII bytes. ASCII letters are lowercased, and non-word bytes become spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MAX_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK = 16
# Number of words per cursor. The scan is vectorised over many cursors.
_LANE_WORDS = 64
_PREFIX_BITS = 32


class WordBatch:
    """A concatenated batch of tokenised texts. Text `i` spans the word indices from `firsts[i]` to `firsts[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([*texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data, np.uint8) != ord(" ")
        )
        self.firsts = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def sequence(self, start: int, count: int) -> bytes:
        """Return `count` consecutive words from word index `start`, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + count - 1]].split()
        )

    def block_hashes(self, last_indices: np.ndarray, count: int) -> np.ndarray:
        """Hash the `count` words ending at each index, using their lengths and their leading and trailing bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = np.zeros(len(last_indices), np.uint64)
        for offset in range(count):
            starts = self.starts[last_indices - offset]
            ends = self.ends[last_indices - offset]
            lengths = (ends - starts).astype(np.uint64)
            excess_bits = 64 - 8 * np.minimum(lengths, 8)
            head = uint64_view[starts] << excess_bits
            tail = uint64_view[np.maximum(starts, ends - 8)] << excess_bits
            hashes = mix64(hashes + head + (tail >> 3) + lengths)
        return hashes


class PatternTable:
    """Shift and hash tables for patterns of `length` words, taken from `source` at each of `pattern_starts`."""

    def __init__(self, source: WordBatch, pattern_starts: np.ndarray, length: int):
        self.source, self.length = source, length
        self.block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)

        # Shift table: for each block hash, how far the cursor can advance without skipping the end of a pattern.
        max_shift = length - self.block + 1
        block_count = min(len(pattern_starts) * max_shift, len(source))
        self.slot_shift = 64 - (block_count * _SLOTS_PER_BLOCK).bit_length()
        self.shifts = np.full(
            2 ** (64 - self.slot_shift), max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[
                source.block_hashes(pattern_starts + length - 1 - shift, self.block)
                >> self.slot_shift
            ] = shift

        keys = self._bucket_keys(source, pattern_starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts = pattern_starts[order]

    def occurrences(self, batch: WordBatch) -> Iterator[tuple[int, list[int]]]:
        """For each match within a single text, yield its first word index and the source texts with that pattern."""
        starts = self._stops(batch) - self.length + 1
        starts = starts[
            batch.text_of(starts) == batch.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(batch, starts)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")

        match_cache: dict[bytes, list[int]] = {}
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            candidate = batch.sequence(start, self.length)
            if candidate not in match_cache:
                matches = [
                    pos
                    for pos in self.firsts[low:high]
                    if self.source.sequence(pos, self.length) == candidate
                ]
                match_cache[candidate] = list(
                    set(self.source.text_of(matches).tolist())
                )
            if match_cache[candidate]:
                yield start, match_cache[candidate]

    def _stops(self, batch: WordBatch) -> np.ndarray:
        """Find the word indices where a pattern could end, using the shift table. Skipped words are never hashed."""
        cursors = np.arange(self.length - 1, len(batch), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(batch))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                batch.block_hashes(cursors, self.block) >> self.slot_shift
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, batch: WordBatch, starts: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket patterns by suffix block hash and order each bucket by prefix block hash."""
        suffix = batch.block_hashes(starts + self.length - 1, self.block)
        prefix = batch.block_hashes(starts + self.block - 1, self.block)
        return (suffix << _PREFIX_BITS) | (prefix >> (64 - _PREFIX_BITS))

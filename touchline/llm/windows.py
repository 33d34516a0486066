"""Group fixed-width byte windows by anchor, and find the first document that contains each window."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import (
    doubling_steps,
    get_bytes_and_offsets,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from touchline.llm.suffix_array import suffix_array

MAX_ID = np.iinfo(np.int64).max

# Anchor length as a fraction of the window width. Longer anchors collide less often by chance, but change more often.
_ANCHOR_FRACTION = 0.56
_SLICE_BYTES = 2**15


@dataclass(frozen=True)
class Stretches:
    """Runs of consecutive windows in a text, each with a start offset, window count, anchor and owner (document id)."""

    text: bytes
    width: int
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray

    @classmethod
    def by_anchor(
        cls, text: bytes, offsets: np.ndarray, doc_ids: np.ndarray, width: int
    ) -> "Stretches":
        """Split the documents delimited by `offsets` into ordered runs of consecutive windows that share an anchor.

        A window's anchor is its minimizer: the smallest hash among its fixed-length substrings (Roberts et al., 2004).
        It depends only on the window's bytes, so equal windows have equal anchors.
        """
        change_positions, hashes = _find_anchor_changes(
            np.frombuffer(text, np.uint8), width
        )
        window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([change_positions, offsets, window_ends]), kind="stable"
        )
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        doc_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
        is_valid = (counts > 0) & (starts < window_ends[doc_indices])
        anchors = mix64(
            hashes[np.searchsorted(change_positions, starts[is_valid], "right") - 1]
        )
        return cls(
            text,
            width,
            starts[is_valid],
            counts[is_valid],
            anchors,
            doc_ids[doc_indices[is_valid]],
        )

    def __getitem__(self, index: np.ndarray) -> "Stretches":
        columns = self.starts, self.counts, self.anchors, self.owners
        return Stretches(self.text, self.width, *(column[index] for column in columns))

    def contents(self) -> pa.Array:
        """Return the bytes that each run covers."""
        text = self.text
        ends = self.starts + self.counts + self.width - 1
        return pa.array(
            [
                text[start:end]
                for start, end in zip(self.starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def cut(self, limits: np.ndarray | int) -> "Stretches":
        """Split the runs into chunks of at most `limits` windows, preserving order."""
        chunk_counts = -(-self.counts // limits)
        parent_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        limits = np.broadcast_to(limits, len(chunk_counts))[parent_indices]
        parents = self[parent_indices]
        offsets = concat_ranges(0, chunk_counts) * limits
        return replace(
            parents,
            starts=parents.starts + offsets,
            counts=np.minimum(limits, parents.counts - offsets),
        )

    def distinct(self) -> tuple["Stretches", Callable[[np.ndarray], np.ndarray]]:
        """Deduplicate the runs by content, keeping the smallest document id for each.

        Also return a function that maps the `seen_before` mask of the deduplicated runs back to the original runs.
        """
        encoded = self.contents().dictionary_encode()
        codes = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        min_ids = np.full(len(encoded.dictionary), MAX_ID)
        representatives[codes] = np.arange(len(codes))
        np.minimum.at(min_ids, codes, self.owners)
        deduplicated = replace(self[representatives], owners=min_ids)

        def expand_mask(seen_before: np.ndarray) -> np.ndarray:
            window_indices = concat_ranges(
                lengths_to_offsets(deduplicated.counts)[codes], self.counts
            )
            return seen_before[window_indices] | np.repeat(
                min_ids[codes] < self.owners, self.counts
            )

        return deduplicated, expand_mask

    def seen_before(self) -> np.ndarray:
        """Return a mask, in window order, of the windows that also occur in a run with a smaller document id.

        Equal windows are adjacent in the suffix array of the runs. Comparing the first `width` bytes of
        adjacent suffixes therefore splits it into groups of equal windows, each with a minimum document id.
        """
        data, offsets = get_bytes_and_offsets(self.contents())
        positions = concat_ranges(offsets[:-1], self.counts)
        position_to_window = np.full(len(data), -1)
        position_to_window[positions] = np.arange(len(positions))
        order = position_to_window[suffix_array(data)]
        order = order[order >= 0]

        prefixes = sliding_window_view(data, self.width)[positions[order]]
        is_group_start = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        doc_ids = np.repeat(self.owners, self.counts)[order]
        min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        seen = np.empty(len(positions), bool)
        seen[order] = min_ids[np.cumsum(is_group_start) - 1] < doc_ids
        return seen


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows whose anchor differs from the previous window's."""
    anchor_length = max(1, round(_ANCHOR_FRACTION * width))
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _SLICE_BYTES):
        min_hashes = hash_ngrams(
            data[start : start + _SLICE_BYTES + width - 1], anchor_length
        )
        for step in doubling_steps(width - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        changes = np.flatnonzero(run_start_mask(min_hashes))
        positions.append(start + changes)
        anchors.append(min_hashes[changes])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    is_change = run_start_mask(anchors)
    return positions[is_change], anchors[is_change]

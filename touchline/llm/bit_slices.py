"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time using vertical bit planes."""

from collections.abc import Iterator

import numpy as np

from touchline.llm.arrays import iter_chunk_slices, lengths_to_offsets, concat_ranges

BITS = 64
_ALL_LANES = np.uint64(2**BITS - 1)
_BLOCK_BATCH_SIZE = 2**14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`."""
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs i < j with Hamming distance at most `radius`, within groups defined by `offsets`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for chunk in iter_chunk_slices(lengths_to_offsets(block_counts), _BLOCK_BATCH_SIZE):
        query_indices = np.repeat(
            np.arange(chunk.start, chunk.stop), block_counts[chunk]
        )
        blocks = concat_ranges(starts[chunk] // BITS, block_counts[chunk])
        lanes_before = np.maximum(starts[query_indices] - BITS * blocks, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum(BITS * (blocks + 1) - ends[query_indices], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)

        hits, hit_masks = _find_lanes_within_radius(
            radius, fingerprints[query_indices], planes, blocks, lane_masks
        )
        rows, lane_indices = np.nonzero(to_bit_matrix(hit_masks))
        yield query_indices[hits][rows], BITS * blocks[hits][rows] + lane_indices


def _find_lanes_within_radius(
    radius: int,
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the indices and lane masks of comparisons that match within `radius`.

    Each lane counts differing bits in a bit-sliced counter, with one machine word per counter bit. The counter is
    biased to overflow at `radius + 1`, and a block is pruned once all of its lanes have overflowed.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(blocks), _ALL_LANES * (bias >> i & 1)) for i in range(counter_width)
    ]
    candidates = np.arange(len(blocks))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -((queries >> plane) & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder processes two planes at once; only its carry propagates to the higher counter bits.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks = (
                candidates[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [counter_bit[active] for counter_bit in counter_bits]
    return candidates, lane_masks

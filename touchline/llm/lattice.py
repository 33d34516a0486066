"""Locality-sensitive hashing (LSH) with the E8 lattice (Jegou et al., 2008).

A unit vector is randomly projected to blocks of eight coordinates, and each block is decoded to its nearest lattice
point. Together, those points define the vector's home cell in one hash table. Its probes are the nearest
neighbouring cells. Two vectors collide in a table if the home cell of either is a home or probe cell of the other.
"""

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

BLOCK = 8
SKETCH_BITS = 128

# Per-coordinate variance of the difference between two points' rounding errors in E8.
_ROUNDING_VARIANCE = 2 * 929 / 12960
# One block separates unrelated vectors efficiently down to about this collision probability.
_MIN_BLOCK_PROBABILITY = 1e-3
_MAX_PROBABILITY = 0.02
_TRIALS = 20_000
# Vectors and projections are rounded to multiples of this step. Their dot products are then exact, so every task
# hashes a vector to the same cells regardless of the floating-point summation order on its CPU.
_QUANTIZATION_STEP = 2.0**-18


def _build_shortest_vectors() -> np.ndarray:
    """Return the 240 shortest vectors of E8: the offsets from a lattice point to those of the adjacent cells."""
    axes = np.eye(BLOCK)
    integer_vectors = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(BLOCK), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_vectors = [
        signs for signs in product((0.5, -0.5), repeat=BLOCK) if sum(signs) % 2 == 0
    ]
    return np.vstack([integer_vectors, half_integer_vectors])


NEIGHBOUR_STEPS = _build_shortest_vectors()


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the integer points with an even sum, plus those shifted by 1/2."""
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer_points, half_integer_points)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row to integers. If its sum is odd, round the coordinate with the largest error the other way."""
    nearest = np.rint(points)
    errors = points - nearest
    rows = np.arange(len(points))
    max_error_idx = np.abs(errors).argmax(axis=1)
    nearest[rows, max_error_idx] += np.copysign(
        nearest.sum(axis=1) % 2, errors[rows, max_error_idx]
    )
    return nearest


def hash_probe_cells(
    points: np.ndarray, probes: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return the hash of each row's home cell, followed by the hashes of its `probes` nearest neighbouring cells.

    The hash is linear in the lattice point, so a neighbour's hash is the home cell's hash plus the hash of the step.
    """
    blocks = points.reshape(-1, BLOCK)
    nearest = find_nearest_lattice_points(blocks)
    home_hashes = (2 * nearest).astype(np.int64).reshape(points.shape) @ multipliers
    step_hashes = (
        multipliers.reshape(-1, BLOCK) @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T
    ).ravel()

    # All steps have the same norm, so the nearest neighbours have the largest dot product with the residual.
    scores = ((blocks - nearest) @ NEIGHBOUR_STEPS.T).reshape(len(points), -1)
    rows = np.arange(len(points))
    cells = [home_hashes]
    for _ in range(probes):
        best_steps = scores.argmax(axis=1)
        cells.append(home_hashes + step_hashes[best_steps])
        scores[rows, best_steps] = -np.inf
    return np.column_stack(cells)


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of an LSH family. `scale` is the standard deviation of a projected unit vector's coordinates."""

    tables: int
    blocks: int
    probes: int
    scale: float

    @classmethod
    def tuned(
        cls, n_rows: int, min_cosine: float, recall: float, cell_rows: int, probes: int
    ) -> "LatticeHash":
        """Choose parameters that give about `cell_rows` unrelated vectors per cell and enough tables to reach `recall`.

        The per-table collision probability of a pair at exactly `min_cosine` is estimated by Monte Carlo simulation.
        More similar pairs collide more often.
        """
        target_probability = min(_MAX_PROBABILITY, cell_rows / max(n_rows, 1))
        blocks = math.ceil(math.log(target_probability, _MIN_BLOCK_PROBABILITY))
        # Unrelated projections differ by a Gaussian, whose density at zero is their collision probability (cell volume 1).
        variance = (
            target_probability ** (-2 / (BLOCK * blocks)) / (2 * math.pi)
            - _ROUNDING_VARIANCE
        )
        scale = math.sqrt(variance / 2)

        rng = np.random.default_rng(0)
        multipliers = rng.integers(2**63, size=BLOCK * blocks)
        points = rng.uniform(0, 2, (_TRIALS, BLOCK * blocks))
        perturbed = points + rng.normal(
            0, scale * math.sqrt(2 - 2 * min_cosine), points.shape
        )
        collisions = 0
        for chunk in np.array_split(np.arange(_TRIALS), 20):
            left = hash_probe_cells(points[chunk], probes, multipliers)
            right = hash_probe_cells(perturbed[chunk], probes, multipliers)
            collisions += np.count_nonzero(
                ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1)
            )
        recall_per_table = (collisions + 1) / (_TRIALS + 2)
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - recall_per_table)),
            blocks,
            probes,
            scale,
        )


class Projections:
    """Random projections of a hash family for one vector length, seeded so that every task generates the same ones."""

    def __init__(self, family: LatticeHash, dimensions: int):
        rng = np.random.default_rng(dimensions)
        projected_dims = BLOCK * family.blocks
        self._probes = family.probes
        self._matrices = _quantise(
            rng.normal(0, family.scale, (family.tables, dimensions, projected_dims))
        )
        self._shifts = _quantise(rng.uniform(0, 2, (family.tables, projected_dims)))
        self._multipliers = rng.integers(2**63, size=(family.tables, projected_dims))
        self._hyperplanes = _quantise(rng.normal(0, 1, (dimensions, SKETCH_BITS)))

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell followed by its probe cells in the given hash table."""
        points = _quantise(unit_vectors) @ self._matrices[table] + self._shifts[table]
        return hash_probe_cells(points, self._probes, self._multipliers[table])

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash as two int64s. A bit differs between two vectors with probability angle / pi."""
        return np.packbits(
            _quantise(unit_vectors) @ self._hyperplanes > 0, axis=1
        ).view(np.int64)


def sketch_radius(min_cosine: float, false_negative_rate: float) -> int:
    """Return the Hamming distance that a pair at `min_cosine` exceeds with probability at most `false_negative_rate`."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > false_negative_rate:
            return bits
    return 0


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

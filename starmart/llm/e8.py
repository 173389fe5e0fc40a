"""Locality-sensitive hashing of unit vectors with the E8 lattice.

A vector is randomly projected onto blocks of eight dimensions, and each block is decoded to its nearest lattice
point (Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes", 1982; Jégou
et al., "Query adaptative locality sensitive hashing", 2008). E8 is the best known lattice quantizer in eight
dimensions, so it separates fewer close pairs than a grid whose cells have the same volume.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The 240 shortest lattice vectors, which are the offsets from a cell to its face-adjacent cells: two entries of ±1,
# or eight of ±1/2 with an even number of minus signs.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(-0.5) % 2 == 0]
)
# The mean squared distance per dimension from a point to its nearest lattice point.
_SECOND_MOMENT = 0.0717
# Blocks that partition random vectors into about this many cells give the best recall for a given selectivity.
_CELLS_PER_BLOCK = 300
_CELLS_PER_VECTOR = 4
_MIN_CELLS = 1 << 18
_TRIALS = 4000


def nearest_lattice_points(coords: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points to ``coords`` of shape (..., 8). E8 is the union of D8 and D8 shifted by 1/2."""
    integer_points = _nearest_d8_points(coords)
    half_integer_points = _nearest_d8_points(coords - 0.5) + 0.5
    integer_is_nearer = np.square(coords - integer_points).sum(axis=-1) <= np.square(
        coords - half_integer_points
    ).sum(axis=-1)
    return np.where(integer_is_nearer[..., None], integer_points, half_integer_points)


def _nearest_d8_points(coords: np.ndarray) -> np.ndarray:
    """Round every coordinate and, if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(coords)
    errors = coords - rounded
    has_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (has_max_error & is_odd) * np.copysign(1.0, errors)


@dataclass(frozen=True)
class LatticeTables:
    """``tables`` independent hash tables whose keys are the lattice points of ``blocks`` random projections.

    ``scale`` is the standard deviation of a projected coordinate in lattice units. In each table a vector probes its
    own cell and the ``probes`` nearest neighbouring cells (multi-probe LSH).
    """

    tables: int
    blocks: int
    scale: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float
    ) -> LatticeTables:
        """Size the tables for few false positives per vector and the target ``recall`` for pairs at ``min_cosine``.

        More vectors need finer cells, and finer cells need more tables, so the recall is the same at every size.
        """
        num_cells = max(_MIN_CELLS, _CELLS_PER_VECTOR * num_vectors)
        blocks = round(math.log(num_cells, _CELLS_PER_BLOCK))
        # Two random vectors collide in a block with a probability of about (4 pi (scale² + second moment))^-4.
        scale = math.sqrt(
            num_cells ** (1 / (4 * blocks)) / (4 * math.pi) - _SECOND_MOMENT
        )
        single_table = cls(1, blocks, scale)
        miss_probability = 1 - single_table.meeting_chance(min_cosine)
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(miss_probability)),
        )

    def meeting_chance(self, cosine: float) -> float:
        """Estimate by simulation the probability that two vectors with this cosine collide in a single table."""
        rng = np.random.default_rng(self.seed)
        left = rng.uniform(0, 2, (_TRIALS, self.blocks, 8))
        right = left + rng.normal(0, self.scale * math.sqrt(2 - 2 * cosine), left.shape)
        factors = self._hash_factors(rng)
        collisions = (
            self._visited(left, factors)[:, :, None]
            == self._visited(right, factors)[:, None, :]
        )
        return (collisions.any(axis=(1, 2)).sum() + 1) / (_TRIALS + 2)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of all cells that each unit vector probes. The first is its own cell in table 0."""
        hashes_per_table = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], self.blocks * 8)
            )
            coords = unit_vectors @ projection + rng.uniform(0, 2, self.blocks * 8)
            cell_hashes = self._visited(
                coords.reshape(len(unit_vectors), self.blocks, 8),
                self._hash_factors(rng),
            )
            hashes_per_table.append(cell_hashes + rng.integers(1 << 62))
        return np.hstack(hashes_per_table)

    def _hash_factors(self, rng: np.random.Generator) -> np.ndarray:
        return rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))

    def _visited(self, coords: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Hash the probed cells. The hash is linear, so a neighbour's hash is the home cell's plus that of a root."""
        points = nearest_lattice_points(coords)
        home_hashes = ((2 * points).astype(np.int64) * factors).sum(axis=(1, 2))[
            :, None
        ]
        if not self.probes:
            return home_hashes
        root_hashes = (factors @ (2 * ROOTS.T).astype(np.int64)).ravel()
        distance_scores = ((points - coords).reshape(-1, 8) @ ROOTS.T).reshape(
            len(coords), len(root_hashes)
        )
        return np.hstack(
            [
                home_hashes,
                home_hashes
                + root_hashes[
                    np.argpartition(distance_scores, self.probes)[:, : self.probes]
                ],
            ]
        )

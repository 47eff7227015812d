"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product reaches a cutoff. Similar
vectors pass the same filters far more often than unrelated ones. Each direction concatenates one
short codeword per block of coordinates, so the few filters that a vector passes can be enumerated
without scanning the millions of others.
"""

from __future__ import annotations

import math

import numpy as np

# Vectors with fewer dimensions are zero-padded, which preserves cosine similarity.
MIN_DIMENSIONS = 64
MAX_CODEWORDS = 256
# Expected number of filters a vector passes per code. Filters in one code share codewords and
# so find the same pairs, which makes many sparse codes cheaper to shuffle than a few dense ones.
FILTERS_PER_CODE = 0.25
# Expected collisions with unrelated vectors per filter, assuming uniformly distributed vectors.
COLLISIONS_PER_FILTER = 0.05
TRIAL_PAIRS = 4000


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    # Rescale first to avoid overflow or underflow when squaring components.
    vectors = vectors / np.abs(vectors).max(-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cap_height(dimensions: int, cap_fraction: float) -> float:
    """Return the cosine cutoff of a spherical cap covering ``cap_fraction`` of the unit sphere."""
    cosines = np.linspace(1, 0, 20_001)
    area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(cosines[np.searchsorted(area, 2 * cap_fraction * area[-1])])


class CapFilters:
    """Independent product codes, sized for a vector count, similarity threshold and miss rate.

    The caps shrink as the table grows, which keeps random collisions per vector constant. Codes are
    added until a pair exactly at ``min_cosine`` shares no filter with probability ``miss_rate``.
    A random rotation makes that probability data-independent, so it is estimated from synthetic pairs.
    """

    def __init__(
        self,
        vectors: int,
        dimensions: int,
        min_cosine: float,
        miss_rate: float,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        cap_fraction = COLLISIONS_PER_FILTER / max(vectors, 1)
        num_directions = FILTERS_PER_CODE / cap_fraction
        num_blocks = max(2, math.ceil(math.log(num_directions, MAX_CODEWORDS)))
        num_codewords = math.ceil(num_directions ** (1 / num_blocks))
        self.dimensions = num_blocks * math.ceil(
            max(dimensions, MIN_DIMENSIONS) / num_blocks
        )
        self.cutoff = cap_height(self.dimensions, cap_fraction)
        self.rotation = np.linalg.qr(rng.standard_normal((self.dimensions,) * 2))[
            0
        ].astype(np.float32)

        def generate_code() -> tuple[np.ndarray, np.ndarray]:
            codebooks = normalise_rows(
                rng.standard_normal(
                    (num_blocks, num_codewords, self.dimensions // num_blocks)
                )
            )
            coordinates = rng.permutation(self.dimensions).reshape(num_blocks, -1)
            return coordinates, (codebooks / math.sqrt(num_blocks)).astype(np.float32)

        self.codes = [generate_code()]
        anchors, orthogonal = normalise_rows(
            rng.standard_normal((2, TRIAL_PAIRS, self.dimensions))
        )
        orthogonal = normalise_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(1, keepdims=True)
        )
        neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
        matched_pairs = {
            row
            for row, _ in set(zip(*self.passed(anchors)))
            & set(zip(*self.passed(neighbors)))
        }
        hit_rate = (len(matched_pairs) + 1) / (TRIAL_PAIRS + 2)
        self.codes += [
            generate_code()
            for _ in range(math.ceil(math.log(miss_rate, 1 - hit_rate)) - 1)
        ]

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and positive filter id for every filter that each unit vector passes."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        row_idx, filter_ids = zip(
            *(self._decoded(rotated, code_idx) for code_idx in range(len(self.codes)))
        )
        return np.concatenate(row_idx), np.concatenate(filter_ids)

    def _decoded(
        self, rotated: np.ndarray, code_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code block by block, pruning paths that can no longer reach the cutoff."""
        coordinates, codebooks = self.codes[code_idx]
        block_scores = [
            rotated[:, block] @ codebook.T
            for block, codebook in zip(coordinates, codebooks)
        ]
        row_idx = np.arange(len(rotated))
        filter_ids = np.full(len(rotated), code_idx + 1)
        slack = sum(scores.max(1) for scores in block_scores) - self.cutoff
        for scores in block_scores:
            next_slack = (
                slack[:, None] - (scores.max(1, keepdims=True) - scores)[row_idx]
            )
            paths, codewords = np.nonzero(next_slack >= 0)
            row_idx = row_idx[paths]
            filter_ids = filter_ids[paths] * scores.shape[1] + codewords
            slack = next_slack[paths, codewords]
        return row_idx, filter_ids

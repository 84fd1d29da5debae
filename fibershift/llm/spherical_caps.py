"""Spherical locality-sensitive filters built from random product codes.

A filter is a direction. A vector passes it if their cosine similarity exceeds a bound, i.e. if the vector lies in the
direction's spherical cap. The directions are all concatenations of one codeword from each of a few small random codes.
There are therefore far more filters than vectors, but those a vector passes can be enumerated without testing the
others (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", 2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are zero-padded, since caps discriminate poorly in low dimensions.
MIN_DIMENSIONS = 64
MAX_CODEWORDS = 128
# Average number of filters a vector passes per code, and of unrelated vectors it collides with per filter.
FILTERS_PER_CODE = 2
FALSE_POSITIVES_PER_FILTER = 0.05
CALIBRATION_PAIRS = 8_000


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def list_decode(scores: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Return all (vector, direction) pairs whose scores, one per block, sum to at least ``bound``.

    ``scores`` is indexed by block, vector and codeword. A prefix of codewords is pruned as soon as the best codewords
    of the remaining blocks cannot bring it up to the bound, so every prefix that is extended yields a result.
    Direction IDs have one digit per block.
    """
    max_scores = scores.max(axis=2)
    upper_bounds = np.cumsum(max_scores[::-1], axis=0)[::-1]
    vector_indices = np.flatnonzero(upper_bounds[0] >= bound)
    partial_sums = np.zeros(len(vector_indices), scores.dtype)
    direction_ids = np.zeros(len(vector_indices), np.int64)
    for block_scores, max_remaining in zip(scores, upper_bounds - max_scores):
        prefix_indices, codewords = np.nonzero(
            block_scores[vector_indices]
            >= (bound - partial_sums - max_remaining[vector_indices])[:, None]
        )
        vector_indices = vector_indices[prefix_indices]
        partial_sums = (
            partial_sums[prefix_indices] + block_scores[vector_indices, codewords]
        )
        direction_ids = direction_ids[prefix_indices] * scores.shape[2] + codewords
    return vector_indices, direction_ids


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes over a rotated space. ``words`` is indexed by code, block, coordinate and codeword."""

    rotation: np.ndarray
    coordinates: np.ndarray
    words: np.ndarray
    bound: float

    @classmethod
    def design(
        cls,
        dimensions: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> CapFilters:
        """Build filters in which two vectors with cosine similarity ``threshold`` collide with probability ``recall``.

        The random rotation makes all such pairs statistically equivalent, so the bound and the number of codes are
        calibrated on random pairs without reading any data. Larger datasets get narrower caps and more codes at the
        same recall.
        """
        rng = np.random.default_rng([seed, dimensions])
        n_directions = (
            FILTERS_PER_CODE * max(n_vectors, 100) / FALSE_POSITIVES_PER_FILTER
        )
        n_blocks = max(2, math.ceil(math.log(n_directions, MAX_CODEWORDS)))
        n_codewords = math.ceil(n_directions ** (1 / n_blocks))
        block_dim = math.ceil(max(dimensions, MIN_DIMENSIONS) / n_blocks)
        padded_dim = n_blocks * block_dim
        rotation = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))[
            0
        ].astype(np.float32)

        def sample_filters(n_codes: int, bound: float) -> CapFilters:
            coordinates = np.array(
                [
                    rng.permutation(padded_dim).reshape(n_blocks, block_dim)
                    for _ in range(n_codes)
                ]
            )
            codewords = _l2_normalize(
                rng.standard_normal(
                    (n_codes, n_blocks, n_codewords, block_dim), np.float32
                )
            ) / math.sqrt(n_blocks)
            return cls(
                rotation,
                coordinates,
                np.ascontiguousarray(codewords.swapaxes(2, 3)),
                bound,
            )

        anchors, orthogonal = _l2_normalize(
            rng.standard_normal((2, CALIBRATION_PAIRS, padded_dim))
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        trial_filters = sample_filters(
            1, min(1.0, math.sqrt(2 * math.log(n_directions) / padded_dim))
        )
        while len(trial_filters.passed(anchors[:500])[0]) < FILTERS_PER_CODE * 500:
            trial_filters = replace(trial_filters, bound=trial_filters.bound * 0.99)
        collisions = set(zip(*trial_filters.passed(anchors))) & set(
            zip(*trial_filters.passed(neighbors))
        )
        n_colliding_pairs = len({pair for pair, _ in collisions})
        # Use a conservative estimate: two standard errors below the observed collision rate.
        collision_prob = (
            max(n_colliding_pairs - 2 * math.sqrt(n_colliding_pairs), 1)
            / CALIBRATION_PAIRS
        )
        return sample_filters(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            trial_filters.bound,
        )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, filter) pairs where the vector lies in the filter's cap, sorted by vector index."""
        rotated = (
            _l2_normalize(vectors).astype(np.float32)
            @ self.rotation[: vectors.shape[1]]
        )
        matches = []
        for code_index, (coordinates, codewords) in enumerate(
            zip(self.coordinates, self.words)
        ):
            vector_indices, direction_ids = list_decode(
                np.stack([rotated[:, block] for block in coordinates]) @ codewords,
                self.bound,
            )
            matches.append(
                np.stack([vector_indices, direction_ids * len(self.words) + code_index])
            )
        vector_indices, filter_ids = np.concatenate(matches, axis=1)
        sort_order = np.argsort(vector_indices, kind="stable")
        return vector_indices[sort_order], filter_ids[sort_order]

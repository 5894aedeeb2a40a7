"""Inverted file with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

from tillroll.llm.batches import pad_or_truncate

_CODEWORDS = 256
_ITERATIONS = 8
_ROWS_PER_BATCH = 1024
_SAMPLE_ROWS_PER_LIST = 8
_CODEBOOK_ROWS = 8192
_CALIBRATION_ROWS = 1024


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model: coarse centroids, one codebook per residual subspace, and the number of inverted lists to probe.

    Lists with nearby ids have nearby centroids. Vectors whose dimension differs from the training sample's are padded
    or truncated, which never increases a distance.
    """

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    n_probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        subspace_dims: int,
        radius: float,
        recall: float,
    ) -> "Quantiser":
        """Fit on unit vectors, calibrating the probe count to reach ``recall`` for neighbours within ``radius``."""
        rng = np.random.default_rng(0)
        n_subspaces = math.ceil(sample.shape[1] / subspace_dims)
        sample = rng.permutation(
            pad_or_truncate(sample, n_subspaces * subspace_dims).astype(np.float32)
        )
        n_lists = max(1, min(n_lists, len(sample) // _SAMPLE_ROWS_PER_LIST))
        centroids = _order_by_locality(
            _prune_centroids(_fit_kmeans(sample, n_lists), radius)
        )
        residuals = (
            sample[:_CODEBOOK_ROWS]
            - centroids[_assign_nearest_centroids(sample[:_CODEBOOK_ROWS], centroids)]
        )
        codebooks = [
            _fit_kmeans(subvectors, _CODEWORDS)
            for subvectors in np.hsplit(residuals, n_subspaces)
        ]
        return cls(
            centroids,
            codebooks,
            _calibrate_n_probes(sample, centroids, radius, recall, rng),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (assigned list first), PQ codes and reconstruction error."""
        vectors = self._projected(vectors)
        probes = np.argsort(
            _squared_distances(vectors, self.centroids), axis=1, kind="stable"
        )[:, : self.n_probes]
        residuals = vectors - self.centroids[probes[:, 0]]
        codes = [
            _assign_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(
                np.hsplit(residuals, len(self.codebooks)), self.codebooks
            )
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return (
            probes,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances from a list's encoded vectors (rows) to raw queries, by table lookup."""
        residuals = self._projected(queries) - self.centroids[list_id]
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, code in zip(
            self.codebooks, np.hsplit(residuals, len(self.codebooks)), codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        return pad_or_truncate(vectors, self.centroids.shape[1]).astype(np.float32)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += np.square(right).sum(1)
    distances += np.square(left).sum(1)[:, None]
    return distances


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(1) for batch in batches]
    )


def _fit_kmeans(shuffled_points: np.ndarray, k: int) -> np.ndarray:
    centroids = shuffled_points[:k].copy()
    for _ in range(_ITERATIONS):
        assignments = _assign_nearest_centroids(shuffled_points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(assignments, column, len(centroids))
                for column in shuffled_points.T
            ],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _prune_centroids(centroids: np.ndarray, radius: float) -> np.ndarray:
    """Drop centroids within ``radius`` of a retained one, to avoid splitting near-duplicates across many lists."""
    keep_mask = np.ones(len(centroids), bool)
    for index, centroid in enumerate(centroids):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= (
                np.linalg.norm(centroids[index + 1 :] - centroid, axis=1) > radius
            )
    return centroids[keep_mask]


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points so that neighbours stay together, by recursively bisecting along the principal axis."""
    if len(points) <= 2:
        return points
    axis = np.linalg.svd(points - points.mean(0), full_matrices=False)[2][0]
    return np.vstack(
        [
            _order_by_locality(half)
            for half in np.array_split(points[np.argsort(points @ axis)], 2)
        ]
    )


def _calibrate_n_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    radius: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Return the number of lists to probe to reach ``recall`` on both real and synthetic neighbours.

    Real neighbours are found in the sample by brute force. Because a sample has few close pairs, synthetic neighbours
    are generated at the worst-case distance, ``radius``, in directions along which the sample varies.
    """
    queries, ends, starts = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_ROWS))
    ]
    list_ranks = np.argsort(
        np.argsort(_squared_distances(queries, centroids), axis=1), axis=1
    ).astype(np.int32)
    directions = ends - starts
    perturbed = queries + radius * directions / np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), 1e-9
    )
    synthetic_ranks = list_ranks[
        np.arange(len(queries)), _assign_nearest_centroids(perturbed, centroids)
    ]
    candidates = sample[:_CODEBOOK_ROWS]
    real_ranks = list_ranks[:, _assign_nearest_centroids(candidates, centroids)][
        _squared_distances(queries, candidates) <= radius**2
    ]
    return 1 + max(
        int(np.quantile(ranks, recall, method="higher"))
        for ranks in (synthetic_ranks, real_ranks)
        if len(ranks)
    )

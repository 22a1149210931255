"""Inverted file with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, TPAMI 2011).

A vector probes every inverted list whose boundary with its assigned list is within a margin of the
vector. Two neighbours in different lists lie on opposite sides of that boundary, so one of them is
at most half their distance from it. That margin guarantees full recall; a smaller margin can be
calibrated on the data for a lower recall target.
"""

from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODES_PER_SUBSPACE = 256
EXAMPLES_PER_CENTROID = 32
ITERATIONS = 8
CALIBRATION_PAIRS = 8192
# Allows for float32 rounding error in distances to a boundary.
BOUNDARY_TOLERANCE = 1e-4
ROWS_PER_BATCH = 1024


def _centroid_similarity(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a score for each point and centroid that increases as their distance decreases."""
    return points @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2


def _steps(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(ROWS_PER_BATCH, len(rows), ROWS_PER_BATCH))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _centroid_similarity(batch, centroids).argmax(axis=1)
            for batch in _steps(points)
        ]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm on pre-shuffled points, using the first ones as initial centroids."""
    points = points[: n_clusters * EXAMPLES_PER_CENTROID]
    centroids = points[:n_clusters].copy()
    for _ in range(ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _sort_by_proximity(points: np.ndarray) -> np.ndarray:
    """Order points for locality by recursively bisecting along the principal axis."""
    if len(points) <= 2:
        return points
    centred = points - points.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(ITERATIONS):
        projection = centred @ (
            centred.T @ (projection / (np.abs(projection).max() or 1))
        )
    return np.vstack(
        [
            _sort_by_proximity(half)
            for half in np.array_split(points[projection.argsort()], 2)
        ]
    )


def _rotate_towards(
    points: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its target, to similarity ``cosine`` with the original."""
    orthogonal = targets - points * np.einsum("ij,ij->i", targets, points)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * points + (1 - cosine**2) ** 0.5 * orthogonal


def exact_margin(cosine: float) -> float:
    """Return the margin that guarantees full recall for unit vectors at similarity >= ``cosine``."""
    return (2 - 2 * cosine) ** 0.5 / 2


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    """Split points into subvectors, with shape (n_subspaces, n_points, SUBSPACE_DIMENSIONS)."""
    shape = len(points), points.shape[1] // SUBSPACE_DIMENSIONS, SUBSPACE_DIMENSIONS
    return np.ascontiguousarray(points.reshape(shape).transpose(1, 0, 2))


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimensions``. Neither increases pairwise distances."""
    padding = max(dimensions - vectors.shape[1], 0)
    return np.pad(vectors[:, :dimensions], ((0, 0), (0, padding))).astype(np.float32)


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser with coarse ``centroids``, per-subspace codebooks and a probe ``margin``."""

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    @classmethod
    def fit(
        cls, vectors: np.ndarray, n_lists: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit on pre-shuffled unit vectors and calibrate the margin for the target ``recall``."""
        points = _pad_or_truncate(
            vectors, vectors.shape[1] + -vectors.shape[1] % SUBSPACE_DIMENSIONS
        )
        centroids = _sort_by_proximity(_k_means(points, n_lists))
        residuals = _split_subspaces(
            points - centroids[_find_nearest_centroids(points, centroids)]
        )
        codebooks = np.array(
            [_k_means(subvectors, CODES_PER_SUBSPACE) for subvectors in residuals]
        )
        exact = cls(centroids, codebooks, exact_margin(cosine))
        if recall >= 1:
            return exact
        return replace(exact, margin=exact._sufficient_margin(points, cosine, recall))

    def _sufficient_margin(
        self, points: np.ndarray, cosine: float, recall: float
    ) -> float:
        """Estimate the margin for ``recall`` from synthetic neighbours at similarity ``cosine``.

        To follow the data distribution, each point is rotated towards a random point and towards
        its nearest real neighbour. The larger of the two resulting margins is used, and the
        allowed miss rate is halved to account for estimation error.
        """
        rng = np.random.default_rng(0)
        points = points[:CALIBRATION_PAIRS]
        margins = []
        for indices in _steps(np.resize(np.arange(len(points)), CALIBRATION_PAIRS)):
            batch = points[indices]
            cosines = batch @ points.T
            cosines[np.arange(len(batch)), indices] = -np.inf
            targets = rng.choice(points, len(batch)), points[cosines.argmax(axis=1)]
            margins.append(
                [
                    self._margin_of(batch, _rotate_towards(batch, target, cosine))
                    for target in targets
                ]
            )
        return float(np.quantile(np.hstack(margins), (1 + recall) / 2, axis=1).max())

    def _margin_of(self, points: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the smallest margin at which one vector of each pair probes the other's list."""
        pairs = np.array([points, neighbours])
        centroids_a, centroids_b = (
            self.centroids[_find_nearest_centroids(side, self.centroids)]
            for side in pairs
        )
        normal = (centroids_a - centroids_b) / np.maximum(
            np.linalg.norm(centroids_a - centroids_b, axis=1), 1e-12
        )[:, None]
        return np.abs(
            np.einsum("sij,ij->si", pairs - (centroids_a + centroids_b) / 2, normal)
        ).min(axis=0)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list id and a boolean mask of the lists it probes."""
        scores = _centroid_similarity(
            _pad_or_truncate(vectors, self.centroids.shape[1]), self.centroids
        )
        list_ids = scores.argmax(axis=1)
        centroid_scores = _centroid_similarity(self.centroids[list_ids], self.centroids)
        centroid_distances = np.sqrt(
            2 * (centroid_scores.max(axis=1, keepdims=True) - centroid_scores)
        )
        score_gaps = scores.max(axis=1, keepdims=True) - scores
        return (
            list_ids,
            score_gaps <= self.margin * centroid_distances + BOUNDARY_TOLERANCE,
        )

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        return _split_subspaces(
            _pad_or_truncate(vectors, self.centroids.shape[1])
            - self.centroids[list_ids]
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        residuals = self._residuals(vectors, list_ids)
        codes = np.array(list(map(_find_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[..., None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from each PQ code in a list to each unquantised query.

        Uses one table lookup per subspace.
        """
        residuals = self._residuals(queries, list_id)
        squared_distances = np.tile((residuals**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvectors, codebook, code in zip(
            residuals, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            squared_distances += lookup_table.take(code, axis=0)
        return np.sqrt(np.maximum(squared_distances, 0))

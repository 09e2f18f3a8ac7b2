"""The in-memory part of a vector index: balanced centroids of unit vectors and a proximity graph to search them."""

import numpy as np

_ROWS_PER_BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero vectors are left unchanged."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )
    norms = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return scaled / (norms + (norms == 0))


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between unit vectors."""
    return np.maximum(2 - 2 * vectors @ centroids.T, 0)


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _ROWS_PER_BLOCK + 1)


def _bisect(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return the means of ``k`` equal-sized clusters, using bisecting k-means with proportional splits."""
    if k == 1:
        return [points.mean(axis=0)]
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(6):
        left, right = np.split(
            points[np.argsort(points @ direction)], [len(points) * (k // 2) // k]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, k // 2, rng) + _bisect(right, k - k // 2, rng)


def fit_balanced_centroids(
    sample: np.ndarray, k: int, iterations: int = 6
) -> np.ndarray:
    """Fit up to ``k`` unit centroids that partition ``sample`` roughly evenly. Empty clusters are dropped.

    Equal-sized clusters from bisection are refined by k-means, with a distance penalty that grows with cluster size.
    """

    def assign_clusters(penalty: np.ndarray | float) -> np.ndarray:
        return np.concatenate(
            [
                (_squared_distances(block, centroids) * penalty).argmin(axis=1)
                for block in _split_into_blocks(sample)
            ]
        )

    centroids = unit(
        np.array(_bisect(sample, min(k, len(sample)), np.random.default_rng(0)))
    )
    sizes = np.ones(len(centroids))
    for _ in range(iterations):
        assignments = assign_clusters((sizes.astype(np.float32) + 1) ** 0.02)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T],
            axis=1,
        )
        centroids[sizes > 0] = unit(sums[sizes > 0])
    return centroids[np.unique(assign_clusters(1.0))]


class CentroidGraph:
    """A proximity graph of centroids: a ring, plus bidirectional edges to near neighbours in diverse directions."""

    def __init__(self, centroids: np.ndarray, degree: int = 24) -> None:
        self.centroids = centroids
        sources, targets = self.closure(centroids, degree, np.inf)
        ring = np.arange(len(centroids))
        edges = np.unique(
            np.hstack(
                [[sources, targets], [targets, sources], [ring, np.roll(ring, 1)]]
            ),
            axis=1,
        )
        self._neighbours = np.split(edges[1], np.searchsorted(edges[0], ring[1:]))
        self._entries = ring[:: max(1, int(len(ring) ** 0.5))]

    def closure(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to its nearest centroid and to others within ``ratio`` times that squared distance.

        A centroid is pruned if it is closer to an already selected centroid than to the vector, since a query that
        probes it will probe both. Returns paired row and centroid indices, at most ``max_replicas`` per vector.
        """
        block_results = [
            self._closure_of(block, max_replicas, ratio)
            for block in _split_into_blocks(vectors)
        ]
        candidates, is_selected = (
            np.concatenate(parts) for parts in zip(*block_results)
        )
        return np.nonzero(is_selected)[0], candidates[is_selected]

    def _closure_of(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = _squared_distances(vectors, self.centroids)
        num_candidates = min(2 * max_replicas, len(self.centroids))
        candidates = np.sort(
            np.argpartition(distances, num_candidates - 1, axis=1)[:, :num_candidates]
        )
        candidates = np.take_along_axis(
            candidates,
            np.argsort(np.take_along_axis(distances, candidates, 1), kind="stable"),
            1,
        )
        distances = np.take_along_axis(distances, candidates, 1)
        pairwise_distances = (
            2 - 2 * self.centroids[candidates] @ self.centroids[candidates].mT
        )
        is_selected = np.zeros(candidates.shape, bool)
        for rank in range(num_candidates):
            is_pruned = (
                is_selected
                & (pairwise_distances[:, rank] < distances[:, rank, None] - 1e-5)
            ).any(axis=1)
            is_in_range = distances[:, rank] / ratio <= distances[:, 0]
            is_selected[:, rank] = (
                is_in_range & ~is_pruned & (is_selected.sum(axis=1) < max_replicas)
            )
        return candidates, is_selected

    def search(
        self, query: np.ndarray, ratio: float, min_results: int, beam_width: int = 16
    ) -> np.ndarray:
        """Find centroids within ``ratio`` times the smallest squared distance, or at least the nearest ``min_results``.

        The beam search expands every centroid that is within that ratio or among the best ``beam_width`` so far.
        """
        visited = self._entries
        distances = _squared_distances(query, self.centroids[visited])
        is_expanded = np.zeros(len(visited), bool)
        while True:
            order = np.argsort(distances, kind="stable")
            num_in_range = np.searchsorted(
                distances[order], ratio * distances[order[0]], "right"
            )
            candidates = order[: max(num_in_range, beam_width, min_results)]
            frontier = candidates[~is_expanded[candidates]][:beam_width]
            if not frontier.size or len(visited) == len(self.centroids):
                return visited[order[: max(num_in_range, min_results)]]
            is_expanded[frontier] = True
            unvisited = np.setdiff1d(
                np.concatenate(
                    [self._neighbours[centroid] for centroid in visited[frontier]]
                ),
                visited,
            )
            visited, distances = np.append(visited, unvisited), np.append(
                distances, _squared_distances(query, self.centroids[unvisited])
            )
            is_expanded = np.append(is_expanded, np.zeros(len(unvisited), bool))

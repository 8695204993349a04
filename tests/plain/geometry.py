"""Reference implementations of clustering error and nearest-neighbour search using dense matrices."""

import numpy as np


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point (row) to each centroid (column). Cluster labels are zero-based."""
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def nearest_centroid_fraction(points: np.ndarray, labels: np.ndarray) -> float:
    distances = squared_distances_to_centroids(points, labels)
    return np.mean(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
    )


def normalize_rows(vectors) -> np.ndarray:
    matrix = np.array(list(vectors), float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_cosine_similarities(vectors: dict) -> dict:
    """Return each valid vector's cosine similarity to every other valid vector of the same dimension."""
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    similarities = {}
    for dim in set(map(len, valid_vectors.values())):
        keys = sorted(
            key for key, vector in valid_vectors.items() if len(vector) == dim
        )
        unit_vectors = normalize_rows(valid_vectors[key] for key in keys)
        for key, unit_vector in zip(keys, unit_vectors):
            similarities[key] = dict(
                zip(keys, (unit_vectors * unit_vector).sum(axis=1).tolist())
            )
            del similarities[key][key]
    return similarities


def top_k_matches(
    scores: dict, k: int, columns=("id", "rank", "match", "score")
) -> list[dict]:
    """Return the `k` highest-scoring matches per key as ranked rows, breaking ties by lowest match ID."""
    return [
        dict(zip(columns, (key, rank, match, match_scores[match])))
        for key, match_scores in scores.items()
        for rank, match in enumerate(
            sorted(sorted(match_scores), key=match_scores.get, reverse=True)[:k], 1
        )
    ]

"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-nearest-neighbour graph of a sample is split into balanced partitions with a small edge cut.
A small neural network is then trained to predict which partitions hold a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from latewing.llm.arrays import lengths_to_offsets
from latewing.llm.softmax import descend, softmax

_GRAPH_DEGREE = 10
_MATMUL_BLOCK_ROWS = 512
_DIFFUSION_STEPS = 60
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that scores every partition for a unit vector."""

    centre: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @property
    def n_parts(self) -> int:
        return len(self.outer_bias)

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum((vectors - self.centre) @ self.inner + self.inner_bias, 0)

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        logits = self.hidden(vectors) @ self.outer + self.outer_bias
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def fit_router(sample: np.ndarray, n_bisections: int, seed: int) -> Router:
    """Train a router with ``2 ** n_bisections`` partitions on a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    n_partitions = 1 << n_bisections
    centroid = sample.sum(axis=0) / max(len(sample), 1)
    scale = np.linalg.norm(sample - centroid) / np.sqrt(max(len(sample), 1)) or 1.0
    router = Router(
        centroid,
        rng.normal(0, 1 / scale, (sample.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros((_HIDDEN_UNITS, n_partitions)),
        np.zeros(n_partitions),
    )
    if n_partitions == 1:
        return router
    neighbours = build_knn_graph(sample, min(_GRAPH_DEGREE, len(sample) - 1))
    labels = spectral_partition(neighbours, n_bisections, rng)
    neighbourhood_labels = np.column_stack([labels, labels[neighbours]])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        hidden = router.hidden(sample[batch])
        grad_logits = softmax(hidden @ router.outer + router.outer_bias)
        target_indices = (np.arange(len(batch))[:, None], neighbourhood_labels[batch])
        np.subtract.at(grad_logits, target_indices, 1 / neighbourhood_labels.shape[1])
        grad_hidden = grad_logits @ router.outer.T * (hidden > 0)
        inputs = sample[batch] - centroid
        return [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    parameters = [router.inner, router.inner_bias, router.outer, router.outer_bias]
    descend(
        parameters,
        compute_gradients,
        rng.integers(len(sample), size=(_TRAINING_STEPS, 256)),
        0.02,
    )
    return router


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, excluding itself."""
    vectors, blocks = vectors.astype(np.float32), []
    for start in range(0, len(vectors), _MATMUL_BLOCK_ROWS):
        similarities = vectors[start : start + _MATMUL_BLOCK_ROWS] @ vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(np.argpartition(similarities, -k, axis=1)[:, -k:].copy())
    return np.concatenate(blocks)


def spectral_partition(
    neighbours: np.ndarray, n_bisections: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition a graph by recursive spectral bisection; partition sizes differ by at most one.

    Power iteration from random values approximates each partition's Fiedler vector, the
    non-constant eigenvector that varies least across edges. The partition is split at its median.
    """
    n_nodes, degree = neighbours.shape
    edges = np.stack([np.repeat(np.arange(n_nodes), degree), neighbours.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    labels = np.zeros(n_nodes, np.intp)
    for _ in range(n_bisections):
        src, dst = edges = edges[:, labels[edges[0]] == labels[edges[1]]]
        weights = np.bincount(src, minlength=n_nodes) + 2.0
        fiedler = rng.normal(size=n_nodes)
        partition_weights = np.bincount(labels, weights)[labels]
        for _ in range(_DIFFUSION_STEPS):
            fiedler = (np.bincount(src, fiedler[dst], n_nodes) + 2 * fiedler) / weights
            fiedler -= (
                np.bincount(labels, fiedler * weights)[labels] / partition_weights
            )
        sizes = np.bincount(labels)
        ranks = np.argsort(np.lexsort((fiedler, labels)))
        labels = 2 * labels + (
            2 * (ranks - lengths_to_offsets(sizes)[labels]) >= sizes[labels]
        )
    return labels

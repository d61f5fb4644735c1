"""Additive regression tree ensembles, the fitted form of the forest and all boosted models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from itertools import batched
from typing import Any, Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from latewing.models.base import RegressionModel
from latewing.session import ship_package

MAX_DEPTH = 52

_SMALL_TREE_MAX_NODES = 255
_BATCHES_PER_MATRIX = 4


@dataclass(frozen=True, eq=False)
class Tree:
    """A binary tree stored as parallel arrays, sorted by node ID.

    The root has ID 1 and node ``n`` has children ``2n`` and ``2n + 1``. Only existing nodes are
    stored, so a node's array index is distinct from its ID. A row goes right if its value of
    ``feature`` exceeds ``threshold``, which is infinite for a leaf. ``gain`` is the split's
    reduction in squared error, ``rows`` counts the training rows that reached the node, and
    ``value`` is the node's prediction.
    """

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, n_rows: float = 0, value: float = 0, node_id: int = 1) -> Self:
        """Create a single-node tree, or a single-node subtree if ``node_id`` is greater than 1."""
        return cls._leaves(np.int64([node_id]), [n_rows], [value])

    @cached_property
    def splits(self) -> np.ndarray:
        return np.isfinite(self.threshold)

    @cached_property
    def level(self) -> np.ndarray:
        return np.frexp(self.node)[1] - 1

    @cached_property
    def left(self) -> np.ndarray:
        """Index of each node's left child; the right child is next. Leaves point to themselves."""
        return np.where(
            self.splits, 2 * self.splits.cumsum() - 1, np.arange(len(self.node))
        )

    @property
    def depth(self) -> int:
        return int(self.level[-1])

    def columns(self) -> dict[str, np.ndarray]:
        return {column.name: getattr(self, column.name) for column in fields(self)}

    def step(self, columns: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Advance each row of a [feature, row] matrix one level from its current node index."""
        flat_idx = (self.feature * len(indices)).take(indices) + np.arange(len(indices))
        return self.left.take(indices) + (
            columns.take(flat_idx) > self.threshold.take(indices)
        )

    def descend(self, columns: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        indices = np.zeros(columns.shape[1], np.intp)
        for _ in range(self.depth):
            indices = self.step(columns, indices)
        return indices

    def route(self, bins: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the position of each binned row's leaf in ``indices``.

        Rows that reach any other leaf get ``len(indices)``.
        """
        slots = np.full(len(self.node), len(indices), np.min_scalar_type(len(indices)))
        slots[indices] = np.arange(len(indices))
        if not 1 < len(self.node) <= _SMALL_TREE_MAX_NODES:
            return slots.take(self.descend(bins))
        # Vectorised byte comparisons are cheap enough to evaluate every split for every row.
        subtree_slots = dict(enumerate(slots[:, None]))
        for idx in np.flatnonzero(self.splits)[::-1]:
            left = subtree_slots.pop(self.left[idx])
            right = subtree_slots.pop(self.left[idx] + 1)
            goes_right = bins[self.feature[idx]] > int(self.threshold[idx])
            subtree_slots[idx] = left + goes_right.view(np.uint8) * (right - left)
        return subtree_slots[0]

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return self.value.take(self.descend(columns))

    def scaled(self, factor: float) -> Self:
        return replace(self, value=self.value * factor)

    def split(
        self,
        indices: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
        n_rows: np.ndarray,
        value: np.ndarray,
    ) -> Self:
        """Split the given last-level leaves. ``n_rows`` and ``value`` hold one pair per leaf."""
        child_ids = 2 * self.node[indices, None] + [0, 1]
        tree = self._joined(
            self._leaves(child_ids.ravel(), n_rows.ravel(), value.ravel())
        )
        tree.feature[indices], tree.threshold[indices], tree.gain[indices] = (
            feature,
            threshold,
            gain,
        )
        return tree

    def grafted(self, *subtrees: Self) -> Self:
        """Merge in subtrees whose nodes may be in any order, keeping the last node for each ID."""
        last, *others = *reversed(subtrees), self
        merged = last._joined(*others)
        return merged._at(np.unique(merged.node, return_index=True)[1])

    def ending_at(self, indices: Sequence[int]) -> Self:
        """Prune the tree so that the nodes at ``indices`` are its only leaves."""
        ancestor_ids = self.node[indices, None] >> np.arange(1, self.depth + 1)
        is_split = np.isin(self.node, ancestor_ids)
        tree = replace(
            self,
            threshold=np.where(is_split, self.threshold, np.inf),
            gain=self.gain * is_split,
        )
        return tree._at(np.union1d(np.flatnonzero(is_split), indices))

    @classmethod
    def _leaves(cls, node_ids: np.ndarray, n_rows: ArrayLike, value: ArrayLike) -> Self:
        no_split = (
            np.zeros_like(node_ids),
            np.full(len(node_ids), np.inf),
            np.zeros(len(node_ids)),
        )
        return cls(node_ids, *no_split, np.array(n_rows, float), np.array(value, float))

    def _joined(self, *others: Self) -> Self:
        parts = zip(*(tree.columns().values() for tree in (self, *others)))
        return type(self)(*map(np.concatenate, parts))

    def _at(self, indices: np.ndarray) -> Self:
        return type(self)(*(column[indices] for column in self.columns().values()))


def column_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 matrix."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def iter_column_matrices(batches: Iterable[Iterable[pa.Array]]) -> Iterator[np.ndarray]:
    """Yield one ``column_matrix`` for every few batches to amortise NumPy call overhead."""
    return map(np.hstack, batched(map(column_matrix, batches), _BATCHES_PER_MATRIX))


class TreeScorer:
    """Scores many trees by binning values once against all thresholds and routing on the ranks."""

    def __init__(self, trees: Sequence[Tree]):
        feature = np.hstack([0, *(tree.feature for tree in trees)])
        threshold = np.hstack([np.inf, *(tree.threshold for tree in trees)])
        self._edges, rank = {}, np.empty(len(threshold))
        for feature_idx in np.unique(feature):
            mask = feature == feature_idx
            self._edges[feature_idx], rank[mask] = np.unique(
                threshold[mask], return_inverse=True
            )
        rank[~np.isfinite(threshold)] = np.inf
        tree_ranks = np.split(
            rank[1:], np.cumsum([len(tree.node) for tree in trees], dtype=int)
        )
        self._trees = [
            replace(tree, threshold=ranks) for tree, ranks in zip(trees, tree_ranks)
        ]
        max_rank = max(np.isfinite(edges).sum() for edges in self._edges.values())
        self._rank_type = np.min_scalar_type(max_rank)

    def leaf_values(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's predictions for the rows of a [feature, row] matrix."""
        ranks = np.zeros(columns.shape, self._rank_type)
        for feature, edges in self._edges.items():
            # Missing values get rank 0, so they always go left.
            ranks[feature] = edges.searchsorted(columns[feature]) * ~np.isnan(
                columns[feature]
            )
        for tree in self._trees:
            yield tree.value.take(tree.route(ranks, np.arange(len(tree.node))))


@dataclass(eq=False, repr=False)
class TreeEnsemble(RegressionModel):
    """Predicts ``base`` plus the leaf values of all trees."""

    base: float
    trees: list[Tree]
    _broadcasts: dict[SparkContext, Broadcast] = field(default_factory=dict, init=False)

    def value(self) -> Column:
        base = self.base
        broadcast_trees = self.shared_trees()

        @F.arrow_udf("double")
        def sum_of_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            scorer = TreeScorer(broadcast_trees.value)
            batches = (
                batch if isinstance(batch, tuple) else [batch] for batch in batches
            )
            for columns in iter_column_matrices(batches):
                yield pa.array(
                    sum(scorer.leaf_values(columns), np.full(columns.shape[1], base))
                )

        return sum_of_trees(*self.features)

    def shared_trees(self) -> Broadcast:
        """Broadcast the trees once per SparkContext. Their size is bounded during fitting."""
        spark = SparkSession.active()
        if spark.sparkContext not in self._broadcasts:
            ship_package(spark)
            self._broadcasts[spark.sparkContext] = spark.sparkContext.broadcast(
                self.trees
            )
        return self._broadcasts[spark.sparkContext]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain (squared error reduction)."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(gains, tree.feature, tree.gain)
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))

    def to_record(self) -> dict[str, Any]:
        trees = [
            {name: array.tolist() for name, array in tree.columns().items()}
            for tree in self.trees
        ]
        return {"features": self.features, "base": self.base, "trees": trees}

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        trees = [
            Tree(**{name: np.array(values) for name, values in tree.items()})
            for tree in record["trees"]
        ]
        return cls(record["features"], record["base"], trees)

"""Curriculum-based source mixing, with weights that vary over the course of training.

Integrating a source's share over time gives its cumulative demand: the amount consumed by each
point in training. Each source's documents are queued in a shuffled order that repeats every epoch.
Inverting the cumulative demand maps a document's queue offset to a training position, and the
output is sorted by that position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.corpus import WORD_PATTERN, deterministic_rand, sanitize_text
from latewing.llm.shuffles import settle
from latewing.operators.partitioning import get_shuffle_partitions
from latewing.sources.tables import create_local_df

MAX_SOURCES = 100_000

_BUCKETS_PER_TASK = 4
_BALANCING_ITERATIONS = 200


@dataclass(frozen=True)
class Curriculum:
    """Per-source weights at the ``knots``, which increase from 0 (start of training) to 1 (end).

    Weights are linearly interpolated between knots. A source's mean weight determines how much of
    it is sampled, and its weight schedule determines when. Null is treated as a regular source.
    """

    weights: Mapping[str | None, Sequence[float]]
    knots: Sequence[float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        if self.knots[0] != 0 or self.knots[-1] != 1 or min(np.diff(self.knots)) <= 0:
            raise ValueError("The knots must rise from 0 to 1")
        for source, weights in self.weights.items():
            if len(weights) != len(self.knots) or not all(
                0 <= w < np.inf for w in weights
            ):
                raise ValueError(
                    f"{source!r} needs a weight of 0 or more for every knot"
                )


def word_count() -> Column:
    """Return a document's word count, the default size measure."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, redistributing the excess until no cap is exceeded."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        budget_per_weight = (budget - caps[is_capped].sum()) / (
            weights[~is_capped].sum() or np.inf
        )
        targets = np.where(is_capped, caps, weights * budget_per_weight)
        if not (exceeds_cap := targets > caps).any():
            return targets
        is_capped |= exceeds_cap


class SourceQueues:
    """Per-source document queues, in an order determined by ``seed``, document ids and sizes.

    Each queue is bucketed by its random sort key, so the running total of a large source is spread
    across many tasks. A null or negative ``size`` counts as 0. Duplicate rows are queued separately.
    """

    def __init__(
        self, documents: DataFrame, size: Column | None = None, seed: int = 42
    ):
        n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(documents.sparkSession)
        size = F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        )
        sized_df = documents.select(F.struct("*").alias("row"), size.alias("size"))
        sort_key = deterministic_rand(seed, "row.doc_id", "size")
        self._rows = sized_df.withColumns(
            {
                "source": F.struct(F.col("row.source").cast("string").alias("name")),
                "draw": sort_key,
                "stretch": F.floor(sort_key * n_buckets),
            }
        )
        self._stretches = settle(
            self._rows.groupBy("source", "stretch").agg(F.sum("size").alias("length"))
        )
        totals = (
            self._stretches.groupBy("source.name")
            .agg(F.sum("length"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"A curriculum can schedule at most {MAX_SOURCES} sources")
        self.sizes: dict[str | None, int] = dict(
            sorted(totals, key=lambda row: (row[0] is None, row[0]))
        )

    def plan(self, curriculum: Curriculum, budget: float, max_passes: int) -> DataFrame:
        """Return each source's ``source_size``, ``target`` and demand ``phases`` between knots.

        Each target is capped at ``max_passes`` times the source's size, and the excess is
        redistributed where possible. Sources missing from the curriculum get a target of 0.
        """
        knots = np.array(curriculum.knots, float)
        zero_weights = [0.0] * len(curriculum.knots)
        weights = [
            curriculum.weights.get(source, zero_weights) for source in self.sizes
        ]
        weights = np.array(weights, float).reshape(-1, len(knots))
        caps = max_passes * np.array(list(self.sizes.values()), float)
        targets = allocate_capped_budget(np.trapezoid(weights, knots), caps, budget)
        times = knots * (targets.sum() or 1.0)
        phases = [
            _build_phases(shares, times)
            for shares in _balance_weights(weights, times, targets)
        ]
        return create_local_df(
            self._rows.sparkSession,
            zip(self.sizes, self.sizes.values(), targets.tolist(), phases),
            "source string, source_size long, target double, "
            "phases array<struct<time: double, demand: double, share: double, slope: double>>",
        )

    def mix(
        self, plan: DataFrame, epoch_col: str = "epoch", position_col: str = "position"
    ) -> DataFrame:
        """Return the training order: one row per use of a document, sorted by ``position_col``.

        The output has the document columns plus ``epoch_col`` (the number of earlier uses of the
        document) and ``position_col`` (the total consumed at the document's midpoint), which
        replace existing columns with those names. A document is included whole if its midpoint is
        within the target, so a source misses its target by at most half a document. An empty corpus
        produces an empty result.
        """
        source_window = Window.partitionBy("source").orderBy("stretch")
        bucket_offsets_df = self._stretches.select(
            "source",
            "stretch",
            (F.sum("length").over(source_window) - F.col("length")).alias("before"),
        )
        bucket_window = (
            Window.partitionBy("source", "stretch")
            .orderBy("draw", "row.doc_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        midpoint = (
            F.col("before") + F.sum("size").over(bucket_window) - F.col("size") / 2
        )
        n_passes = F.ceil(F.try_divide("target", "source_size")).cast("int")
        keyed_plan_df = plan.withColumn(
            "source", F.struct(F.col("source").alias("name"))
        )
        scheduled_df = (
            self._rows.join(bucket_offsets_df, ["source", "stretch"], "left")
            .withColumn("middle", midpoint)
            .join(F.broadcast(keyed_plan_df.filter(F.col("target") > 0)), "source")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_passes - 1)))
            .withColumn(
                "consumed", F.col("epoch") * F.col("source_size") + F.col("middle")
            )
            .filter(F.col("consumed") <= F.col("target"))
        )
        position = _invert_cumulative_demand(F.col("phases"), F.col("consumed"))
        output_row = (
            F.col("row")
            .withField(epoch_col, F.col("epoch"))
            .withField(position_col, position)
        )
        return (
            scheduled_df.select(output_row.alias("row"))
            .select("row.*")
            .orderBy(position_col, "doc_id", epoch_col)
        )


def _balance_weights(
    weights: np.ndarray, times: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Rescale weights into shares that sum to 1 at each knot and integrate to the targets."""
    shares = weights
    for _ in range(_BALANCING_ITERATIONS):
        knot_totals = shares.sum(axis=0)
        shares = shares / np.where(knot_totals > 0, knot_totals, 1)
        demands = np.trapezoid(shares, times)
        shares = shares * (targets / np.where(demands > 0, demands, 1))[:, None]
    return shares


def _build_phases(shares: np.ndarray, times: np.ndarray) -> list[tuple[float, ...]]:
    """Return (time, cumulative demand, share, slope) at the start of each phase using a source."""
    durations = np.diff(times)
    phase_demands = (shares[:-1] + shares[1:]) / 2 * durations
    prior_demands = np.concatenate([[0], phase_demands.cumsum()[:-1]])
    phases = np.column_stack(
        [times[:-1], prior_demands, shares[:-1], np.diff(shares) / durations]
    )
    return list(map(tuple, phases[phase_demands > 0].tolist()))


def _invert_cumulative_demand(phases: Column, consumed: Column) -> Column:
    """Return the time at which cumulative demand reaches ``consumed``.

    Solves ``share * t + slope * t**2 / 2 = remaining`` in a form that also handles a slope of 0.
    """
    phase = F.element_at(
        F.filter(phases, lambda phase: phase["demand"] <= consumed), -1
    )
    remaining = consumed - phase["demand"]
    share = phase["share"]
    share_at_t = F.sqrt(
        F.greatest(share * share + 2 * phase["slope"] * remaining, F.lit(0.0))
    )
    return phase["time"] + F.zeroifnull(F.try_divide(2 * remaining, share + share_at_t))

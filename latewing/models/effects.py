"""Estimate carrier and airport effects on the delay rate, each controlling for the other.

A raw ranking is biased against carriers that serve congested airports. This two-way effects model
fits a row's rate as the overall mean plus a carrier effect plus an airport effect, with a ridge
penalty on the effects.

The carriers and airports may not fit on one machine, so the effects are kept in DataFrames. Given
the carrier effects, the airport effects follow from a single aggregation. That leaves a linear
system in the carrier effects alone, which the conjugate gradient method solves in a few iterations
of joins and aggregations over the route totals. Alternating updates would need far more iterations
on a sparse route network.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators.lookup import Lookup
from latewing.schema import LABEL, ROUTE_KEY
from latewing.sources.storage import IterationState, materialize

log = logging.getLogger(__name__)


def carrier_airport_effects(
    panel: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 5e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """Return one row per carrier and per airport with its raw ``mean_rate`` and fitted ``effect``.

    The solver converges once refitting any single effect would change it by at most ``tolerance``.
    """
    graph = _RouteGraph(panel, penalty)
    carriers = _solve_carrier_effects(graph, tolerance, max_iterations)
    airports = graph.to_airports(carriers, F.col("effect")).withColumn(
        "effect", (F.col("excess") - F.col("total")) / F.col("weight")
    )

    def select_output(effects: DataFrame, kind: str) -> DataFrame:
        return effects.select(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("code"),
            "n_rows",
            "mean_rate",
            F.lit(graph.overall_rate).alias("overall_rate"),
            "effect",
        )

    return select_output(carriers, "carrier").union(select_output(airports, "airport"))


class _RouteGraph:
    """Bipartite graph of route totals, used to propagate values between carriers and airports.

    For each carrier or airport, ``excess`` is the sum of its rates' deviations from the overall
    mean, and ``weight`` is its row count plus the penalty.
    """

    def __init__(self, panel: DataFrame, penalty: float):
        self._routes = materialize(
            panel.dropna(subset=list(ROUTE_KEY))
            .groupBy(*ROUTE_KEY)
            .agg(F.count("*").alias("n"), F.sum(LABEL).alias("rates"))
        )
        n_rows, rate_sum = F.sum("n"), F.sum("rates")
        self.overall_rate = self._routes.agg(rate_sum / n_rows).first()[0] or 0.0
        self._figures = [
            n_rows.alias("n_rows"),
            (rate_sum / n_rows).alias("mean_rate"),
            (rate_sum - n_rows * self.overall_rate).alias("excess"),
            (n_rows + penalty).alias("weight"),
        ]
        self._carriers = Lookup.of(self._routes.groupBy("carrier").agg(*self._figures))
        self.airports = Lookup.of(self._routes.groupBy("airport").agg(*self._figures))

    def to_airports(self, carriers: DataFrame, value: Column) -> DataFrame:
        """Return each airport's statistics and the ``total`` of a carrier value over its rows."""
        values = self._carriers.narrowed(
            carriers.select("carrier", value.alias("value"))
        )
        return self._pass_along(values, "carrier", "airport")

    def to_carriers(self, airports: DataFrame, value: Column) -> DataFrame:
        """Return each carrier's statistics and the ``total`` of an airport value over its rows."""
        values = self.airports.narrowed(
            airports.select("airport", value.alias("value"))
        )
        return self._pass_along(values, "airport", "carrier")

    def _pass_along(
        self, values: Lookup, source_col: str, target_col: str
    ) -> DataFrame:
        joined = values.join(
            self._routes, [source_col], "inner", spread_by=[target_col]
        )
        total = F.sum(F.col("n") * F.col("value")).alias("total")
        return joined.groupBy(target_col).agg(*self._figures, total)


def _solve_carrier_effects(
    graph: _RouteGraph, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for each carrier's ``effect`` by conjugate gradient, preconditioned with ``weight``.

    ``gap`` is the residual, and ``response`` is the system matrix times the search ``direction``.
    Each iteration materialises one table and collects only five aggregates to the driver.
    """
    effect = F.col("effect")
    residual = F.col("gap")
    weight = F.col("weight")
    direction = F.col("direction")
    matvec = F.col("response")
    total = F.col("total")
    checkpoints = IterationState()
    state = checkpoints.materialize(
        graph.to_carriers(graph.airports.table, F.col("excess") / weight)
        .withColumns({"effect": F.lit(0.0), "gap": F.col("excess") - total})
        .withColumn("direction", residual / weight)
        .drop("total")
    )
    for iteration in range(max_iterations):
        propagated = graph.to_carriers(
            graph.to_airports(state, direction), total / weight
        )
        state = checkpoints.materialize(
            state.join(propagated.select("carrier", "total"), "carrier")
            .withColumn("response", weight * direction - total)
            .drop("total")
        )
        stats = state.agg(
            F.max(F.abs(residual) / weight).alias("worst"),
            F.sum(residual * residual / weight).alias("gap_gap"),
            F.sum(residual * matvec / weight).alias("gap_response"),
            F.sum(matvec * matvec / weight).alias("response_response"),
            F.sum(direction * matvec).alias("curvature"),
        ).first()
        if (stats["worst"] or 0.0) <= tolerance:
            log.info("The effects settled after %d steps", iteration)
            return state
        step_size = stats["gap_gap"] / stats["curvature"]
        sq_norm_decrease = step_size * (
            2 * stats["gap_response"] - step_size * stats["response_response"]
        )
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "gap": residual - step_size * matvec,
            }
        ).withColumn(
            "direction",
            residual / weight + (1 - sq_norm_decrease / stats["gap_gap"]) * direction,
        )
    raise RuntimeError(f"The effects did not settle within {max_iterations} steps")

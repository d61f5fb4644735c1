"""Summaries of numeric columns: descriptive statistics, histograms, correlations and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.quantiles import (
    QUARTILES,
    Values,
    exact_quantiles,
    unpivot_values,
    compute_value_counts,
)
from latewing.sources.tables import create_local_df


def describe(data: Values, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    The input is scanned once; all statistics are derived from its value counts.
    """
    counts = compute_value_counts(data, columns)
    quartiles = exact_quantiles(counts, list(QUARTILES.values()))
    quartiles_df = create_local_df(
        counts.sparkSession,
        [(i, name, *quartiles.get(i, [None] * 3)) for i, name in enumerate(columns)],
        "position int, column_name string, q25 double, q50 double, q75 double",
    )
    padded_counts = counts.unionByName(
        quartiles_df.select("position"), allowMissingColumns=True
    )
    # The median is within one standard deviation of the mean, so centring on it avoids
    # catastrophic cancellation.
    deviation = F.col("value") - F.col("q50")
    n = F.sum("n")
    mean_offset = F.sum(F.col("n") * deviation) / n
    sum_of_squares = (
        F.sum(F.col("n") * deviation * deviation) - n * mean_offset * mean_offset
    )
    return (
        padded_counts.join(F.broadcast(quartiles_df), "position")
        .groupBy("column_name", *QUARTILES)
        .agg(
            F.coalesce(n, F.lit(0)).alias("n"),
            (F.sum(F.col("n") * F.col("value")) / n).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select("column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def compute_histograms(data: Values, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count each column's values in equal-width bins over its own range, keeping empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1 around its
    value, and a column without values gets no bins.
    """
    if isinstance(data, DataFrame):
        values_df = unpivot_values(data, columns).withColumn("n", F.lit(1))
    else:
        values_df = compute_value_counts(data, columns)
    bounds = values_df.groupBy("position").agg(F.min("value"), F.max("value")).collect()
    ranges_df = create_local_df(
        values_df.sparkSession,
        [
            (
                position,
                columns[position],
                *((low, high) if low < high else (low - 0.5, high + 0.5)),
            )
            for position, low, high in sorted(bounds)
        ],
        "position int, column_name string, low double, high double",
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_number = F.col("bin")
    bin_index = F.floor(F.try_divide((F.col("value") - low) * n_bins, width))
    bin_counts_df = (
        values_df.join(F.broadcast(ranges_df), "position")
        .groupBy(
            "position", F.least(bin_index + 1, F.lit(n_bins)).cast("int").alias("bin")
        )
        .agg(F.sum("n").alias("count"))
    )
    return (
        ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
        .join(F.broadcast(bin_counts_df), ["position", "bin"], "left")
        .select(
            "column_name",
            "bin",
            (low + (bin_number - 1) * width / n_bins).alias("lo"),
            (low + bin_number * width / n_bins).alias("hi"),
            F.zeroifnull("count").alias("n"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    ``r`` is null where either column is constant on those rows. ``DataFrame.stat.corr`` would
    count nulls as zeros, and the ``corr`` aggregate raises an error on a constant column.
    """
    column_pairs_df = create_local_df(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a in range(len(columns)) for b in range(a)],
        "a int, b int, column_a string, column_b string",
    )
    x, y = F.col("x"), F.col("y")
    value_pairs_df = (
        df.select(
            F.array(*(F.col(name).cast("double") for name in columns)).alias("cells")
        )
        .select("cells", F.posexplode("cells").alias("a", "x"))
        .select("a", "x", F.posexplode("cells").alias("b", "y"))
        .filter((F.col("b") < F.col("a")) & x.isNotNull() & y.isNotNull())
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations_df = value_pairs_df.groupBy("a", "b").agg(
        F.count("*").alias("n_pairs"), F.when(both_vary, r).alias("r")
    )
    return (
        column_pairs_df.join(F.broadcast(correlations_df), ["a", "b"], "left")
        .fillna(0, subset=["n_pairs"])
        .select("column_a", "column_b", "n_pairs", "r")
    )


def deterministic_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, regardless of partitioning.

    Selects the rows with the smallest hash of ``seed`` and ``id_col``. Rows whose hash is far too
    large to qualify are filtered at the scan, so that tasks do not each send ``size`` candidates.
    """
    row_hash = F.xxhash64(F.lit(seed), id_col)
    # The probability that this fraction of the hash range has under ``size`` rows is below 1e-80.
    fraction = (2 * size + 200) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(row_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(row_hash, id_col).limit(size)

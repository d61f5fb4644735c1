import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewing.operators.quantiles import exact_quantiles, compute_value_counts
from latewing.operators.statistics import (
    compute_correlations,
    describe,
    compute_histograms,
    deterministic_sample,
)
from latewing.sources.tables import create_local_df


def make_numeric_df(spark, **columns):
    return create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(3), 4001
    pdf = pd.DataFrame(
        {
            "heavy_tailed": rng.standard_cauchy(size),
            "mostly_zero": np.where(rng.random(size) < 0.7, 0.0, rng.normal(size=size)),
            "tightly_packed": 1e9 + rng.integers(0, 2000, size) * 2.0**-23,
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10 ** rng.uniform(-320, 300, size),
            "clustered": np.r_[5 + rng.random(size - 2) * 1e-12, 4.999, 5.001],
            "constant": np.full(size, -0.1),
        }
    )
    probabilities = [0, 0.1234, 0.25, 0.5, 0.75, 0.9999, 1]
    actual = exact_quantiles(
        compute_value_counts(spark.createDataFrame(pdf), list(pdf)), probabilities
    )
    for col_index, name in enumerate(pdf):
        expected = np.quantile(pdf[name], probabilities)
        assert actual[col_index] == pytest.approx(expected, rel=1e-15, abs=0)


def test_describe_interpolates_quartiles_per_column(spark):
    df = make_numeric_df(
        spark, a=[1, 2, 3, 4, None], b=[7, None, None, None, None], c=[None] * 5
    )
    a, b, c = sorted(describe(df, df.columns).collect())
    assert a == pytest.approx(("a", 4, 2.5, 1.2909944487, 1, 1.75, 2.5, 3.25, 4))
    assert b == ("b", 1, 7, None, 7, 7, 7, 7, 7)
    assert c == ("c", 0, *[None] * 7)


def test_histograms_keep_empty_bins_and_include_max_in_last_bin(spark):
    df = make_numeric_df(
        spark, spread=[0, 1, 2, 10], constant=[3, 3, None, 3], absent=[None] * 4
    )
    actual = (
        compute_histograms(df, df.columns, 5)
        .toPandas()
        .sort_values("bin")
        .groupby("column_name")
    )
    assert actual["n"].apply(list).to_dict() == {
        "spread": [2, 1, 0, 0, 1],
        "constant": [0, 0, 3, 0, 0],
    }
    assert (actual["lo"].min()["constant"], actual["hi"].max()["constant"]) == (
        2.5,
        3.5,
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = make_numeric_df(
        spark,
        a=[1, 2, None, 4, 7],
        b=[1, 3, 9, 4, None],
        c=[0.1, 0.1, 5, 0.1, 0.1],
        d=[None] * 5,
    )
    actual = {
        row[:2]: row[2:] for row in compute_correlations(df, df.columns).collect()
    }
    assert len(actual) == 6
    assert actual["b", "a"] == pytest.approx((3, 13 / 14))
    assert actual["c", "a"] == (4, None)
    assert actual["d", "a"] == (0, None)


def test_correlations_are_numerically_stable_with_large_offset(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(5).normal(size=(500, 2)).cumsum(axis=1),
        columns=["a", "b"],
    )
    (actual,) = compute_correlations(
        spark.createDataFrame(pdf + 1e6), ["a", "b"]
    ).collect()
    assert actual.r == pytest.approx(pdf["a"].corr(pdf["b"]), abs=1e-9)


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000)

    def sample_ids(source_df, seed=42):
        return {
            row.id
            for row in deterministic_sample(source_df, "id", 3000, seed).collect()
        }

    sample = sample_ids(df)
    smallest_hashes_df = df.orderBy(F.xxhash64(F.lit(42), "id")).limit(3000)
    assert (
        sample
        == sample_ids(df.repartition(3))
        == {row.id for row in smallest_hashes_df.collect()}
    )
    assert len(sample & sample_ids(df, seed=1)) < 300
    assert np.bincount([n // 25_000 for n in sample]) == pytest.approx(
        [750] * 4, abs=100
    )
    assert sample_ids(spark.range(10)) == set(range(10))

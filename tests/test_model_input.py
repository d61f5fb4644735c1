import pytest

from latewing.operators import lookup
from latewing.operators.encoding import CategoryCodes
from latewing.operators.lookup import Lookup
from latewing.operators.splitting import YearSplit, choose_split, compute_year_coverage
from latewing.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan


def make_coverage_df(spark, months_per_year):
    months = [
        (year, month + 1)
        for year, count in months_per_year.items()
        for month in range(count)
    ]
    return compute_year_coverage(
        create_local_df(spark, months * 2, "year int, month int")
    )


def test_split_allows_non_consecutive_full_years(spark):
    split = choose_split(
        make_coverage_df(
            spark, {2014: 12, 2015: 12, 2016: 11, 2017: 12, 2019: 12, 2020: 2}
        )
    )
    assert split == YearSplit((2014, 2015), (2017, 2019), n_train=48, n_test=48)


def test_too_few_full_years_raises_error_listing_them(spark):
    with pytest.raises(ValueError, match=r"\[2014, 2016\]"):
        choose_split(make_coverage_df(spark, {2014: 12, 2015: 11, 2016: 12}))


def make_routes_df(spark, carriers):
    return create_local_df(
        spark,
        [(carrier, "A") for carrier in carriers],
        "carrier string, airport string",
    )


def test_encoding_uses_code_point_order_and_minus_one_for_unseen_values(spark):
    codes = CategoryCodes.learn(
        make_routes_df(spark, ["UA", "aa", "", " UA", "UA", None])
    )
    encoded_df = codes.encode(
        make_routes_df(spark, ["", " UA", "UA", "aa", "ZZ", None])
    )
    actual = {row.carrier: row.carrier_enc for row in encoded_df.collect()}
    assert actual == {"": 0, " UA": 1, "UA": 2, "aa": 3, "ZZ": -1, None: -1}


def test_encoding_beyond_single_task_and_broadcast_limits(spark, as_if_large):
    df = make_routes_df(spark, [f"{i:03}" for i in range(400)])
    encoded_df = CategoryCodes.learn(df).encode(df)
    assert_same_rows(encoded_df.collect(), [(f"{i:03}", "A", i, 0) for i in range(400)])


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch):
    fact_df = spark.range(50).selectExpr("id", "string(id % 2) AS key")
    name_lookup = Lookup.of(
        create_local_df(spark, [("1", "x" * 5000)], "key string, name string")
    )
    assert name_lookup.max_bytes > 5000
    broadcast_df = name_lookup.join(fact_df, ["key"], "left", spread_by=["id"])
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 5000)
    salted_df = name_lookup.join(fact_df, ["key"], "left", spread_by=["id"])
    assert "_salt" in get_executed_plan(salted_df) and "_salt" not in get_executed_plan(
        broadcast_df
    )
    assert_same_rows(salted_df.collect(), broadcast_df.collect())

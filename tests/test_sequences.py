import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from latewing.operators import sequences
from latewing.operators.sequences import Sequences
from latewing.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan

SCHEMA = "id bigint, site string, label string, counts boolean"


@pytest.fixture(scope="module")
def records():
    """Return rows with two skewed groups (one with a null key) and long runs of ``counts=False``."""
    choice = random.Random(1).choice
    sites = ["hub"] * 4 + [None] * 3 + ["", "Hub", "é"]
    labels = [None, "", " a", "a", "B", "\uffff", "\U0001f600"]
    rows = [(row_id, choice(sites), choice(labels)) for row_id in range(900)]
    return [(*row, row[2] not in ("a", "B", None) or row[0] % 41 == 0) for row in rows]


def sort_and_group(records, group_cols):
    def group_key(record):
        return (record[1] is None, record[1]) if group_cols else ()

    sorted_records = sorted(
        records, key=lambda r: (group_key(r), r[2] is None, r[2], r[0])
    )
    return [list(group_rows) for _, group_rows in groupby(sorted_records, group_key)]


def earlier_ids(earlier):
    return {f"back{offset}": row["id"] for offset, row in enumerate(earlier, start=1)}


BOUNDARY_VARIANTS = {
    "as planned": lambda boundaries: boundaries,
    "none": lambda boundaries: (),
    "with empty blocks": lambda boundaries: tuple(
        b for b in boundaries[::3] for _ in range(3)
    ),
}


@pytest.fixture(
    params=[(g, v) for g in ([], ["site"]) for v in BOUNDARY_VARIANTS], ids=str
)
def planned(request, spark, records, as_if_large):
    group_cols, variant = request.param
    plan = Sequences.plan(
        create_local_df(spark, records, SCHEMA), group_cols, ["label", "id"]
    )
    assert len(plan.cuts) > 8
    return replace(plan, cuts=BOUNDARY_VARIANTS[variant](plan.cuts))


def test_row_numbers_match_sort_order(planned, records):
    expected = [
        (record[0], row_number)
        for group_rows in sort_and_group(records, planned.group)
        for row_number, record in enumerate(group_rows, start=1)
    ]
    assert_same_rows(
        planned.numbered("place").select("id", "place").collect(), expected
    )


@pytest.mark.parametrize("all_count", [True, False])
def test_lag_values_match_sequential_reference(planned, records, all_count):
    expected = []
    for group_rows in sort_and_group(records, planned.group):
        previous_ids = [None] * 3
        for row_id, _, _, is_counted in group_rows:
            expected.append((row_id, *previous_ids))
            if is_counted or all_count:
                previous_ids = [row_id, *previous_ids[:2]]
    actual_df = planned.look_back(
        ["id"], 3, earlier_ids, counted=None if all_count else F.col("counts")
    )
    assert actual_df.columns == [*planned.rows.columns, "back1", "back2", "back3"]
    assert_same_rows(
        actual_df.select("id", "back1", "back2", "back3").collect(), expected
    )


def test_only_skewed_group_is_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_BLOCK_ROWS", 100)
    df = spark.range(90_000).withColumn("site", F.expr("if(id % 3 = 0, -1, id % 1000)"))
    plan = Sequences.plan(df, ["site"], ["id"])
    assert df.filter(plan.is_cut).select("site").distinct().collect() == [(-1,)]
    max_block_rows = (
        plan._placed(df)
        .groupBy("site", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_rows < 90_000 / 10


def test_ungrouped_sequence_avoids_single_partition(spark):
    plan = Sequences.plan(spark.range(100_000), [], ["id"])
    numbered_df = plan.numbered("place")
    assert "hashpartitioning(_block" in get_executed_plan(numbered_df)
    assert numbered_df.filter(F.col("place") != F.col("id") + 1).isEmpty()

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewing.llm import queries
from latewing.llm.mixing import Curriculum, SourceQueues, allocate_capped_budget
from latewing.sources.tables import create_local_df
from tests.llm.support import lowercase_words, random_text, with_conflicting_columns


def make_source_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, text string")
    )


def test_budget_above_cap_is_redistributed():
    weights = np.array([5.0, 2.0, 1.0, 0.0])
    assert allocate_capped_budget(
        weights, np.array([10, 50, 900, 900.0]), 100
    ) == pytest.approx([10, 50, 40, 0])
    assert allocate_capped_budget(
        weights, np.array([1, 1, 1, 1.0]), 100
    ) == pytest.approx([1, 1, 1, 0])


def test_query_meets_each_target_within_half_a_document(spark, small_dir, documents):
    actual = (
        queries.source_mix(spark, small_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert actual["size"].to_dict() == {
        doc_id: len(lowercase_words(doc["text"])) for doc_id, doc in documents.items()
    }
    assert set(actual["taken"] / actual["size"]) == {0, 1, 2}
    source_stats = actual.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        taken=("taken", "sum"),
        target=("target", "max"),
    )
    assert (actual["source_size"] == actual["source"].map(source_stats["size"])).all()
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["longest"] / 2
    ).all()
    assert source_stats["target"].sum() == pytest.approx(
        1.5 * source_stats["size"].sum()
    )
    weights = np.resize([5, 2, 1], len(source_stats))
    target_per_weight = (source_stats["target"] / weights).max()
    assert list(source_stats["target"]) == pytest.approx(
        list(np.minimum(target_per_weight * weights, 2 * source_stats["size"]))
    )


def test_query_reports_duplicate_and_null_id_rows_separately(spark, tmp_path):
    rows = [(1, "a", "the same")] * 4 + [(None, "a", "no id"), (None, "a", "nor here")]
    make_source_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == {1: 4, None: 2}
    assert sorted(row.taken for row in actual) == [2, 2, 2, 4, 4, 4]


def test_mix_follows_curriculum_weights(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    queues = SourceQueues(df, size=F.lit(10))
    knots = [0, 0.25, 1]
    weights_by_source = {"0": [0.8, 0.2, 0.2], "1": [0.2, 0.8, 0.2], "2": [0, 0, 0.6]}
    plan = queues.plan(
        Curriculum(weights_by_source, knots), budget=30_000, max_passes=2
    )
    mixed = queues.mix(plan).toPandas()

    assert mixed["position"].is_monotonic_increasing
    assert mixed["position"].to_numpy() == pytest.approx(
        10 * np.arange(3000) + 5, abs=15
    )
    progress = (np.arange(3000) + 0.5) / 3000
    for source, weights in weights_by_source.items():
        expected_counts = np.interp(progress, knots, weights).cumsum()
        assert (mixed["source"] == source).cumsum().to_numpy() == pytest.approx(
            expected_counts, abs=2
        )
    assert mixed.query("source == '1'")["epoch"].tolist() == [0] * 1000 + [1] * 500

    repartitioned_queues = SourceQueues(df.repartition(5), size=F.lit(10))
    assert repartitioned_queues.mix(plan).toPandas().equals(mixed)


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, None, "no source here"),
        (None, "é", "no id"),
        (2, "é", None),
        (3, "Z", "twice the same"),
        (3, "Z", "twice the same"),
        (4, "blank", " "),
        (5, "long", random_text(0, 50_000)),
        (6, "unnamed", "left out"),
    ]
    queues = SourceQueues(make_source_df(spark, rows))
    assert list(queues.sizes.items()) == [
        ("Z", 6),
        ("blank", 0),
        ("long", 50_000),
        ("unnamed", 2),
        ("é", 2),
        (None, 3),
    ]
    curriculum = Curriculum(
        {name: [1, 1] for name in queues.sizes if name != "unnamed"}
    )
    mixed = queues.mix(queues.plan(curriculum, budget=1e9, max_passes=2)).collect()
    assert Counter(row.doc_id for row in mixed) == {1: 2, None: 2, 2: 2, 3: 4, 5: 2}
    assert {(row["size"], row["row"], row["a.b"]) for row in mixed} == {("theirs",) * 3}


def test_empty_corpus_returns_empty_mix(spark):
    queues = SourceQueues(make_source_df(spark, []))
    assert queues.mix(queries.build_default_mix_plan(queues)).count() == 0


@pytest.mark.parametrize(
    "weights, knots", [([1, -1], [0, 1]), ([1], [0, 1]), ([1, 1], [0, 2])]
)
def test_rejects_invalid_curriculum(weights, knots):
    with pytest.raises(ValueError):
        Curriculum({"a": weights}, knots)

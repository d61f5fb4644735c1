"""Check that results are unchanged when every input task fails midway through its first attempt."""

import pytest
from latewing.plans.features import build_model_input, write_model_input
from latewing.queries.modelling import MODEL_INPUT_SQL
from latewing.sources.tables import read_arrivals
from tests.support import assert_matches_sql, inject_task_failures


def test_model_input_is_unaffected_by_task_retries(
    spark, damaged_dir, tmp_path, as_if_large
):
    model_input = build_model_input(
        inject_task_failures(read_arrivals(spark, damaged_dir))
    )
    assert_matches_sql(
        write_model_input(model_input, str(tmp_path)).rows, damaged_dir, MODEL_INPUT_SQL
    )

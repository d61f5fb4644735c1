"""Check how many times the large jobs scan their input."""

import pytest

from latewing.operators.cleaning import prepare_panel
from latewing.plans import exploration
from latewing.plans.features import write_feature_table
from latewing.queries.modelling import retrain_and_promote
from latewing.queries.panels import TEMPORAL_PANEL_SQL
from latewing.sources.tables import read_arrivals, read_table
from tests.support import assert_matches_sql


@pytest.fixture
def counted(spark, damaged_dir):
    """Return the history as a single-partition DataFrame and an accumulator counting its scans."""
    history_df = read_arrivals(spark, damaged_dir).coalesce(1)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return history_df.mapInArrow(count_scan, history_df.schema), scan_count


def test_feature_table_scans_skewed_input_four_times(
    counted, damaged_dir, tmp_path, as_if_large
):
    history_df, scan_count = counted
    features_df = write_feature_table(prepare_panel(history_df), str(tmp_path))
    assert scan_count.value == 4
    assert_matches_sql(features_df, damaged_dir, TEMPORAL_PANEL_SQL)


def test_exploration_scans_input_at_most_twelve_times(
    spark, counted, tmp_path, monkeypatch
):
    history_df, scan_count = counted
    monkeypatch.setattr(exploration, "read_reports", lambda *_: history_df)
    exploration.write_exploration_reports(spark, "", str(tmp_path))
    assert scan_count.value <= 12 and len(list(tmp_path.iterdir())) == 24

"""Build and write the feature table and model input from reports, logging row counts."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from latewing.models.dataset import MODEL_COLUMNS, ModelInput
from latewing.operators.cleaning import audit_cutoff, to_dated_reports, prepare_panel
from latewing.operators.history import DEFAULT_TIE_BREAK, build_feature_table
from latewing.schema import CUTOFF
from latewing.sources.storage import materialize
from latewing.sources.stored import write_table

log = logging.getLogger(__name__)


def prepare_audited_panel(reports: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Prepare the panel, then log and validate the effect of the cutoff on the reports."""
    panel = prepare_panel(reports, cutoff)
    audit_cutoff(to_dated_reports(reports), panel, cutoff)
    return panel


def write_feature_table(
    panel: DataFrame, output: str, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Write the panel's complete rows with their history features to ``<output>/features``."""
    n_rows = panel.count()
    features_df = write_table(
        build_feature_table(panel, tie_break, n_rows), f"{output}/features"
    )
    n_columns = len(features_df.columns)
    log.info("With incomplete rows: %d rows of %d columns", n_rows, n_columns)
    log.info("Without them: %d rows of %d columns", features_df.count(), n_columns)
    return features_df


def build_modelling_features(
    reports: DataFrame,
    cutoff: date | None = CUTOFF,
    identifiers: Sequence[str] = DEFAULT_TIE_BREAK,
) -> DataFrame:
    """Build and materialize only the feature table columns that the models need."""
    panel = prepare_panel(reports, cutoff)
    required = [*identifiers, *MODEL_COLUMNS]
    unused = [name for name in panel.columns if name not in (*required, "flight_date")]
    return materialize(
        build_feature_table(panel, identifiers, without=unused).select(required)
    )


def build_model_input(reports: DataFrame, cutoff: date = CUTOFF) -> ModelInput:
    """Build the split and encoded model input from a raw history that has a ``row_id`` column."""
    return ModelInput.build(build_modelling_features(reports, cutoff))


def write_model_input(data: ModelInput, output: str) -> ModelInput:
    """Write ``<output>/model_input``, partitioned into train and test, and ``<output>/codes``."""
    write_table(data.codes.table, f"{output}/codes")
    return replace(
        data, rows=write_table(data.rows, f"{output}/model_input", ["split"])
    )

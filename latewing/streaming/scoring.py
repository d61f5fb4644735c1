"""Score incoming reports to measure how far their delay rates deviate from the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.functions.measures import traffic_interactions
from latewing.models.dataset import MODEL_COLUMNS
from latewing.models.store import SavedModel
from latewing.operators.cleaning import prepare_panel
from latewing.operators.stretches import AIRPORT_MEANS, ROUTE_LAGS
from latewing.plans.scoring import score
from latewing.schema import LAG_FEATURES, ROLLING_FEATURES
from latewing.sources.storage import materialize
from latewing.sources.stored import StoredTable, read_stored_table
from latewing.streaming.runner import start


def start_scoring(
    saved: SavedModel,
    history: DataFrame,
    feed: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one score per valid report to ``<output>/scores``, deduplicating redeliveries.

    Lags and rolling means come from a snapshot of ``history`` taken on the first run. Streamed
    reports are never added to it, so scores do not depend on arrival order.
    """
    stored_history = StoredHistory(history, output)
    score_table = StoredTable(feed.sparkSession, f"{output}/scores")
    prepared_df = prepare_panel(feed, cutoff=None).dropna()
    available_columns = [name for name in MODEL_COLUMNS if name in prepared_df.columns]
    reports = prepared_df.select(
        "report_id", "flight_date", *available_columns
    ).dropDuplicates(["report_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = stored_history.features_for(batch_df)
        scored_df = score(
            saved, features_df, ["report_id", "flight_date", "carrier", "airport"]
        )
        score_table.append(scored_df, batch_id)

    return start("scoring", reports, score_batch, output, interval)


def read_report_scores(spark: SparkSession, output: str) -> DataFrame:
    return read_stored_table(spark, f"{output}/scores")


class StoredHistory:
    """A snapshot of the history columns used by window features, sorted by route and by airport."""

    def __init__(self, history: DataFrame, output: str):
        panel = prepare_panel(history, cutoff=None)
        self._packed = {}
        for name, feature_spec in (
            ("route_history", ROUTE_LAGS),
            ("airport_history", AIRPORT_MEANS),
        ):
            table = StoredTable(history.sparkSession, f"{output}/{name}")
            if not table.exists():
                table.replace(feature_spec.pack(panel))
            self._packed[feature_spec] = table.read(), table.read().count()

    def features_for(self, reports: DataFrame) -> DataFrame:
        """Add history features to prepared reports, dropping those without enough prior history."""
        for feature_spec, (packed_df, packed_count) in self._packed.items():
            reports = feature_spec.look_back(
                packed_df, packed_count, materialize(reports)
            )
        # Materialize first: encoding may read the features twice, and a filter would recompute them.
        features_df = materialize(reports).withColumns(traffic_interactions())
        return features_df.dropna(subset=[*LAG_FEATURES, *ROLLING_FEATURES])

"""Sources and query startup shared by all streaming jobs.

Each query checkpoints to ``<output>/progress/<name>`` and resumes from there. Spark replays the
last micro-batch after a failure, so every batch handler must be idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from latewing.operators.precedence import DeduplicationRule
from latewing.schema import to_ddl
from latewing.sources.storage import scratch_scope
from latewing.sources.tables import TABLE_TYPES, nan_to_null

_FILE_SOURCE_OPTIONS = {
    # By default, Spark skips files modified more than a week before the newest file.
    "maxFileAge": "36500d",
    # Without this, a name like "export[1].csv" makes Spark read the batch's other files twice.
    "recursiveFileLookup": "true",
}


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the report feed as a stream from a folder of Parquet files."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_TYPES["report_feed"])
    )
    return nan_to_null(reader.parquet(input_dir))


def latest_batch_rule(key: Sequence[str]) -> DeduplicationRule:
    """Return a rule that deduplicates streaming results, keeping the highest ``batch`` per key."""
    return DeduplicationRule(key, order=("batch",))


def start(
    name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or if None, processes the backlog and stops."""

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/progress/{name}")
        .trigger(**trigger)
        .start()
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**_FILE_SOURCE_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

"""Read a folder of CSV exports that differ in column order and may contain malformed lines.

Spark's CSV reader applies one column order to all files and cannot distinguish a truncated line
from one with empty trailing fields. The files are therefore read as text, which still splits large
files across tasks, and each line is mapped to the declared report schema using its file's header.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from latewing.functions import csv_fields
from latewing.operators.lookup import Lookup
from latewing.schema import NUMERIC_COLUMNS, REPORT_COLUMNS, REPORT_TYPES
from latewing.session import configured, ship_package
from latewing.sources.storage import SharedPath, create_scratch_folder, scratch_scope

CSV_SUFFIX = ".csv"

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Sort key that orders lines by file name, then by position within the file.
LINE_ORDER = ("file_name", "split_start", "line_id")

# Spark skips file names that start with _ or ., and Hadoop cannot open names containing a colon.
_UNSUPPORTED_NAME_GLOB = "{_*.csv,.*.csv,.csv,*:*.csv}"
_UNSUPPORTED_NAME_PATTERN = "^[_.]|:"
_COPY_PREFIX = "copy-"

# Parsing costs far more per byte than scanning, so the file open cost is set below Spark's default.
_OPEN_COST_BYTES = 64 << 10
_TASKS_PER_CORE = 2


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file in the folder, including hidden and empty files."""
    return SharedPath(spark, folder).file_names()


def require_csv_files(spark: SparkSession, folder: str) -> None:
    if not SharedPath(spark, folder).holds(f"*{CSV_SUFFIX}"):
        raise FileNotFoundError(f"The folder {folder} holds no *{CSV_SUFFIX} file")


def stage_unsupported_files(spark: SparkSession, folder: str, staging_dir: str) -> None:
    """Copy CSV files whose names Spark cannot read to ``staging_dir``, once each, on executors."""
    source = SharedPath(spark, folder)
    target = SharedPath(spark, staging_dir)
    target.make_folder()
    if source.holds(_UNSUPPORTED_NAME_GLOB):
        ship_package(spark)
        name = F.col("file_name")
        is_unsupported = name.rlike(_UNSUPPORTED_NAME_PATTERN) & name.endswith(
            CSV_SUFFIX
        )
        with scratch_scope():
            files = source.file_names().filter(is_unsupported)
            files = files.repartition(spark.sparkContext.defaultParallelism)
            files.mapInArrow(
                partial(_copy_files, source.uri(), target.uri()), files.schema
            ).count()


def read_lines(
    spark: SparkSession,
    folder: str,
    staging_dir: str | None = None,
    stream_reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read the non-empty lines of the folder's CSV files, with their file name and split offset.

    Subfolders are excluded. ``staging_dir`` is the target of ``stage_unsupported_files``; if it is
    omitted, this call stages files with unsupported names in a scratch folder.
    """
    if staging_dir is None:
        stage_unsupported_files(
            spark, folder, staging_dir := create_scratch_folder(spark)
        )
    original_name = _percent_decode(F.substr("file_name", F.lit(len(_COPY_PREFIX) + 1)))
    staged_df = _read_folder_lines(spark, staging_dir, stream_reader).withColumn(
        "file_name", original_name
    )
    return _read_folder_lines(spark, folder, stream_reader).union(staged_df)


@contextmanager
def parsed_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield each line with a ``status`` and either its typed values or a rejection ``reason``.

    The first pass finds the headers and the second parses the lines during the scan. Write the
    result inside the ``with`` block, so that both passes partition the files identically and
    generate the same line IDs.
    """
    spark = lines.sparkSession
    partition_conf = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    with configured(spark, partition_conf):
        indexed_df = lines.withColumn("line_id", F.monotonically_increasing_id())
        layouts = Lookup.of(_infer_file_layouts(indexed_df))
        yield _cast_fields(
            layouts.join(indexed_df, ["file_name"], "inner", spread_by=["line_id"])
        )


def _copy_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_dir), (target_fs, target_dir) = map(
        fs.FileSystem.from_uri, (source, target)
    )
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            staged_path = f"{target_dir}/{_COPY_PREFIX}{name.replace('%', '%25').replace(':', '%3A')}"
            if not target_fs.get_file_info(staged_path).is_file:
                temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
                fs.copy_files(f"{source_dir}/{name}", temp_path, source_fs, target_fs)
                target_fs.move(temp_path, staged_path)
        yield batch


def _read_folder_lines(
    spark: SparkSession, folder: str, reader: DataStreamReader | None
) -> DataFrame:
    # Recursive file lookup disables partition discovery on subfolders.
    text_df = (reader or spark.read).text(
        folder, lineSep="\n", pathGlobFilter=f"*{CSV_SUFFIX}", recursiveFileLookup=True
    )
    path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    is_direct_child = (
        F.regexp_count(path, F.lit("/")) == SharedPath(spark, folder).depth() + 1
    )
    name = _percent_decode(F.col("_metadata.file_name"))
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    readable_df = text_df.filter(~F.col("_metadata.file_name").contains(":"))
    return readable_df.filter(is_direct_child & ~value.isin("", "\r")).select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        line.alias("line"),
    )


def _percent_decode(name: Column) -> Column:
    """Decode percent-encoding as in a URI, where a plus sign is a literal and not a space."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header line ID, column count and the index of each report column."""
    headers = lines.groupBy("file_name").agg(
        F.min(F.struct("split_start", "line_id", "line")).alias("header")
    )
    column_names = F.transform(
        csv_fields.split_fields(F.col("header.line")), csv_fields.unquote
    )
    return headers.withColumn("names", column_names).selectExpr(
        "file_name",
        "header.line_id AS header_id",
        "size(names) AS n_columns",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in REPORT_COLUMNS
        ),
    )


def _cast_fields(lines: DataFrame) -> DataFrame:
    """Cast fields as one array per type, since 21 separate casts are too large to JIT-compile."""
    parsed_df, typed_columns = (
        lines.withColumn("fields", csv_fields.split_fields(F.col("line"))),
        {},
    )
    for dtype in dict.fromkeys(REPORT_TYPES.values()):
        names = [name for name in REPORT_COLUMNS if REPORT_TYPES[name] == dtype]
        raw_fields = F.array(*(F.expr(f"get(fields, {name}_at)") for name in names))
        parsed_df = parsed_df.withColumn(f"{dtype}_fields", raw_fields).withColumn(
            f"{dtype}_values", csv_fields.cast_fields(F.col(f"{dtype}_fields"), dtype)
        )
        typed_columns |= {
            name: F.expr(f"{dtype}_values[{index}]") for index, name in enumerate(names)
        }

    is_header = F.col("line_id") == F.col("header_id")
    is_rejected = F.isnotnull("reason")
    status = F.when(is_header, HEADER).when(is_rejected, REJECTED).otherwise(ACCEPTED)
    return parsed_df.withColumn(
        "reason", F.when(~is_header, _rejection_reason())
    ).select(
        *LINE_ORDER,
        *(typed_columns[name].alias(name) for name in REPORT_COLUMNS),
        F.size("fields").alias("n_fields"),
        "reason",
        F.when(is_header | is_rejected, F.col("line")).alias("line"),
        status.alias("status"),
    )


def _rejection_reason() -> Column:
    invalid_flags = F.zip_with(
        F.concat("int_fields", "double_fields"),
        F.concat("int_values", "double_values"),
        lambda field, value: value.isNull() & csv_fields.has_value(field),
    )
    error_messages = F.lit([f"invalid {name}" for name in NUMERIC_COLUMNS])
    return (
        F.when(csv_fields.has_unclosed_quote(F.col("fields")), "open quote")
        .when(F.size("fields") < F.col("n_columns"), "too few fields")
        .when(F.size("fields") > F.col("n_columns"), "too many fields")
        .otherwise(
            F.get(error_messages, F.array_position(invalid_flags, True).cast("int") - 1)
        )
    )

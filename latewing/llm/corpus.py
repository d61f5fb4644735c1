"""Corpus loading and the document conventions shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate ids
and rows are allowed. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
"""

import os
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.operators.lookup import Lookup
from latewing.sources.storage import SharedPath
from latewing.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Minimum number of line breaks between two words that ends each type of unit.
LINE_BREAKS = {"line": 1, "paragraph": 2}

_SMALL_TABLE_BYTES = 256 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. A small corpus with few files is repartitioned to avoid idle cores."""
    path = table_path(data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    documents = spark.read.parquet(path)
    has_few_files = 2 * len(documents.inputFiles()) < parallelism
    if has_few_files and SharedPath(spark, path).n_bytes() < _SMALL_TABLE_BYTES:
        return documents.repartition(parallelism)
    return documents


def with_row_position(df: DataFrame) -> DataFrame:
    """Add ``place``, the zero-based index of each row in the Parquet table that ``df`` reads.

    A sorted table is ordered by file name, but a scan does not preserve that order. ``place`` is
    null if ``df`` is not read directly from such files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("place", F.lit(None).cast("long"))
    indexed_df = df.select(metadata["file_path"], metadata["row_index"], F.struct("*"))
    indexed_df = indexed_df.toDF("file", "index", "row")
    file_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offset_lookup = Lookup.of(
        indexed_df.groupBy("file").count().withColumn("before", file_offset)
    )
    row_with_position = F.col("row").withField(
        "place", F.col("before") + F.col("index")
    )
    joined_df = offset_lookup.join(indexed_df, ["file"], "inner", spread_by=["index"])
    return joined_df.select(row_with_position.alias("row")).select("row.*")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by id (nulls last), then text hash.

    It is never null, so it is safe as a join key. Only rows with equal id and text share a key.
    """
    key = F.struct(F.isnull("doc_id"), F.zeroifnull("doc_id"), F.xxhash64("text"))
    return key.cast("struct<unnamed: boolean, id: bigint, text_hash: bigint>")


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key``."""
    return F.when(~key["unnamed"], key["id"])


def deterministic_rand(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def is_held_out(n_folds: int) -> Column:
    """Return true for ids in one of ``n_folds`` stable hash folds. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(1)

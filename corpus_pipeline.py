"""Corpus preprocessing pipeline: raw documents to token ids in training order.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including any extra ones, and all return empty output for empty
input. The first stage drops null texts and texts without letters, and the second drops duplicate
rows. When run on its own, a stage handles such rows as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    unique_column_name,
    with_row_position,
)
from latewing.llm.languages import fit_language_identifier
from latewing.llm.mixing import SourceQueues
from latewing.llm.pieces import encode_documents
from latewing.llm.queries import PIECE_MODEL, build_default_mix_plan
from latewing.llm.repeats import deduplicate_substrings
from latewing.llm.shuffles import settle
from latewing.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier, drop rejected documents, and set ``lang`` to the prediction."""
    prediction = fit_language_identifier(docs).identify("text")
    predictions_df = docs.select(
        F.struct("*").alias("row"), prediction.alias("verdict")
    )
    relabelled_row = F.col("row").withField("lang", F.col("verdict.lang_pred"))
    return (
        predictions_df.filter(~F.col("verdict.rejected"))
        .select(relabelled_row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that become empty as a result."""
    spans_col = unique_column_name(docs, "removed")
    deduped_df = deduplicate_substrings(docs, spans_as=spans_col).filter(
        (F.size(spans_col) == 0) | (F.col("text") != "")
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).drop(
        spans_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents using the default mix plan, and sort them for training."""
    queues = SourceQueues(docs)
    temp_cols = [
        unique_column_name(docs, "epoch"),
        unique_column_name(docs, "position"),
    ]
    return queues.mix(build_default_mix_plan(queues), *temp_cols).drop(*temp_cols)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece; ``place`` is its index in the stored training order."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return encode_documents(
        with_row_position(docs), model_path, keep=["doc_id", "place"]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

"""Predefined queries that apply each operator to a whole table in a data directory."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm.corpus import is_held_out, read_documents, resolve_tokenizer_path
from latewing.llm.languages import fit_language_identifier
from latewing.llm.licences import fit_licence_classifier, scan_licences
from latewing.llm.mixing import Curriculum, SourceQueues, word_count
from latewing.llm.neighbours import PartitionIndex
from latewing.llm.pieces import encode_documents
from latewing.llm.pitman_yor import fit_pitman_yor
from latewing.llm.repeats import deduplicate_substrings
from latewing.llm.shuffles import settle
from latewing.llm.simhash import find_near_duplicate_groups
from latewing.llm.token_files import read_token_files, write_token_files
from latewing.sources.storage import create_scratch_folder
from latewing.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

# Weights at the start and the end of training, with means of 5, 2 and 1.
_WEIGHT_RAMPS = ((2.5, 7.5), (2.0, 2.0), (1.5, 0.5))
_BUDGET_RATIO = 1.5
_MAX_EPOCHS = 2


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    documents = read_documents(spark, data_dir)
    write_token_files(
        documents, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_default_mix_plan(queues: SourceQueues) -> DataFrame:
    """Plan to sample 150% of the corpus in at most two epochs, ramping up high-weight sources.

    Sources are assigned mean weights of 5, 2 and 1, cycling in name order.
    """
    curriculum = Curriculum(dict(zip(queues.sizes, cycle(_WEIGHT_RAMPS))))
    return queues.plan(
        curriculum, _BUDGET_RATIO * sum(queues.sizes.values()), _MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with the default plan, and report each document's usage and first position.

    Every input row is reported separately, even if its id is null or duplicated.
    """
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = settle(doc_sizes.withColumn("serial", F.monotonically_increasing_id()))
    queues = SourceQueues(doc_sizes, F.col("size"))
    plan = build_default_mix_plan(queues)
    usage = settle(queues.mix(plan)).unionByName(doc_sizes, allowMissingColumns=True)
    per_document = usage.groupBy(
        "serial", "doc_id", F.col("source").alias("origin"), "size"
    ).agg(
        F.count("position").alias("n_uses"), F.min("position").alias("first_position")
    )
    return per_document.join(
        F.broadcast(plan), F.col("origin").eqNullSafe(F.col("source"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("n_uses")).alias("taken"),
        "source",
        "first_position",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licence families and the matching paragraphs."""
    documents = read_documents(spark, data_dir)
    scanned = scan_licences(documents, fit_licence_classifier(documents))
    return scanned.select("doc_id", "licences", "findings")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the corpus."""
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out(3))
    identifier = fit_language_identifier(documents.filter(~F.col("held_out")))
    predictions = documents.select(
        "doc_id", "held_out", identifier.identify("text").alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    index = PartitionIndex.build(embeddings)
    return index.search(queries, k=5, n_probes=index.probes_for(queries, k=5))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from the documents, and report the removed spans."""
    deduplicated = deduplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.withColumn("n_removed_chars", n_removed)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model, and check whether it round-trips."""
    return encode_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on four fifths of the corpus."""
    documents = read_documents(spark, data_dir)
    model = fit_pitman_yor(documents.filter(~is_held_out(5)))
    return model.score(documents).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )

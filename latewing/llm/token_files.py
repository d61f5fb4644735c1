"""Write token ids to Arrow IPC stream files as fixed-length sequences for training.

Documents are tokenised, terminated with an end-of-document (EOD) token and concatenated in
ascending ``doc_id`` order. The token stream is split into files at document boundaries, and each
file is packed into rows with these columns:

``input_ids``       fixed-size list of uint16, or of uint32 for larger vocabularies
``attention_mask``  fixed-size list of bool, false for the padding in a file's last row
``document_end``    fixed-size list of bool, true at EOD tokens (the same id may also occur in text)
``doc_ids``         ids of the documents that end in this row

A ``manifest`` Parquet table in the same directory lists the files and their global offsets.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from latewing.llm.arrays import (
    to_list_array,
    flatten_lists,
    from_utf8,
    coalesce_batches,
    iter_slices,
    to_utf8,
)
from latewing.llm.corpus import sanitize_text
from latewing.llm.shuffles import configure_executors, settle
from latewing.llm.wordwise import SLICE_BYTES, WordwiseEncoder
from latewing.operators.partitioning import get_shuffle_partitions
from latewing.sources.storage import SharedPath

_TOKENS_PER_BATCH = 1 << 20
# Byte-level models map visible Latin-1 bytes to themselves and the rest to code points from 256.
_IS_UNPRINTABLE = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_UNPRINTABLE, 255 + _IS_UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u4")


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenise all documents and write them to a new ``output_dir`` on shared storage.

    A null or empty text yields only the EOD token, ``end_id``. Rows are not deduplicated; ties on
    ``doc_id`` are ordered by text, and null ids sort last. Other columns are ignored. Empty input
    produces an empty manifest. Each file is committed atomically and the manifest is written last,
    so tasks are safe to retry and partial output is never read.
    """
    spark = documents.sparkSession
    if SharedPath(spark, f"{output_dir}/manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    configure_executors(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    uri = SharedPath(spark, output_dir).uri()
    file_stats = settle(
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(F.asc_nulls_last("doc_id"))
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
        .mapInArrow(
            partial(
                _write_partition,
                uri,
                definition,
                end_id,
                sequence_length,
                tokens_per_file,
            ),
            "part int, file string, n_documents long, n_tokens long, n_sequences long",
        )
    )
    _with_cumulative_offsets(file_stats).write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file's document, token and sequence counts and its token and sequence offsets."""
    return spark.read.parquet(f"{input_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``file``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token
    ids, including the EOD token, as little-endian unsigned 32-bit integers.
    """
    configure_executors(spark)
    manifest = read_manifest(spark, input_dir).select("file", "first_token")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_documents, SharedPath(spark, input_dir).uri()),
        "doc_id long, start long, n_tokens long, ids binary, file string",
    )


class TokenFile:
    """Random-access reader for one token file. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_stream(path)
        ) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        ids, mask = (
            self.table[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(), mask

    def joined(self, column: str) -> pa.Array:
        """Flatten a list column into a single array."""
        return pa.concat_arrays(
            [chunk.flatten() for chunk in self.table[column].chunks]
        )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes an array of texts into lists of token ids."""
    if _supports_wordwise_encoding(tokenizer):
        return WordwiseEncoder(partial(_encode_words, tokenizer), b" \n", marks=b".,")
    return partial(_encode_texts, tokenizer)


def _with_cumulative_offsets(file_stats: DataFrame) -> DataFrame:
    """Add global offsets in two stages, so the unpartitioned window only sees one row per task."""
    count_cols = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    partitions = file_stats.groupBy("part").agg(
        *(F.sum(name).alias(name) for name in count_cols.values())
    )
    global_window = Window.orderBy("part")
    partition_window = Window.partitionBy("part").orderBy("file")
    partitions = partitions.select(
        "part",
        *(
            (F.sum(n).over(global_window) - F.col(n)).alias(offset)
            for offset, n in count_cols.items()
        ),
    )
    offsets = {
        offset: F.col(offset) + F.sum(n).over(partition_window) - F.col(n)
        for offset, n in count_cols.items()
    }
    return file_stats.join(partitions, "part").withColumns(offsets).drop("part")


def _write_partition(
    uri: str,
    definition: Broadcast,
    end_id: int,
    sequence_length: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode, vocabulary_size = _get_cached_encoder(definition.value)
    id_dtype = np.uint16 if max(vocabulary_size - 1, end_id) < 1 << 16 else np.uint32
    encoded = (
        pa.record_batch(
            {
                "doc_id": batch["doc_id"][row_slice],
                "ids": encode(batch["text"][row_slice]),
            }
        )
        for batch in batches
        for row_slice in iter_slices(batch["text"], SLICE_BYTES)
    )
    partition_id = TaskContext.get().partitionId()
    for file_index, documents in enumerate(
        coalesce_batches(encoded, 4 * tokens_per_file)
    ):
        filename = f"tokens-{partition_id:06d}-{file_index:06d}.arrows"
        sequences = _pack_sequences(documents, id_dtype(end_id), sequence_length)
        _write_stream(
            f"{uri}/{filename}", sequences, max(_TOKENS_PER_BATCH // sequence_length, 1)
        )
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "file": [filename],
                "n_documents": [len(documents)],
                "n_tokens": [len(documents["ids"].flatten()) + len(documents)],
                "n_sequences": [len(sequences)],
            }
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> tuple[Callable[[pa.Array], pa.Array], int]:
    """Return the encoder and vocabulary size, cached per worker so tasks reuse the word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return make_text_encoder(tokenizer), tokenizer.get_vocab_size()


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether words can be encoded independently. If not, texts must be encoded whole."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[^\s.,]+>", token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words, bypassing the pre-tokenizer for those it would not split (about 3x faster)."""
    is_alphabetic = pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    data, offsets = to_utf8(words.filter(is_alphabetic))
    byte_chars = _BYTE_ALPHABET[data].tobytes().decode("utf-32-le")
    tokenize = tokenizer.model.tokenize
    ids = (
        [token.id for token in tokenize(byte_chars[start:end])]
        for start, end in pairwise(offsets.tolist())
    )
    encoded = pa.concat_arrays(
        [_to_id_list_array(ids), _encode_texts(tokenizer, words.filter(~is_alphabetic))]
    )
    return encoded.take(np.argsort(np.argsort(~is_alphabetic, kind="stable")))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return _to_id_list_array(
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()
    )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    values, offsets = [], [0]
    for ids in id_lists:
        values += ids
        offsets.append(len(values))
    return to_list_array(np.array(values, np.int32), np.array(offsets))


def _pack_sequences(
    documents: pa.RecordBatch, end_id: np.integer, sequence_length: int
) -> pa.Table:
    token_ids, offsets = flatten_lists(documents["ids"])
    end_positions = offsets[1:] + np.arange(len(documents))
    padded_size = (end_positions[-1] // sequence_length + 1) * sequence_length
    attention_mask, is_end = np.zeros((2, padded_size), bool)
    attention_mask[: end_positions[-1] + 1] = is_end[end_positions] = True
    input_ids = np.full(padded_size, end_id)
    input_ids[attention_mask & ~is_end] = token_ids
    columns = {
        "input_ids": input_ids,
        "attention_mask": attention_mask,
        "document_end": is_end,
    }
    doc_ids = to_list_array(
        documents["doc_id"],
        np.searchsorted(end_positions, np.arange(0, padded_size + 1, sequence_length)),
    )
    return pa.table(
        {
            name: pa.FixedSizeListArray.from_arrays(v, sequence_length)
            for name, v in columns.items()
        }
        | {"doc_ids": doc_ids}
    )


def _write_stream(uri: str, sequences: pa.Table, rows_per_batch: int) -> None:
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, rows_per_batch)
    filesystem.move(temp_path, path)


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(f"{uri}/{entry['file']}")
        end_positions = np.flatnonzero(
            token_file.joined("document_end").to_numpy(zero_copy_only=False)
        )
        offsets = np.concatenate([[0], end_positions + 1])
        ids = token_file.joined("input_ids").to_numpy().astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": token_file.joined("doc_ids"),
                "start": entry["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_utf8(ids.view(np.uint8), 4 * offsets).cast(pa.binary()),
                "file": pa.repeat(entry["file"], len(end_positions)),
            }
        )

"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates the uncached words of a batch, indexes them with a suffix array, looks up
every piece in it, and relaxes the resulting edges in position order. Both unigram and BPE models
produce the same ids as the SentencePiece library. The library itself is only used to load the model
and to apply its normalisation rules, if any.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from latewing.llm.arrays import (
    to_list_array,
    by_slices,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    to_utf8,
)
from latewing.llm.corpus import unique_column_name, sanitize_text
from latewing.llm.piece_lattice import (
    UNKNOWN,
    MergeRules,
    build_lattice,
    likeliest_path,
    merge_path,
)
from latewing.llm.shuffles import configure_executors
from latewing.llm.wordwise import SLICE_BYTES, WordwiseEncoder

_Piece = ModelProto.SentencePiece
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_LATTICE_BYTES = 256 << 10


def encode_documents(
    documents: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document with a SentencePiece model, without a shuffle.

    Returns one row per input row with the ``keep`` columns, ``ids``, ``n_tokens`` and
    ``round_trips``. ``round_trips`` is true if decoding the ids reproduces the text. It is false if
    a character is normalised or out of vocabulary, or if the text contains the space marker U+2581.
    Null or empty text yields no ids. Output columns overwrite ``keep`` columns of the same name,
    other columns are ignored, and empty input yields no rows.
    """
    codec = _broadcast_codec(documents.sparkSession, model_file)
    added_fields = StructType.fromDDL(
        "ids array<int>, n_tokens int, round_trips boolean"
    )
    text_col = sanitize_text().alias(unique_column_name(documents, "text"))
    input_df = documents.select(*keep, text_col).drop(*added_fields.names)
    return input_df.mapInArrow(
        partial(_encode_batches, codec),
        StructType([*input_df.schema[:-1], *added_fields]),
    )


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids and null ids produce no text, invalid UTF-8 bytes become U+FFFD, and an
    out-of-range id fails the job.
    """
    codec = _broadcast_codec(SparkSession.active(), model_file)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return F.make_valid_utf8(decode(ids).cast("string"))


class PieceCodec:
    """A vectorized SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        self._falls_back_on_bytes = trainer.byte_fallback
        self._adds_space = normaliser.add_dummy_prefix
        self._has_rules = (
            normaliser.remove_extra_whitespaces or normaliser.precompiled_charsmap
        )
        self._library = SentencePieceProcessor(model_proto=serialized)
        texts = [
            (
                piece.piece.replace(_SPACE_MARKER, " ")
                if piece.type == _Piece.NORMAL
                else ""
            )
            for piece in model.pieces
        ]
        _validate_model(model, texts)
        scores = np.array([piece.score for piece in model.pieces])
        min_score = min(score for score, text in zip(scores, texts) if text)
        self._scores = np.r_[scores, min_score - _UNKNOWN_PENALTY]
        is_bpe = trainer.model_type == TrainerSpec.BPE
        self._merge_rules = MergeRules(texts, scores) if is_bpe else None

        code_points, offsets = to_code_points(pa.array(texts))
        symbol_mask = np.arange(max(map(len, texts))) < np.diff(offsets)[:, None]
        self._symbols = np.zeros(symbol_mask.shape, np.uint32)
        self._symbols[symbol_mask] = code_points + 1
        self._byte_ids = np.array(
            [self._library.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self._surfaces = pa.array(
            [_surface_bytes(piece, trainer.unk_surface) for piece in model.pieces]
        )
        self._separators = (
            b"" if any(" " in text.lstrip(" ") for text in texts) else b" "
        )
        self._marks = b"" if re.search("[a-z][.,]", "\n".join(texts)) else b".,"

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts to lists of ids, caching words across calls."""
        if self._merge_rules:
            find_path = partial(merge_path, stay_apart=self._merge_rules.remembering())
        else:
            find_path = partial(likeliest_path, scores=self._scores)
        encode_words = partial(self._encode_words, find_path)
        encode_in_slices = partial(by_slices, encode_words, n_bytes=_LATTICE_BYTES)
        word_encoder = WordwiseEncoder(encode_in_slices, self._separators, self._marks)
        return lambda texts: word_encoder(self._normalised(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        texts = pc.binary_join(to_list_array(surfaces, offsets), b"")
        if self._adds_space:
            texts = pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
        return pc.if_else(ids.is_null(), None, texts)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._has_rules:
            texts = pa.array(
                map(self._library.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, _SPACE_MARKER, " ")

    def _encode_words(self, find_path: Callable, words: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(words)
        starts, pieces = find_path(
            build_lattice(code_points + 1, offsets, self._symbols)
        )
        piece_offsets = np.searchsorted(starts, offsets)
        is_unknown = pieces == UNKNOWN
        n_ids = np.ones(len(pieces), np.intp)
        if self._falls_back_on_bytes:
            data = to_utf8(words)[0]
            byte_offsets = np.r_[np.flatnonzero(data >> 6 != 2), len(data)]
            n_ids[is_unknown] = np.diff(byte_offsets)[starts[is_unknown]]
            fallback_ids = self._byte_ids[
                data[concat_ranges(byte_offsets[starts[is_unknown]], n_ids[is_unknown])]
            ]
        else:
            n_ids[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            n_ids[piece_offsets[:-1]] = 1
            fallback_ids = self._library.unk_id()
        ids = np.repeat(pieces, n_ids)
        ids[ids == UNKNOWN] = fallback_ids
        return to_list_array(ids, lengths_to_offsets(n_ids)[piece_offsets])


def _surface_bytes(piece: _Piece, unk_surface: str) -> bytes:
    match piece.type:
        case _Piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        case _Piece.UNKNOWN:
            return unk_surface.encode()
        case _Piece.CONTROL:
            return b""
    return piece.piece.replace(_SPACE_MARKER, " ").encode()


def _validate_model(model: ModelProto, texts: list[str]) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and byte-pair models are supported")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(
            "Models that put the space at the end of a piece are not supported"
        )
    if not set("".join(texts)) <= set(texts):
        raise ValueError("Every character of a piece must be a piece itself")


def _broadcast_codec(spark: SparkSession, model_file: str) -> Broadcast:
    configure_executors(spark)
    return spark.sparkContext.broadcast(PieceCodec(Path(model_file).read_bytes()))


def _encode_batches(
    codec: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = codec.value.encoder()
    decode = codec.value.decode
    for batch in batches:
        *passthrough_cols, text_col = batch.schema.names
        for row_slice in iter_slices(batch[text_col], SLICE_BYTES):
            texts = batch[text_col][row_slice]
            ids = encode(texts)
            yield pa.record_batch(
                {
                    **{name: batch[name][row_slice] for name in passthrough_cols},
                    "ids": ids,
                    "n_tokens": ids.value_lengths(),
                    "round_trips": pc.equal(decode(ids), texts.cast(pa.binary())),
                }
            )

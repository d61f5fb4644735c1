from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from latewing.llm import queries
from latewing.llm.corpus import resolve_tokenizer_path
from latewing.llm.piece_lattice import build_suffix_array
from latewing.llm.pieces import PieceCodec, decode_ids, encode_documents
from latewing.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text

PIECE_MODEL_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PIECE_MODEL_PATH)


def as_unigram(serialized):
    """Convert to a unigram model with random scores, no byte fallback and collapsed whitespace."""
    model = ModelProto.FromString(serialized)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece, score in zip(
        model.pieces, np.random.default_rng(0).integers(512, 2048, 32_000)
    ):
        piece.score = -score / 128
    return model.SerializeToString()


@pytest.fixture(
    scope="module", params=[bytes, as_unigram], ids=["byte pairs", "unigram"]
)
def both(request):
    serialized = request.param(Path(PIECE_MODEL_PATH).read_bytes())
    codec = PieceCodec(serialized)
    return codec.encoder(), codec.decode, SentencePieceProcessor(model_proto=serialized)


@given(
    st.lists(st.sampled_from([1, 2, 70_000]), min_size=1, max_size=80),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.uint32), depth)
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("   aaeinthrs.,=-\n1é▁漢𓀀\0") | st.text(), max_size=20))
def test_encode_and_decode_match_sentencepiece(both, texts):
    encode, decode, reference = both
    ids = encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    expected = [
        reference.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]
    assert decode(ids).cast(pa.string()).to_pylist() == expected


def test_query_matches_sentencepiece_and_round_trips(
    spark, small_dir, documents, library
):
    expected = [
        (doc_id, library.encode(row["text"])) for doc_id, row in documents.items()
    ]
    actual = sorted(queries.piece_ids(spark, small_dir).collect())
    assert actual == [(doc_id, ids, len(ids), True) for doc_id, ids in expected]


def test_encodes_edge_case_long_and_duplicate_rows(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 60_000),
        "ab" * 4_000,
        " " * 500,
        "x",
        "a▁b",
    ]
    actual = encode_documents(
        make_corpus(spark, texts, [None] * len(texts)), PIECE_MODEL_PATH
    ).collect()
    assert [row.ids for row in actual] == [library.encode(text or "") for text in texts]
    assert [row.round_trips for row in actual] == [text != "a▁b" for text in texts]
    assert encode_documents(make_corpus(spark, []), PIECE_MODEL_PATH).collect() == []


def test_decodes_token_id_column(spark, library):
    id_lists = [
        [1, *library.encode(" two words 𓀀"), None, 2],
        [],
        None,
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = create_local_df(spark, zip(id_lists), "ids array<int>").select(
        decode_ids("ids", PIECE_MODEL_PATH)
    )
    assert [text for (text,) in decoded_df.collect()] == [" two words 𓀀", "", None, "�"]


def test_keep_accepts_text_and_output_column_names(spark, library):
    df = make_corpus(spark, ["two words", None]).withColumnRenamed("size", "ids")
    encoded_df = encode_documents(df, PIECE_MODEL_PATH, keep=["doc_id", "text", "ids"])
    assert sorted(encoded_df.collect()) == [
        (0, "two words", library.encode("two words"), 2, True),
        (1, None, [], 0, True),
    ]

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latewing.llm import queries
from latewing.llm.corpus import resolve_tokenizer_path
from latewing.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    make_text_encoder,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import inject_task_failures

BYTE_TOKENIZER = resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_TOKENIZER)


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def read_token_ids(spark, directory):
    rows = read_token_files(spark, str(directory)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_token_files_query_matches_full_text_tokenization(
    spark, small_dir, documents, tokenizer
):
    expected, start = [], 0
    for doc_id, row in documents.items():
        ids = encode_text(tokenizer, row["text"])
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sorted(queries.token_files(spark, small_dir).collect()) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(" \n\t.,'sabAé1!漢  \u0085­😀", max_size=14), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encode = make_text_encoder(tokenizer)
    expected = [encode_text(tokenizer, text)[:-1] for text in texts]
    for _ in range(2):
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_despite_task_failures(
    spark, tmp_path, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 40_000),
        "a <|endoftext|> tie",
        "b tie",
        "b tie",
        "no id",
    ]
    ids = [*range(-3, len(EDGE_CASE_TEXTS) - 2), 99, 99, 99, None]
    df = inject_task_failures(make_corpus(spark, texts[::-1], ids[::-1]).drop("a.b"))
    output_dir = tmp_path / "with space"
    write_token_files(
        df, str(output_dir), resolve_tokenizer_path(name), 2, 16, tokens_per_file=10
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert read_token_ids(spark, output_dir) == [
        (n, encode_text(tokenizer, t)) for n, t in zip(ids, texts)
    ]


def test_sequences_are_fixed_length_and_read_zero_copy(spark, tmp_path, tokenizer):
    texts = [random_text(seed, 50) for seed in range(20)]
    write_token_files(
        make_corpus(spark, texts), str(tmp_path), BYTE_TOKENIZER, 2, sequence_length=32
    )
    token_ids, n_sequences = [], 0
    for entry in read_manifest(spark, str(tmp_path)).orderBy("file").collect():
        assert (entry.first_token, entry.first_sequence) == (
            len(token_ids),
            n_sequences,
        )
        allocated_bytes = pa.total_allocated_bytes()
        file = TokenFile(str(tmp_path / entry.file))
        sequences = [file[row] for row in range(len(file))]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert file.table["input_ids"].type == pa.list_(pa.uint16(), 32)
        token_ids += [n for ids, mask in sequences for n in ids[mask.to_pylist()]]
        n_sequences += len(file)
    assert token_ids == [n for text in texts for n in encode_text(tokenizer, text)]


def test_empty_input_writes_no_tokens_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), BYTE_TOKENIZER, 2)
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, ["more"]), str(tmp_path), BYTE_TOKENIZER, 2
        )

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from latewing.llm.corpus import read_documents, resolve_tokenizer_path
from latewing.llm.queries import PIECE_MODEL
from latewing.sources.storage import materialize
from latewing.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_transforms_corpus_end_to_end(spark, tiny_dir, tmp_path):
    docs_df = read_documents(spark, tiny_dir)
    english_df = docs_df.filter(
        "lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[|!$]'"
    )
    original = english_df.orderBy("doc_id").first()
    words = original.text.split()
    passage = " ".join(words[100:170])
    unique_prefix = " ".join(words[::-1][:300])
    # Synthetic rows: an exact duplicate, a duplicated passage, Cyrillic text, and null text.
    injected = {
        900: original.text,
        901: f"{unique_prefix} {passage} end",
        902: random_text(0, 50, "бвгд"),
        903: None,
    }
    rows = [(doc_id, text, None, "src0", 0) for doc_id, text in injected.items()]
    docs_df.union(create_local_df(spark, rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df = read_documents(spark, str(tmp_path))
    stage_outputs = []
    n_documents = docs_df.count()
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    lang_filtered, deduplicated, cleaned = (
        {row.doc_id: row for row in rows} for rows in stage_outputs[:3]
    )
    mixed, encoded = stage_outputs[3:]

    assert (
        lang_filtered.keys() & injected == {900, 901}
        and len(lang_filtered) > 0.97 * n_documents
    )
    assert lang_filtered[901].lang == "en"
    assert deduplicated.keys() & injected == {901} and original.doc_id in deduplicated
    assert cleaned[901].text == f"{unique_prefix} end"
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert all(row == cleaned[row.doc_id] for row in mixed)
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = sorted((row.doc_id, tokenizer.encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert sorted(row.place for row in encoded) == list(range(len(mixed)))
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        encoded
    )


def test_short_duplicate_line_is_kept_only_in_first_document(spark):
    # Synthetic texts that share a footer.
    texts = ["one\nread more", "two\nread more", "read more"]
    docs_df = create_local_df(
        spark, [(n, text, "en", "a", 0) for n, text in enumerate(texts)], SCHEMA
    )
    cleaned_df = corpus_pipeline.cut_repeated_text(spark, docs_df, "").select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(cleaned_df.collect()) == [(0, texts[0], 13), (1, "two", 3)]


def test_encoding_preserves_stored_row_order(spark):
    docs_df = spark.range(0, 90, numPartitions=5).selectExpr(
        "id AS doc_id", "repeat('a ', int(id)) text"
    )
    encoded_df = corpus_pipeline.encode(
        spark, materialize(with_conflicting_columns(docs_df)), ""
    )
    assert sorted(row[:2] for row in encoded_df.collect()) == [
        (n, n) for n in range(90)
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, random_text(0, 40_000)]
    rows = [(n, text, "xx", "a", None) for n, text in enumerate(texts)]
    rows += [rows[-1], (None,) * 5, (3, "an id twice", None, None, 0)]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA).coalesce(2))
    result_df = stage(spark, docs_df, "")
    n_long_text_rows = sum(
        row.doc_id == len(EDGE_CASE_TEXTS) for row in result_df.collect()
    )
    assert n_long_text_rows == {"simhash_near_dedup": 1, "source_mixing": 3}.get(
        name, 2
    )
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), "").collect() == []

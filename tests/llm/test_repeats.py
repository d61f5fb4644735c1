import re
import unicodedata
from collections import Counter

import pytest

from latewing.llm import queries
from latewing.llm.corpus import WORD_PATTERN
from latewing.llm.repeats import (
    ANCHOR_SPACING,
    SubstringDedupConfig,
    deduplicate_substrings,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, lowercase_words, random_text
from tests.support import inject_task_failures

LINE_ONLY_RULES = SubstringDedupConfig(min_words=1, passage_words=None)


def clean_texts(spark, texts, config=SubstringDedupConfig()):
    rows = (
        deduplicate_substrings(make_corpus(spark, texts), config)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        remove_spans(t, row.removed) for t, row in zip(texts, rows)
    ]
    return [row.text for row in rows]


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def ngram_hashes(text, ngram_size):
    words = text.lower().split()
    return {
        hash(tuple(words[n : n + ngram_size]))
        for n in range(len(words) - ngram_size + 1)
    }


def find_repeated_word_positions(texts, ngram_size=None):
    """For each text, yield the positions of words within a previously seen line or n-gram."""
    seen = set()
    for text in texts:
        words, spans, positions = [], [], set()
        for line in text.split("\n"):
            line_words = [
                unicodedata.normalize("NFKC", word).lower()
                for word in re.findall(WORD_PATTERN, line)
            ]
            spans.append((len(words), len(words) + len(line_words)))
            words += line_words
        if ngram_size:
            spans += [(n, n + ngram_size) for n in range(len(words) - ngram_size + 1)]
        for start, end in sorted(set(spans)):
            if (span_hash := hash(tuple(words[start:end]))) in seen:
                positions.update(range(start, end))
            seen.add(span_hash)
        yield positions


def find_removed_word_positions(text, spans):
    words = enumerate(re.finditer(WORD_PATTERN, text))
    return {
        n
        for n, word in words
        if any(start <= word.start() < end for start, end in spans)
    }


def test_line_deduplication_matches_brute_force(spark, documents):
    texts = [row["text"] for row in documents.values()]
    seen = set()
    expected = []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            normalised = tuple(unicodedata.normalize("NFKC", line).lower().split())
            if normalised not in seen:
                expected[-1].append(line.split())
            seen.add(normalised)
    actual = clean_texts(spark, texts, LINE_ONLY_RULES)
    assert [[line.split() for line in text.splitlines()] for text in actual] == expected


def test_query_removes_duplicate_passages_and_preserves_unique_text(
    spark, small_dir, documents
):
    actual = sorted(queries.texts_without_repeats(spark, small_dir).collect())
    assert (
        max(Counter(h for row in actual for h in ngram_hashes(row.text, 50)).values())
        == 1
    )
    texts = [row["text"] for row in documents.values()]
    bounds = find_repeated_word_positions(texts, 50), find_repeated_word_positions(
        texts, 50 - ANCHOR_SPACING + 1
    )
    for row, original, must_remove, may_remove in zip(
        actual, texts, *bounds, strict=True
    ):
        assert row.text == remove_spans(original, row.removed)
        assert row.n_removed_chars == len(original) - len(row.text)
        assert (
            must_remove
            <= find_removed_word_positions(original, row.removed)
            <= may_remove
        )
        assert may_remove or row.text == original


def test_removes_isolated_duplicate_line_regardless_of_length_or_frequency(spark):
    unique_lines = [random_text(n, 30) for n in range(4)]
    texts = [
        f"Home\n{unique_lines[0]}\nread more",
        f"{unique_lines[1]}\nREAD  more\n{unique_lines[2]}",
        f"{unique_lines[3]}\nhome",
    ]
    assert clean_texts(spark, texts) == [
        texts[0],
        f"{unique_lines[1]}\n{unique_lines[2]}",
        unique_lines[3],
    ]


def test_inline_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = random_text(0, 50)
    contexts = [
        (random_text(n, 5 + n, "klmnop"), random_text(n, 30, "qrstuv"))
        for n in range(1, 40)
    ]
    texts = [f"{before} {passage} {after}" for before, after in contexts]
    first, *rest = clean_texts(spark, texts)
    assert first == texts[0]
    for text, (before, after) in zip(rest, contexts[1:]):
        assert text == f"{before} {after}"


def test_removes_entire_passage_when_its_middle_has_an_earlier_match(spark):
    passages = [random_text(n, 60 + n).split() for n in range(20)]
    parts = [
        " ".join(part) for words in passages for part in (words[3:-3], words, words)
    ]
    texts = [f"before{n} {part} after{n}" for n, part in enumerate(parts)]
    actual = clean_texts(spark, texts)
    assert actual[::3] == texts[::3]
    assert [text.split()[1:-1] for text in actual[1::3]] == [
        w[:3] + w[-3:] for w in passages
    ]
    assert actual[2::3] == [f"before{n} after{n}" for n in range(2, len(texts), 3)]


def test_removes_entire_passages_within_a_document_and_at_its_boundaries(spark):
    a, b = random_text(1, 59), random_text(2, 50)
    texts = [
        f"{a} between {a}",
        f"x {b} y",
        f"{b} end",
        f"start {b}",
        "over and " * 200,
    ]
    assert clean_texts(spark, texts) == [
        f"{a} between",
        texts[1],
        "end",
        "start",
        "over and",
    ]


def test_min_words_removes_short_lines_only_with_adjacent_duplicates(spark):
    a = random_text(1, 12)
    b = random_text(2, 12)
    unique_lines = [random_text(n, 30) for n in range(3, 7)]
    texts = [
        f"{a}\n{b}",
        f"{unique_lines[0]}\n{a}\n{unique_lines[1]}",
        f"{unique_lines[2]}\n\n{b.upper()}\n {a}\n{unique_lines[3]}",
    ]
    config = SubstringDedupConfig(min_words=20)
    assert clean_texts(spark, texts, config) == [
        *texts[:2],
        f"{unique_lines[2]}\n\n{unique_lines[3]}",
    ]


def test_paragraphs_match_regardless_of_line_wrapping(spark):
    texts = ["ﬁrst é one\ntwo\n\nthree", "😀 new\r\n\r\nFirst É\r\none two\r\n\r\ntwo"]
    config = SubstringDedupConfig(unit="paragraph", min_words=1)
    assert clean_texts(spark, texts, config) == [texts[0], "😀 new\r\n\r\ntwo"]


def test_handles_edge_case_and_long_texts(spark):
    long_text = random_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        long_text,
        long_text,
        "\n".join(["again and again"] * 5_000),
    ]
    assert clean_texts(spark, texts) == [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        long_text,
        "",
        "again and again",
    ]
    assert clean_texts(spark, []) == [] and clean_texts(spark, [None]) == [None]


def test_null_ids_rank_last_and_duplicate_rows_get_same_result_despite_task_failures(
    spark,
):
    df = make_corpus(
        spark, ["same\nc", "same\na", "same\na", "same\nb"], [None, 5, 5, 7]
    )
    actual = deduplicate_substrings(
        inject_task_failures(df.drop("a.b")), LINE_ONLY_RULES
    ).collect()
    row_counts = Counter(
        (row.doc_id, *lowercase_words(row.text), row.units) for row in actual
    )
    assert row_counts == {
        (5, "same", "a", "theirs"): 2,
        (7, "b", "theirs"): 1,
        (None, "c", "theirs"): 1,
    }


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="unit"):
        SubstringDedupConfig(unit="page")

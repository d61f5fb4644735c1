import pytest

from latewing.llm import queries
from latewing.llm.licences import fit_licence_classifier, scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text

CORPUS_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}

# Synthetic notices whose wording is not in the classifier's training data.
UNSEEN_NOTICES = {
    "You can use this library under the MIT licence.": "MIT",
    "Photo by a friend, shared under CC BY-SA 4.0": "CC-BY-SA",
    "The data set is offered under Creative Commons Attribution 4.0.": "CC-BY",
    "Our server is provided under the GNU Affero General Public License v3.": "AGPL",
    "// spdx-license-identifier: bsd-3-clause": "BSD",
    "It may be linked under the GNU Lesser General Public License.": "LGPL",
    "© 2031 Example Ltd — all rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_licence_classifier(
        make_corpus(spark, (f"the {random_text(n, 30)} of a" for n in range(200)))
    )


def scan_texts(spark, classifier, texts, **options):
    return (
        scan_licences(make_corpus(spark, texts), classifier, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_query_detects_corpus_notices_without_false_positives(
    spark, small_dir, documents
):
    rows_by_id = {
        row.doc_id: row for row in queries.licence_findings(spark, small_dir).collect()
    }
    assert rows_by_id.keys() == documents.keys()
    for doc_id, document in documents.items():
        text = document["text"]
        assert set(rows_by_id[doc_id].licences) >= {
            family for notice, family in CORPUS_NOTICES.items() if notice in text
        }
        if "licen" not in text.lower() and "rights" not in text:
            assert rows_by_id[doc_id].findings == []
    assert {family for row in rows_by_id.values() for family in row.licences} == set(
        CORPUS_NOTICES.values()
    )


def test_classifies_unseen_notices_by_family(spark, classifier):
    actual = scan_texts(spark, classifier, UNSEEN_NOTICES)
    assert [row.licences for row in actual] == [
        [family] for family in UNSEEN_NOTICES.values()
    ]


def test_unsupported_licences_are_unknown_and_keyword_mentions_are_ignored(
    spark, classifier
):
    unsupported = [
        "Released under the Artistic License 2.0.",
        "Licensed under the Zope Public License",
    ]
    mentions = [
        "An Apache helicopter flew over MIT.",
        "The general was released in public.",
    ]
    actual = scan_texts(spark, classifier, unsupported + mentions)
    assert [row.licences for row in actual] == [[]] * 4
    assert [[f.family for f in row.findings] for row in actual[:2]] == [["unknown"]] * 2


def test_prediction_without_template_match_is_unconfirmed(spark, classifier):
    (row,) = scan_texts(
        spark,
        classifier,
        ["Permission is hereby granted, free of charge, to any person"],
    )
    assert [(f.family, f.confirmed) for f in row.findings] == [("MIT", False)]


def test_finding_offsets_match_paragraphs_in_long_text(spark, classifier):
    embedded = (
        f"{random_text(1, 80)} Released under the MIT License {random_text(2, 80)}"
    )
    text = f"😀 é\nAll rights reserved\n{random_text(3, 100_000)}\n{embedded}"
    (row,) = scan_texts(spark, classifier, [text])
    assert [text[f.start : f.end] for f in row.findings] == [
        "All rights reserved",
        embedded,
    ]
    assert row.licences == ["MIT", "proprietary"]


def test_paragraph_unit_detects_line_wrapped_notices(spark, classifier):
    text = "# This is under the terms of the GNU Lesser\n# General Public License.\n#\nimport os"
    assert scan_texts(spark, classifier, [text], unit="paragraph")[0].licences == [
        "LGPL"
    ]


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark, classifier):
    assert all(
        row.findings == row.licences == []
        for row in scan_texts(spark, classifier, EDGE_CASE_TEXTS)
    )
    duplicates = scan_licences(
        make_corpus(spark, ["MIT License"] * 2, [None, None]), classifier
    ).collect()
    assert [(row.licences, row.key) for row in duplicates] == [(["MIT"], "theirs")] * 2
    empty_df = make_corpus(spark, [])
    assert scan_licences(empty_df, fit_licence_classifier(empty_df)).collect() == []

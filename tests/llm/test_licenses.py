import re

import pytest

from repostlens.llm.licenses import BASE_NOTICES, parse_expression, scan_licences

# Made up for the test.
TEXTS = [
    None, "", "Released under the MIT License.", "under the mit-license; Under The MIT License under the mit license",
    "cc by nc cc by nc", "Licensed under CC BY-NC 4.0. Apache License, Version 2.0", "xunder the mit license",
    "under the mit licenses", "é under\nthe  MIT license é", "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\nmore",
    "word " * 50_000 + "apache license version 2",
]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(n, label) for phrase, label in BASE_NOTICES.items() for n in range(len(words))
             if words[n:n + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_base_phrases_match_a_word_by_word_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licences(docs).collect()}
    for n, text in enumerate(TEXTS):
        n_words, found = places(text)
        starts = [start for start, _ in found]
        row = rows[n]
        assert (row.n_words, row.n_base) == (n_words, len(found))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert {label for _, label in found} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert rows[9].labels == "apache-2.0,bsd-3-clause,mit"


@pytest.mark.parametrize("text, labels, score", [
    ("mit", ["mit"], 1.0),
    ("mit or gpl-3.0", ["mit", "gpl-3.0"], 1.0),
    ("mit and gpl-3.0", ["mit", "gpl-3.0"], 0.5),
    ("gpl-2.0 with classpath-exception-2.0 or mit", ["gpl-2.0", "mit"], 1.0),
    ("mit or gpl-3.0 and agpl-3.0", ["mit", "gpl-3.0", "agpl-3.0"], 1.0),
    ("(mit or gpl-3.0) and agpl-3.0", ["mit", "gpl-3.0", "agpl-3.0"], 0.4),
    ("mit or", ["mit"], 1.0), ("((mit", ["mit"], 1.0), ("mit or (", ["mit"], 1.0), ("mit ) and", ["mit"], 1.0),
])
def test_expressions(text, labels, score):
    assert parse_expression(text) == (labels, score)


@pytest.mark.parametrize("text", ["", ")", "or", "( )", "\nmit"])
def test_no_licence(text):
    assert parse_expression(text) is None


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0

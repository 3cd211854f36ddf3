"""Find licence grants in texts: identifier tags with and/or/with expressions, and notice phrases."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns
from repostlens.sources.tables import read_table

# Phrases whose places are counted, and their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that add labels.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl-2",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
# Identifier tags; a licence expression follows each.
TAGS = ("spdx-license-identifier:", "license-expression:")
# How freely a text under a licence can be reused, by the start of its label. Unknown licences count 0.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.7, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.6, "gpl": 0.5, "agpl": 0.4,
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TERM = re.compile(r"[ \t]*(\(|\)|[a-z0-9][a-z0-9.+\-]*)")
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def freedom(label: str) -> float:
    """Reuse rating of one licence label, by its longest known start."""
    return next((FREEDOM[s] for s in sorted(FREEDOM, key=len, reverse=True) if label.startswith(s)), 0.0)


def parse_expression(text: str, start: int = 0) -> tuple[list[str], float] | None:
    """Parse the licence expression at ``start`` of a lower-case text by the shunting-yard method.

    Returns its licence labels and its rating: ``or`` lets the user choose (largest),
    ``and`` binds to both (smallest), ``with`` keeps the rating of the licence that an
    exception relaxes. Reading stops at the first term that cannot continue the
    expression; None if no complete licence is found.
    """
    labels: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        right, left = values.pop(), values.pop()
        name = operators.pop()
        values.append(max(left, right) if name == "or" else min(left, right) if name == "and" else left)

    want_licence, exception = True, False
    found = _TERM.match(text, start)
    while found:
        term = found[1]
        if want_licence and term == "(":
            operators.append(term)
        elif want_licence and term != ")" and term not in PRECEDENCE:
            values.append(freedom(term))
            if not exception:
                labels.append(term.rstrip(".-"))
            want_licence = exception = False
        elif not want_licence and term in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[term]:
                apply()
            operators.append(term)
            want_licence, exception = True, term == "with"
        elif not want_licence and term == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        found = _TERM.match(text, found.end())
    if want_licence:  # a trailing operator or bracket has nothing to bind to
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    if not values:
        return None
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return labels, values[0]


def licence_scanner():
    """A function from texts to the columns of ``scan_licences``; built once per task."""
    notices = ahocorasick.Automaton()
    for phrase, label in {**MORE_NOTICES, **BASE_NOTICES}.items():
        notices.add_word(f" {phrase} ", (phrase, label, phrase in BASE_NOTICES))
    notices.make_automaton()
    tags = ahocorasick.Automaton()
    for tag in TAGS:
        tags.add_word(tag, tag)
    tags.make_automaton()

    def scan(text: str) -> tuple:
        raw = text.encode("utf-8", "replace")
        parts = raw.translate(_FOLD).split()
        folded = f" {b' '.join(parts).decode('utf-8')} "
        places, base, labels, ratings = [], set(), set(), []
        position = counted = 0
        for end, (phrase, label, is_base) in notices.iter(folded):
            begin = end - len(phrase) - 1
            labels.add(label)
            ratings.append(freedom(label))
            if is_base:
                # Words before the phrase: spaces up to its leading one, counted on from the last place.
                if begin < position:
                    position = counted = 0
                counted += folded.count(" ", position, begin)
                position = begin
                places.append(counted)
                base.add(label)
        lower = raw.translate(_LOWER).decode("utf-8")
        for end, _ in tags.iter(lower):
            parsed = parse_expression(lower, end + 1)
            if parsed:
                labels.update(parsed[0])
                ratings.append(parsed[1])
        return (len(parts), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(ratings, default=0.0))

    return lambda texts: list(zip(*map(scan, texts))) or [()] * 7


def scan_licences(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licence findings of every whole text in ``docs.text``.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
    in lower case. Adds to the ``keep`` columns ``n_words``; ``n_base``, the places of
    base phrases; ``first_word`` and ``last_word``, the smallest and largest word
    position of such a place, from 0; ``base_labels`` and ``labels`` (sorted, joined
    by commas); and ``score``, how freely the text can be reused: 1 for permissive
    terms, the strictest finding counts, 0 without any finding.

    Null and empty texts have no words and no findings. Every row gives one row.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
              T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
              T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
              T.StructField("score", T.DoubleType())]
    return add_text_columns(docs, "text", fields, licence_scanner, keep)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence findings of all ``documents``."""
    return scan_licences(read_table(spark, data_dir, "documents"))

"""Text to terms: the tokeniser and stop-word filter used before topic modelling.

The tokeniser lower-cases the text, splits it at every character that is not an
ASCII letter, digit or underscore, and keeps the pieces of five or more
characters, in order and with repeats. Non-ASCII letters therefore separate
tokens ('Élections' gives 'lections'). Null or empty text gives an empty list.

All of it runs as built-in Spark expressions (regex extraction and a higher-order
filter), so it stays inside whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words that can match a token of five or more characters: the
# entries of Spark ML's default English stop-word list with at least five letters.
STOP_WORDS = tuple(
    """
    about above after again against because before being below between cannot could doing during further
    having herself himself itself myself other ought ourselves should their theirs themselves there these
    those through under until where which while would yours yourself yourselves
    """.split()
)

MIN_TOKEN_LENGTH = 5


def tokenize(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Lower-case word tokens of at least ``min_length`` ASCII word characters."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    pattern = "[a-z0-9_]{%d,}" % min_length
    lowered = F.lower(text if isinstance(text, Column) else F.col(text))
    return F.coalesce(
        F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0)),
        F.array().cast("array<string>"),
    )


def remove_stop_words(tokens: Column | str, words: Iterable[str] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = list(STOP_WORDS if words is None else words)
    tokens = tokens if isinstance(tokens, Column) else F.col(tokens)
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stop))


def terms(text: Column | str, min_length: int = MIN_TOKEN_LENGTH,
          words: Iterable[str] | None = None) -> Column:
    """The terms of a text: its tokens without stop words."""
    return remove_stop_words(tokenize(text, min_length), words)

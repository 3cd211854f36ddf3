"""Document fingerprints that estimate how much two texts share, with DataFrame functions only.

One-permutation MinHash: every run of five words is hashed once, and the hash also says
which bin it falls into. Each bin keeps its smallest hash. Empty bins borrow from filled
ones, in an order that depends on the bin alone, so that equal sets of words borrow alike.
Of each bin only the lowest four bits are stored; two unrelated bins then agree by chance
once in sixteen times, which ``likeness`` takes out again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS, STORED_BITS = 8, 4
BINS = 1 << BIN_BITS
# Bins that an empty bin tries before it takes the filled bin that suits it best.
PROBES = 24
SPACE = " \t\n\x0b\f\r"

_DIGITS_A_WORD = 60 // STORED_BITS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words, repeats included; a shorter text is one run."""
    found = F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACE)), f"[{SPACE}]+")
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    # Past the end ``get`` gives null, which the hash leaves out.
    return _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + n) for n in range(words)])))


def _least_by_bin(hashes: Column) -> Column:
    """The smallest hash of every bin, null in empty ones. Bins are the highest bits, in the order of signed numbers."""
    rest = 64 - BIN_BITS
    starts = [F.lit((b - BINS // 2) << rest) for b in range(BINS)]
    top = F.lit((1 << 63) - 1)
    # Sort the lowest possible hash of each bin among the others: what follows it is the bin's smallest, or a later bin's start.
    ordered = F.sort_array(F.concat(hashes, F.array(*starts, top)))
    following = _let(ordered, lambda o: F.filter(
        o, lambda value, i: F.get(o, i - 1).bitwiseAND(F.lit((1 << rest) - 1)) == 0))
    return F.transform(following, lambda value, i: F.when(
        (F.shiftright(value, rest) == i - BINS // 2) & (value != top), value))


def _fill(bins: Column) -> Column:
    """Fill empty bins from others, given at least one that isn't empty."""
    def probed(given: Column) -> Column:
        return F.transform(given, lambda value, i: F.coalesce(value, *[
            F.get(given, F.pmod(F.xxhash64(i, F.lit(n)), F.lit(BINS)).cast("int")) for n in range(PROBES)]))

    def suited(given: Column, tried: Column) -> Column:
        numbered = F.transform(given, lambda value, i: F.struct(i.alias("bin"), value.alias("value")))
        return _let(F.filter(numbered, lambda bin: bin["value"].isNotNull()), lambda filled: F.transform(
            tried, lambda value, i: F.coalesce(value, F.array_min(F.transform(
                filled, lambda bin: F.struct(F.xxhash64(i, bin["bin"]).alias("order"), bin["value"].alias("value"))))["value"])))

    return _let(bins, lambda given: _let(probed(given), lambda tried: F.when(
        F.exists(tried, lambda value: value.isNull()), suited(given, tried)).otherwise(tried)))


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a whole text: one hex digit for each of the 256 bins.

    Words are split at ASCII white space, in lower case. A text of fewer than
    ``words`` words counts as one run, and so does an empty or null text. Equal texts
    have equal fingerprints. Repeated runs change nothing.
    """
    text = F.col(text) if isinstance(text, str) else text
    bins = _fill(_least_by_bin(_shingle_hashes(text, words)))
    # The bin is part of the stored bits, so that hashes lent to many bins don't agree by chance in all of them.
    stored = F.transform(bins, lambda value, i: F.hex(F.xxhash64(value, i).bitwiseAND(F.lit((1 << STORED_BITS) - 1))))
    return F.lower(F.array_join(stored, ""))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of word runs that two texts have in common (0 to 1), from their fingerprints.

    Null if either fingerprint is null. The standard error is 0.03 at most for texts of some length.
    """
    left, right = [F.col(c) if isinstance(c, str) else c for c in (left, right)]
    ones = sum(1 << STORED_BITS * n for n in range(_DIGITS_A_WORD))

    def differing(start: int) -> Column:
        """Digits that differ in one piece of both fingerprints: fold each digit's bits into its lowest one."""
        size = min(_DIGITS_A_WORD, BINS - start)
        piece = [F.conv(F.substring(side, start + 1, size), 16, 10).cast("long") for side in (left, right)]
        bits = piece[0].bitwiseXOR(piece[1])
        folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, n) for n in range(STORED_BITS)])
        return F.bit_count(folded.bitwiseAND(F.lit(ones)))

    equal = F.lit(1.0) - reduce(Column.__add__, [differing(at) for at in range(0, BINS, _DIGITS_A_WORD)]) / F.lit(float(BINS))
    chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (equal - F.lit(chance)) / F.lit(1.0 - chance))


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` to a table with ``text``; a column of that name is replaced.

    Every row gives one row, whatever its other columns hold; an empty table gives none.
    """
    return docs.withColumn("fingerprint", fingerprint("text", words))

"""Find the words that a byte-level tokenizer merges within, for many texts at once.

The tokenizer's pattern is
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Whether a word begins at a character depends on the kinds of a few characters around it, so all
places are tested together as arrays.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

UNSURE, LETTER, NUMBER, SIGN, SPACE = range(5)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of each character up to U+FFFF.

    Characters that are new or of another kind since Unicode 3.2 are unsure, as the tokenizer may know another
    version than Python does. So are all characters beyond U+FFFF, for which U+FFFF stands.
    """
    table, groups = np.zeros(0x10000, np.uint8), {"L": LETTER, "N": NUMBER}
    for n in range(0xFFFF):
        old, now = unicodedata.ucd_3_2_0.category(chr(n)), unicodedata.category(chr(n))
        if old != "Cn" and groups.get(old[0]) == groups.get(now[0]):
            table[n] = groups.get(now[0], SIGN)
    table[_SPACES] = SPACE
    return table


def _word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin. ``first`` marks the first character of each text; both arrays end in three spare places.

    There is no word start next to an unsure character unless white space shows one.
    """
    kind = kinds()[np.minimum(codes, 0xFFFF)]
    space, before, after = kind == SPACE, kind[:-1], kind[1:]
    starts = first.copy()
    # A blank belongs to the word after it.
    starts[1:] |= (before != after) & (codes[:-1] != 32) & ((after == SPACE) | (before != UNSURE) & (after != UNSURE))
    # The last of several white-space characters stands apart if something follows.
    starts[1:-1] |= space[:-2] & space[1:-1] & ~space[2:] & ~first[2:]
    quotes = np.flatnonzero(codes[:-3] == ord("'"))
    unsure = quotes[(kind[quotes - 1] == UNSURE) & ~first[quotes]]
    starts[unsure + 1] = first[unsure + 1]
    quotes = quotes[starts[quotes] & ~first[quotes + 1]]
    one = quotes[np.isin(codes[quotes + 1], list(map(ord, "stmd")))]
    pairs = codes[quotes + 1] << 16 | codes[quotes + 2]
    two = quotes[np.isin(pairs, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quotes + 2]]
    starts[one + 1] = starts[two + 1] = False
    starts[one + 2] = starts[two + 3] = True
    return starts


def split_words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts in order, and the number of words before each text and after the last.

    A word with unsure characters may be several words of the tokenizer, never a part of one.
    """
    joined = "".join(texts)
    ends = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer((joined + "\0\0\0").encode("utf-32-le"), np.uint32)
    first = np.zeros(len(codes), bool)
    first[ends] = True
    at = np.flatnonzero(_word_starts(codes, first)[:len(joined)])
    # Places in UTF-8: some characters take more than one byte.
    more = sum((codes >= n).view(np.uint8) for n in (0x80, 0x800, 0x10000))
    data = joined.encode()
    offsets = np.append(at + np.cumsum(more, dtype=np.int32)[at] - more[at], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(at, ends)

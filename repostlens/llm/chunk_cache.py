"""Encode texts chunk by chunk, each distinct chunk once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Remembered chunks. More are forgotten again, which costs time but changes no result.
MAX_CHUNKS = 150_000
# Longer chunks are not remembered: they seldom come again, and the memory would have no bound in bytes.
MAX_CHARS = 64


def trim(memory: dict, size: int) -> None:
    """Once ``memory`` has outgrown ``size`` entries, keep its first half: frequent entries come early."""
    if len(memory) > size:
        for key in list(memory)[size // 2:]:
            del memory[key]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in printable else next(spare)) for b in range(256)}


_CHARACTERS = _byte_characters()


def to_byte_characters(text: str) -> str:
    """The UTF-8 bytes of a text in the characters of a byte-level vocabulary."""
    return text.encode().decode("latin-1").translate(_CHARACTERS)


class ChunkCache:
    """Token ids of space-separated chunks, as the bytes of 32-bit integers.

    ``encode`` turns a list of unseen chunks into the bytes of each one's ids.
    Chunks of more than ``MAX_CHARS`` characters are encoded each time.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_chunks: int = MAX_CHUNKS):
        self.encode, self.max_chunks = encode, max_chunks
        self.known: dict[str, bytes] = {}

    def ids(self, chunked: list[list[str]]) -> list[np.ndarray]:
        """Ids of each text, given as its list of chunks."""
        trim(self.known, self.max_chunks)
        known = self.known
        new = list(set().union(*chunked).difference(known))
        known.update(zip(new, self.encode(new)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype="<u4") for chunks in chunked]
        self._forget_long(new)
        return ids

    def find(self, chunks: list[str]) -> list[bytes]:
        """Ids of each of these distinct chunks."""
        trim(self.known, self.max_chunks)
        known = self.known
        new = [chunk for chunk in chunks if chunk not in known]
        known.update(zip(new, self.encode(new)))
        found = list(map(known.__getitem__, chunks))
        self._forget_long(new)
        return found

    def _forget_long(self, chunks: list[str]) -> None:
        for chunk in chunks:
            if len(chunk) > MAX_CHARS:
                del self.known[chunk]

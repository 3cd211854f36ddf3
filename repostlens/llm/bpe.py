"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Applying merges one by one can revisit a long word many times. Instead, the longest
vocabulary match at each place is tried first, then shorter ones from a table, until
one may follow the token before it. Whether two tokens may stand side by side depends on
those two alone: merging their joined text must give the same two tokens back. A
sequence whose neighbours are all compatible is the one that merging would produce.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns
from repostlens.llm.chunk_cache import MAX_CHARS, ChunkCache, to_byte_characters, trim
from repostlens.sources.tables import read_table

# Stands for the end-of-word suffix, so that a word end is one character of the match.
_END = "\uffff"
# Remembered token pairs and words. They are kept per Python worker, so later tasks find them.
MAX_PAIRS, MAX_WORDS = 200_000, 150_000
# Control characters that str.split takes for white space and the tokenizer does not.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


class WordEncoder:
    """Tokenizer for a word-level BPE vocabulary with an end-of-word suffix (a ``tokenizers`` JSON file).

    Supports the parts such files use: NFC, white-space and lower-case normalisers,
    a split pattern, byte-level characters and special tokens.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        vocabulary = {self._marked(token, suffix): i for token, i in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self._marked(a, suffix), self._marked(b, suffix)): n for n, (a, b) in enumerate(merges)}
        self.matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.matches.add_word(token, (len(token), i))
        self.matches.make_automaton()
        self.text = {i: token for token, i in vocabulary.items()}
        self.sizes = {i: len(token) for token, i in vocabulary.items()}
        # For each token the longest shorter one that it begins with.
        self.shorter = {i: next((vocabulary[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocabulary), None)
                        for token, i in vocabulary.items()}
        self.compatible: dict[int, bool] = {}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}"))
        self.encoded: dict[str, bytes] = {}

    @staticmethod
    def _marked(token: str, suffix: str) -> str:
        return token[:-len(suffix)] + _END if token.endswith(suffix) else token

    def _merge(self, text: str) -> list[str]:
        """Merge the characters of a short text by rank, as BPE is defined."""
        parts = list(text[:-2]) + [text[-2:]] if text[-1] == _END else list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), n) for n, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; the answer is remembered in ``compatible``."""
        trim(self.compatible, MAX_PAIRS)
        a, b = self.text[left], self.text[right]
        answer = self.compatible[left << 32 | right] = self._merge(a + b) == [a, b]
        return answer

    def _longest(self, word: str, at: int) -> int | None:
        """The longest token at a place of a word, or None."""
        last, (size, token) = next(self.matches.iter_long(word, at), (-1, (0, None)))
        return token if last + 1 - size == at else None

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word in byte characters."""
        word += _END
        ahead = {last + 1 - size: token for last, (size, token) in self.matches.iter_long(word)}
        path: list[int] = []
        ends, blocked, known = [0], set(), self.compatible
        token = ahead.get(0)
        while ends[-1] < len(word):
            while token is not None:
                end = ends[-1] + self.sizes[token]
                if end not in blocked:
                    if not path:
                        break
                    fits = known.get(path[-1] << 32 | token)
                    if self._may_follow(path[-1], token) if fits is None else fits:
                        break
                token = self.shorter[token]
            if token is None:  # no token fits here: take back the last one; no path leads through here
                blocked.add(ends.pop())
                token = self.shorter[path.pop()]
                continue
            path.append(token)
            ends.append(end)
            if end < len(word):
                token = ahead[end] if end in ahead else self._longest(word, end)
        return path

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids, as 32-bit integers, of a piece of text that begins and ends at white space."""
        if not any(token in chunk for token in self.special):
            return self._encode_words(chunk)
        return b"".join(array("I", [self.special[part]]).tobytes() if n % 2 else self._encode_words(part)
                        for n, part in enumerate(self.split_special.split(chunk)))

    def _encode_words(self, text: str) -> bytes:
        if not text.isascii():
            # Lower case letter by letter: a capital sigma gives the same letter at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        ids = []
        for word in self.words.findall(text.lower()):
            found = self.encoded.get(word)
            if found is None:
                found = array("I", self.encode_word(to_byte_characters(word))).tobytes()
                if len(word) <= MAX_CHARS:
                    self.encoded[word] = found
            ids.append(found)
        trim(self.encoded, MAX_WORDS)
        return b"".join(ids)


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkCache:
    """The encoder of this Python worker, with the words that earlier tasks met."""
    encoder = WordEncoder(tokenizer_json)
    return ChunkCache(lambda chunks: list(map(encoder.encode_chunk, chunks)), MAX_WORDS)


def encode_texts(docs: DataFrame, tokenizer_json: str, keep: Sequence[str] | None = None,
                 decode: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of the whole text in ``text``, without special tokens around it.

    With ``decode`` also add ``decoded``, the text of these ids, in the same pass.
    Null and empty texts give an empty list; columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        cache = chunk_encoder(shared.value)
        table = OffsetTable(shared.value) if decode else None

        def split(text: str) -> list[str]:
            return [c for c in _SPACE.split(text) if c] if _NOT_SPACE.search(text) else text.split()

        def work(texts: list[str]) -> list:
            ids = [found.view("<i4") for found in cache.ids([split(text) for text in texts])]
            return [ids, list(map(table.decode, ids))] if decode else [ids]
        return work

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return add_text_columns(docs, "text", fields if decode else fields[:1], start, keep)


class OffsetTable:
    """All token texts in one byte string, each after a space, with the offset of every id."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        texts = {i: token for token, i in spec["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        pieces = [f" {texts[i]}".encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by one space, as the tokenizer decodes without a decoder of its own."""
        if not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.bytes[place].tobytes()[1:].decode()


def decode_ids(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids``; null counts as no ids."""
    import pyarrow as pa

    kept = [name for name in rows.columns if name != "decoded"]
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)
    at = kept.index("ids")

    def run(batches):
        table = OffsetTable(shared.value)
        for batch in batches:
            lists = batch.column(at)
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts = [table.decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, "decoded"])

    schema = T.StructType([rows.schema[name] for name in kept] + [T.StructField("decoded", T.StringType())])
    return rows.select(*kept).mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``docs``: ``doc_id``, number of tokens, digests of ids and decoded text."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    coded = encode_texts(docs, tokenizer_json, ["doc_id"], decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return encode_and_decode(read_table(spark, data_dir, "documents"))

"""Token-id files: documents as compressed id arrays that can be read one at a time.

A file holds, in order: the marker, one Zstandard frame per document, the index
(document ids, frame offsets, id counts; 8 bytes each) and a footer (hash of the
shared dictionary, number of documents, null ids at the start). All frames use one
dictionary, trained on a sample of id arrays and stored beside the files, so even
short documents compress well.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns, slices
from repostlens.llm.byte_words import UNSURE, kinds, split_words
from repostlens.llm.chunk_cache import ChunkCache, to_byte_characters
from repostlens.session import work_path
from repostlens.sources.tables import read_table

END_ID = 2
MARKER = b"TOKIDS01"
_FOOTER = "<QQQ"
# The dictionary is trained on at most this many documents, drawn by a hash of their id, and on
# at most this many ids of each. It affects the size of the files, not their content.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 4096
DICTIONARY_BYTES = 64 << 10
OUTPUT_IDS = 2_000_000
# Remembered words; each takes about 160 bytes.
MAX_WORDS = 400_000
# Text encoded at a time: more of it holds fewer distinct words for its size.
ENCODE_BYTES = 6 << 20


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, end_id: int | None = END_ID):
    """A function from texts to id arrays, equal to the byte-level tokenizer's own encoding plus ``end_id``.

    Such a tokenizer never merges across words, so its model encodes each distinct word once.
    Texts with special tokens, and all texts of a tokenizer that finds words in another way, are encoded whole.
    The function is kept per Python worker: later tasks find the words that earlier ones met.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec, model = json.loads(tokenizer_json), tokenizer.model
    splitter = spec["pre_tokenizer"] or {}
    by_words = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                and not splitter["add_prefix_space"] and not spec["normalizer"])
    special = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or "(?!)")
    sure = frozenset(map(chr, np.flatnonzero(kinds() != UNSURE)))
    end = np.array([] if end_id is None else [end_id], dtype="<u4")

    def encode_whole(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[bytes]:
        joined = "".join(words)
        odd = set(joined) - sure
        unsure = [word for word in words if not odd.isdisjoint(word)] if odd else []
        found = dict(zip(unsure, [ids.tobytes() for ids in encode_whole(unsure)]))
        characters = to_byte_characters(joined)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())), dtype=np.int64).tolist()
        return [found[word] if word in found else array("I", [t.id for t in model.tokenize(characters[a:b])]).tobytes()
                for word, a, b in zip(words, [0, *ends], ends)]

    cache = ChunkCache(encode_words, MAX_WORDS)

    def encode(texts: list[str]) -> list[np.ndarray]:
        whole = [n for n, text in enumerate(texts) if not by_words or special.search(text)]
        rest = list(texts)
        for n in whole:
            rest[n] = ""
        words, counts = split_words(rest)
        coded = words.dictionary_encode()
        found = cache.find(coded.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        lists = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<u4")).take(coded.indices)
        ids, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()[counts]
        result = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for n, ids in zip(whole, encode_whole([texts[n] for n in whole])):
            result[n] = ids
        return [np.concatenate([ids, end]) for ids in result]

    return encode


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too little to train on: the samples themselves serve as content
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or MARKER)


@dataclass(frozen=True)
class TokenFile:
    """One written file: its number in document order, where it is, and what it holds."""

    number: int
    uri: str
    documents: int
    ids: int


def write_token_files(docs: DataFrame, uri: str, tokenizer_json: str, end_id: int | None = END_ID) -> list[TokenFile]:
    """Encode ``docs`` (``doc_id``, ``text``) into files under the folder ``uri``, in ascending id order.

    Null ids come first; rows that repeat an id are ordered by text; a null text
    counts as empty and gives the end id alone. Each task writes one file under a
    temporary name and renames it, so a repeated task leaves one whole file. Only
    one entry per file reaches the driver. An empty table gives no files.
    """
    context = docs.sparkSession.sparkContext
    tokenizer = context.broadcast(tokenizer_json)
    docs = docs.select("doc_id", "text")
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)

    def sample_ids():
        encode = text_encoder(tokenizer.value, end_id)
        return lambda texts: [[ids[:SAMPLE_IDS].tobytes() for ids in encode(texts)]]

    sample = add_text_columns(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "text",
                              [T.StructField("ids", T.BinaryType())], sample_ids, [])
    trained = _dictionary(sorted(bytes(row.ids) for row in sample.collect())).as_bytes()
    shared = context.broadcast(trained)
    store, folder = _open(uri)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/dictionary") as out:
        out.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = text_encoder(tokenizer.value, end_id), TaskContext.get().partitionId()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        store, folder = _open(uri)
        draft = f"{folder}/_part-{number:06d}-{TaskContext.get().taskAttemptId()}"
        doc_ids, sizes, counts, nulls = [], [], [], 0
        with store.open_output_stream(draft) as out:
            out.write(MARKER)
            for batch in batches:
                for part in slices(batch, 1, ENCODE_BYTES):
                    nulls += part.column(0).null_count
                    doc_ids.append(part.column(0).fill_null(0).to_numpy())
                    for ids in encode([text or "" for text in part.column(1).to_pylist()]):
                        frame = packer.compress(ids.tobytes())
                        out.write(frame)
                        sizes.append(len(frame))
                        counts.append(len(ids))
            offsets = len(MARKER) + np.cumsum([0, *sizes[:-1]]) if sizes else []
            for column in (np.concatenate(doc_ids) if doc_ids else [], offsets, counts):
                out.write(np.asarray(column, dtype="<i8").tobytes())
            out.write(struct.pack(_FOOTER, xxhash.xxh64_intdigest(shared.value), len(counts), nulls))
        if counts:
            store.move(draft, f"{folder}/part-{number:06d}")
            yield pa.RecordBatch.from_pydict({"number": [number], "documents": [len(counts)], "ids": [sum(counts)]})
        else:
            store.delete_file(draft)

    written = (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "number long, documents long, ids long").collect())
    return [TokenFile(r.number, f"{uri}/part-{r.number:06d}", r.documents, r.ids) for r in sorted(written)]


class TokenReader:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        store, path = _open(uri)
        with store.open_input_file(f"{path.rpartition('/')[0]}/dictionary") as f:
            dictionary = f.read()
        self.file = store.open_input_file(path)
        size, footer = self.file.size(), struct.calcsize(_FOOTER)
        digest, self.documents, self.nulls = struct.unpack(_FOOTER, self.file.read_at(footer, size - footer))
        if digest != xxhash.xxh64_intdigest(dictionary):
            raise ValueError(f"{uri} was written with another dictionary")
        index_bytes = 24 * self.documents
        index = np.frombuffer(self.file.read_at(index_bytes, size - footer - index_bytes), dtype="<i8")
        self.doc_ids, self.offsets, self.counts = index.reshape(3, -1)
        self.ends = np.append(self.offsets[1:], size - footer - index_bytes)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at ``position``; reads that document only."""
        start, end = int(self.offsets[position]), int(self.ends[position])
        return np.frombuffer(self.unpacker.decompress(self.file.read_at(end - start, start)), dtype="<u4")


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    starts = np.cumsum([0, *[f.ids for f in files]]).tolist()
    table = spark.createDataFrame([(f.uri, start) for f, start in zip(files, starts)], "uri string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*[column.to_pylist() for column in batch.columns]):
                source = TokenReader(uri)
                first = start + np.cumsum(source.counts) - source.counts
                # Batches of about OUTPUT_IDS ids each.
                group = (first - start) // OUTPUT_IDS
                for rows in np.split(np.arange(source.documents), np.flatnonzero(np.diff(group)) + 1):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(source.doc_ids[rows], mask=rows < source.nulls), pa.array(first[rows]),
                        pa.array(source.counts[rows]), pa.array([source.ids(r).tobytes() for r in rows], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return table.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` to token files and read them back: position, length and checksum of each."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    files = write_token_files(read_table(spark, data_dir, "documents"), work_path(spark, "token-files"), tokenizer_json)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

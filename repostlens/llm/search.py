"""Ranked lexical search with Block-Max MaxScore.

Documents are indexed in segments. A segment keeps, for each term, its postings in
compressed blocks, and beside each block what its best postings are. A search gives
every term of a query an upper bound. The terms whose bounds together cannot reach the
best results so far are non-essential: only documents that hold another term are
candidates. Block maxima of the non-essential terms reject most candidates before any
of these blocks is decompressed. Every task keeps one heap of results per query over all
its segments, and the heaps are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repostlens.llm.batches import slices
from repostlens.session import ScratchTables
from repostlens.sources.tables import read_table

RESULTS = 10
SEGMENT_DOCUMENTS, BLOCK_POSTINGS = 2048, 64
# Length of all queries that one pass over the documents answers; more queries take more passes.
QUERY_CHARACTERS = 50_000_000

# ASCII letters and digits and all other characters beyond ASCII make up terms; A-Z in lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_INDEX_SCHEMA = """doc_ids array<bigint>, filled bigint, total bigint, terms array<int>, documents array<int>, blocks array<int>,
    lasts array<int>, offsets array<int>, peaks array<int>, peak_counts array<bigint>, peak_sizes array<bigint>, postings binary"""

# A query: its number, and its terms with how often each occurs.
Query = tuple[int, list[tuple[int, int]]]


def terms_of(text: str) -> list[bytes]:
    """Terms of a text, in order and with repeats."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def pack(documents: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Compress a block of postings: the steps from document to document, term counts and document sizes,
    each in the fewest bytes that hold its largest value."""
    packed = bytes([len(documents)])
    for values in (np.diff(documents, prepend=documents[0]), counts, sizes):
        kind = np.min_scalar_type(int(values.max()))
        packed += bytes([kind.itemsize]) + values.astype(kind).tobytes()
    return packed


def unpack(packed: memoryview, last: int) -> list[np.ndarray]:
    """Documents, term counts and document sizes of a block whose last document is ``last``."""
    size, at, columns = packed[0], 1, []
    for _ in range(3):
        columns.append(np.frombuffer(packed, f"<u{packed[at]}", size, at + 1).astype(np.int64))
        at += 1 + size * packed[at]
    documents = np.cumsum(columns[0])
    return [documents + (last - documents[-1]), *columns[1:]]


def index_segment(doc_ids: list[int | None], words: list[int], found: list[dict[int, int]]) -> dict:
    """Index of some documents, given each one's id, number of terms, and counts of the terms that queries ask for."""
    sizes = np.array(words, dtype=np.int64)
    term = np.fromiter((t for counts in found for t in counts), np.int64)
    count = np.fromiter((n for counts in found for n in counts.values()), np.int64)
    document = np.repeat(np.arange(len(found)), [len(counts) for counts in found])
    order = np.argsort(term, kind="stable")
    term, count, document = term[order], count[order], document[order]
    terms, first, documents = np.unique(term, return_index=True, return_counts=True)
    place = np.arange(len(term)) - np.repeat(first, documents)
    start = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    end = np.append(start[1:], len(term))[:len(start)]
    packed = [pack(document[a:b], count[a:b], sizes[document[a:b]]) for a, b in zip(start, end)]
    # The best posting of a block is among those with the smallest document for each term count.
    block = np.repeat(np.arange(len(start)), end - start)
    order = np.lexsort((sizes[document], count, block))
    block, count, size = block[order], count[order], sizes[document][order]
    peak = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(count, prepend=-1) != 0))
    return {"doc_ids": doc_ids, "filled": int((sizes > 0).sum()), "total": int(sizes.sum()), "terms": terms, "documents": documents,
            "blocks": -(-documents // BLOCK_POSTINGS), "lasts": document[end - 1], "offsets": np.cumsum([0, *map(len, packed)]),
            "peaks": np.searchsorted(block[peak], np.arange(len(start))), "peak_counts": count[peak], "peak_sizes": size[peak],
            "postings": b"".join(packed)}


class Segment:
    """An indexed segment, ready to be searched. ``documents`` and ``words`` are counts over the whole corpus."""

    def __init__(self, index: dict, documents: int, words: int):
        self.corpus, self.doc_ids = (documents, words), index["doc_ids"]
        self.lasts, self.offsets, self.postings = index["lasts"], index["offsets"], memoryview(index["postings"])
        ends = np.cumsum(index["blocks"])
        self.blocks = {t: (a, b) for t, a, b in zip(index["terms"].tolist(), (ends - index["blocks"]).tolist(), ends.tolist())}
        peaks = self.share(index["peak_counts"], index["peak_sizes"])
        self.best = np.maximum.reduceat(peaks, index["peaks"]) if len(peaks) else peaks
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def share(self, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score for each unit of the term's weight."""
        documents, words = self.corpus
        return 1_000_000_000 * count // (1000 * count + 8 * (25 + 75 * size * documents // max(words, 1)))

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and shares of a block, decompressed once at most."""
        if number not in self.unpacked:
            documents, counts, sizes = unpack(self.postings[self.offsets[number]:self.offsets[number + 1]], self.lasts[number])
            self.unpacked[number] = documents, self.share(counts, sizes)
        return self.unpacked[number]

    def search(self, weighted: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (and above 0) for terms with their weights, and their scores."""
        lists = [(weight * int(self.best[slice(*self.blocks[term])].max()), weight, *self.blocks[term])
                 for term, weight in weighted if weight and term in self.blocks]
        lists.sort()
        bounds = np.cumsum([bound for bound, *_ in lists])
        essential = int(np.searchsorted(bounds, max(least, 1)))
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        for _, weight, start, end in lists[essential:]:
            for number in range(start, end):
                documents, shares = self.block(number)
                scores[documents] += weight * shares
        candidates = np.flatnonzero(scores)
        # For each other list, the block in which a candidate would be, and the most it could add.
        places, gains = [], []
        for _, weight, start, end in lists[:essential]:
            place = start + np.searchsorted(self.lasts[start:end], candidates)
            places.append(place)
            gains.append(np.where(place < end, weight * self.best[np.minimum(place, end - 1)], 0))
        hope = np.sum(gains, axis=0) if gains else np.zeros(len(candidates), dtype=np.int64)
        for n in reversed(range(essential)):
            alive = scores[candidates] + hope >= least
            for number in np.unique(places[n][alive & (gains[n] > 0)]):
                documents, shares = self.block(int(number))
                scores[documents] += lists[n][1] * shares
            hope = hope - gains[n]
        # Documents outside the candidates may have collected a part of their score on the way.
        candidates = candidates[scores[candidates] >= max(least, 1)]
        return candidates, scores[candidates]


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], segment_documents: int = SEGMENT_DOCUMENTS) -> DataFrame:
    """Index ``docs`` (``doc_id``, ``text``) for the terms in ``vocabulary``: one row per segment."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            index = index_segment(*zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([index[f.name]], f.type) for f in schema], schema=schema)

        known, held = shared.value, []
        for batch in batches:
            for part in slices(batch, 1):
                for doc_id, text in zip(*[column.to_pylist() for column in part.columns]):
                    words = terms_of(text or "")
                    counts = Counter(map(known.get, words))
                    counts.pop(None, None)
                    held.append((doc_id, len(words), counts))
                    if len(held) == segment_documents:
                        yield packed()
                        held = []
        if held:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX_SCHEMA)


def search_index(index: DataFrame, queries: list[Query], results: int) -> DataFrame:
    """The best documents of each task for each query: ``number``, ``doc_id``, ``score``."""
    documents, words = index.agg(F.sum("filled"), F.sum("total")).first()
    holding = index.select(F.inline(F.arrays_zip("terms", "documents"))).groupBy("terms").agg(F.sum("documents").alias("n"))
    # One row per term that the queries ask for.
    weight = {r.terms: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.n + 1))) for r in holding.collect()}
    weighted = [(number, [(t, n * weight[t]) for t, n in terms if t in weight]) for number, terms in queries]
    shared = index.sparkSession.sparkContext.broadcast(weighted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Results of each query, best first: negative score, then the document id, null last.
        heaps: dict[int, list[tuple]] = {number: [] for number, _ in shared.value}
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: column[row] for name, column in zip(batch.schema.names, batch.columns)}
                segment = Segment({name: value.as_py() if name in ("doc_ids", "filled", "total", "postings")
                                   else value.values.to_numpy() for name, value in values.items()}, documents, words)
                for number, terms in shared.value:
                    heap = heaps[number]
                    least = -heap[-1][0] if len(heap) == results else 0
                    found = [(-score, segment.doc_ids[at] is None, segment.doc_ids[at] or 0)
                             for at, score in zip(*[part.tolist() for part in segment.search(terms, least)])]
                    if found:
                        heaps[number] = sorted(heap + found)[:results]
        rows = [(number, None if unknown else doc_id, -score) for number, heap in heaps.items() for score, unknown, doc_id in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=["number", "doc_id", "score"])

    return index.mapInArrow(run, "number long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS,
                     segment_documents: int = SEGMENT_DOCUMENTS) -> DataFrame:
    """The ``results`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns
    are ignored. A term scores higher the fewer documents hold it, the more often it occurs
    and the shorter the document is; repeats in the query count. Only documents with a score
    above 0 are returned, equal scores in the order of their ids, null last.

    Null texts have no terms. A document that occurs twice is found twice, and a query row
    that occurs twice is answered twice. Empty tables give no rows.
    """
    store = ScratchTables(docs.sparkSession, "search")
    try:
        asked = store.plain(queries.select("item_id", "text", F.monotonically_increasing_id().alias("number")), "queries")
        length = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
        passes = length // QUERY_CHARACTERS + 1
        found = []
        for n in range(passes):
            rows = asked.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == n).select("number", "text").collect()
            terms = {row.number: Counter(terms_of(row.text or "")) for row in rows}
            vocabulary = {term: t for t, term in enumerate(sorted(set().union(*terms.values())))}
            numbered = [(number, [(vocabulary[term], count) for term, count in counts.items()]) for number, counts in terms.items()]
            index = store.plain(build_index(docs, vocabulary, segment_documents), f"index{n}")
            found.append(search_index(index, numbered, results))
        order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        return store.plain(best.join(asked, "number").select("item_id", "rank", "doc_id", "score"), "results")
    finally:
        store.close(keep=["results"])


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each ``benchmark`` item, to find leaked test passages."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: the text between block-level tags. The model
labels the blocks of a page as a sequence, main text or not, from the tags and
class names above each block, from the block's own text and from its place in the page: where
no element is marked as the article, the one with most of the text usually holds it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.llm.batches import add_text_columns
from repostlens.llm.labelled_pages import labelled_pages
from repostlens.sources.tables import read_table

# Attributes up to the end of a tag. A slash that ends an unquoted value belongs to the value.
_ATTRIBUTES = r"(?:[^>=/]++|/(?!>)|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
# Comments, elements whose content is never text (empty if the tag closes itself), declarations, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|svg|iframe|select)(?=[\s/>])"
    rf"(?:{_ATTRIBUTES}/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?:/?[a-z]|[!?/])[^>]*+>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
# Elements that structure a text. Others divide the page into boxes.
_IN_TEXT = frozenset("p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 blockquote pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


_ARTICLE = frozenset(["in:article", "in:main"])
# Features by the text in a block's box, in quarters of that in the fullest box.
_BOXES = [frozenset([f"box:{share}"]) for share in range(5)]
_INSIDE, _OUTSIDE = frozenset(["inside the article"]), frozenset(["outside the article"])


@lru_cache(maxsize=50_000)
def _own_features(tag: str, rest: str) -> frozenset[str]:
    """Features an element gives to every block inside it: its tag and the words of its class, id and role."""
    names = " ".join("".join(found) for found in _NAMES.findall(rest))
    return frozenset([f"in:{tag}", *(f"named:{word}" for word in re.findall(r"[a-z]+", names.lower()))])


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str]]]:
    """The non-empty leaf blocks of a page in order: text and features.

    Character references are decoded and white space becomes single spaces.
    Unclosed tags end with the element around them.
    """
    blocks: list[tuple[str, frozenset[str]]] = []
    boxes: list[int] = []  # of each block
    sizes = [0]  # characters outside links in each box
    pieces: list[str] = []
    linked = 0
    above: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, above[-1][1] | _text_features(text, linked)))
            boxes.append(above[-1][2])
            sizes[boxes[-1]] += max(0, len(text) - linked)
        pieces.clear()
        linked = 0

    position = 0
    for found in _MARKUP.finditer(page):
        if found.start() > position:
            piece = html.unescape(page[position:found.start()])
            pieces.append(piece)
            linked += len(piece) if links else 0
        position = found.end()
        tag = (found["tag"] or "").lower()
        if found["raw"] or not tag:
            continue
        if tag not in _INLINE:
            close_block()
        if tag == "a":
            links = 0 if found["close"] else 1
        if found["close"]:
            depth = len(above) - 1
            while depth and above[depth][0] != tag:
                depth -= 1
            if depth:
                del above[depth:]
        elif tag not in _VOID and tag not in _INLINE and not found["rest"].endswith("/"):
            if tag in ("p", "li") and above[-1][0] == tag:  # these end where the next one begins
                above.pop()
            features = above[-1][1]
            own = _own_features(tag, found["rest"])
            box = above[-1][2]
            if tag not in _IN_TEXT:
                box = len(sizes)
                sizes.append(0)
            above.append((tag, features if own <= features else features | own, box))
    pieces.append(html.unescape(page[position:]))
    close_block()
    if any(not _ARTICLE.isdisjoint(features) for _, features in blocks):
        return [(text, features | (_OUTSIDE if _ARTICLE.isdisjoint(features) else _INSIDE)) for text, features in blocks]
    most = max(sizes) or 1
    return [(text, features | _BOXES[4 * sizes[box] // most]) for (text, features), box in zip(blocks, boxes)]


def _text_features(text: str, linked: int) -> frozenset[str]:
    length = "short" if len(text) < 60 else "medium" if len(text) < 300 else "long"
    return frozenset([
        "any", f"length:{length}", f"links:{4 * min(linked, len(text)) // len(text)}",
        f"sentence:{text[-1] in '.!?'}", f"copyright:{'©' in text}"])


@dataclass
class BlockModel:
    """Weights of a two-label chain: evidence for "main text" per feature, and label transitions."""

    weights: dict[str, float]
    change: np.ndarray  # change[i, j]: label i followed by label j

    def labels(self, blocks: list[tuple[str, frozenset[str]]]) -> list[bool]:
        """The most likely label sequence (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        other = main = 0.0
        came: list[tuple[bool, bool]] = []  # was the block before main text, if this one is not / is
        weight = self.weights.get
        for _, features in blocks:
            evidence = sum(weight(f, 0.0) for f in features)
            from_main = (main + to0 > other + stay0, main + stay1 >= other + to1)
            came.append(from_main)
            other, main = (max(other + stay0, main + to0), max(other + to1, main + stay1) + evidence)
        label, found = main >= other, []
        for from_main in reversed(came):
            found.append(label)
            label = from_main[label]
        return found[::-1]


def train_blocks(pages: list[tuple[str, set[str]]], rounds: int = 150, rate: float = 0.1,
                 decay: float = 1e-4) -> BlockModel:
    """Fit the field to labelled pages: (html, texts of the main blocks).

    Maximises the conditional log-likelihood of whole label sequences; expected
    counts come from forward and backward passes over all pages side by side. Features of fewer
    than three pages are left out, so the model also learns to do without telling names.
    """
    parsed = [leaf_blocks(page) for page, _ in pages]
    pages_with = Counter(f for blocks in parsed for f in frozenset().union(*(features for _, features in blocks)))
    names = sorted(f for f, n in pages_with.items() if n >= 3)
    index = {name: i for i, name in enumerate(names)}
    longest = max(map(len, parsed))
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest), dtype=int)
    real = np.zeros((len(pages), longest))
    for p, (blocks, (_, main)) in enumerate(zip(parsed, pages)):
        for b, (text, features) in enumerate(blocks):
            x[p, b, [index[f] for f in features if f in index]] = 1
            y[p, b], real[p, b] = text in main, 1
    pairs = real[:, 1:]
    seen = np.array([[((y[:, :-1] == i) & (y[:, 1:] == j) * pairs.astype(bool)).sum() for j in (0, 1)] for i in (0, 1)])
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    steps = [np.zeros_like(weights), np.zeros_like(change)]
    for _ in range(rounds):
        local = np.stack([np.zeros(y.shape), x @ weights * real], axis=-1)
        forward, backward = local.copy(), np.zeros_like(local)
        for b in range(1, longest):
            moved = np.logaddexp.reduce(forward[:, b - 1, :, None] + change, axis=1)
            forward[:, b] = np.where(real[:, b, None] > 0, moved + local[:, b], forward[:, b - 1])
        for b in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(change + (local[:, b + 1] + backward[:, b + 1])[:, None, :], axis=2)
            backward[:, b] = np.where(real[:, b + 1, None] > 0, moved, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=-1)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        both = np.exp(forward[:, :-1, :, None] + change + (local[:, 1:] + backward[:, 1:])[:, :, None, :]
                      - total[:, None, None, None]) * pairs[..., None, None]
        slopes = [np.tensordot((y * real - main), x, axes=2) / len(pages) - decay * weights,
                  (seen - both.sum(axis=(0, 1))) / len(pages) - decay * change]
        for value, step, slope in zip((weights, change), steps, slopes):
            step *= 0.9
            step += slope
            value += rate * step
    return BlockModel({name: float(w) for name, w in zip(names, weights)}, change)


def main_text(docs: DataFrame, model: BlockModel, column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``: the main text of the whole page in ``column``, its blocks in order joined by one space.

    Null, empty and pages without main text give an empty text; a column named
    ``text`` is replaced. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        field = shared.value

        def extract(page: str) -> str:
            blocks = leaf_blocks(page)
            return " ".join(text for (text, _), main in zip(blocks, field.labels(blocks)) if main)
        return lambda texts: [[extract(page) for page in texts]]

    return add_text_columns(docs, column, [T.StructField("text", T.StringType())], start, keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length."""
    model = train_blocks(labelled_pages())
    found = main_text(read_table(spark, data_dir, "pages"), model, keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

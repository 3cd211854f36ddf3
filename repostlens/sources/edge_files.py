"""Repost edge files: headerless text lines 'AUTHOR, REPOSTER'.

The downloader writes one line per repost, author first, with a space after the
comma. Readers parse each line strictly (see ``repostlens.functions.ids``) and
turn it into an edge from the reposter (``src``) to the author (``dst``); the
lines that fail go to a reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.ids import EDGE_LINE_PATTERN, edge_line_fields, is_edge_line


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid edge lines as typed edges: (line_no, src, dst). One row per valid line.

    The line regex is a plain filter, so it is evaluated once per line inside
    the scan; only matching lines are split and cast.
    """
    matched = lines.where(F.col(line_col).rlike(EDGE_LINE_PATTERN))
    src, dst = edge_line_fields(line_col)
    typed = matched.select("line_no", src.alias("src"), dst.alias("dst"))
    return typed.where((F.col("src") > 0) & (F.col("dst") > 0))


def edge_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Edge lines that fail to parse, exactly as stored: (line_no, line)."""
    return lines.where(~is_edge_line(line_col)).select("line_no", line_col)


def format_edge_line(src: str = "src", dst: str = "dst"):
    """The text line of an edge: author id, a comma and a space, reposter id."""
    return F.concat(F.col(dst).cast("string"), F.lit(", "), F.col(src).cast("string"))


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an edge text file or folder: line_no (0, as text files have no stable numbers), line."""
    return spark.read.text(path).select(F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read an edge text file or folder into edges (src, dst); bad lines are dropped.

    With ``strict=True`` a malformed line raises instead.
    """
    lines = read_edge_lines(spark, path)
    if strict:
        bad = edge_line_rejects(lines).limit(1).collect()
        if bad:
            raise ValueError(f"malformed edge line in {path}: {bad[0]['line']!r}")
    return parse_edge_lines(lines).select("src", "dst")


def write_edges(edges: DataFrame, path: str, mode: str = "append") -> None:
    """Write edges as headerless text lines 'AUTHOR, REPOSTER'."""
    edges.select(format_edge_line().alias("value")).write.mode(mode).text(path)

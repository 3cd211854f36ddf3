"""Id lists: text with one decimal id per line.

Lists of post ids to resolve and of accounts to follow arrive as text lines. The
scan keeps each distinct valid id once and counts the lines behind it; invalid
lines go to a quarantine output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repostlens.functions.ids import ID_LINE_PATTERN, id_line_value, is_id_line


def valid_ids(lines: DataFrame, name: str = "id", line_col: str = "line") -> DataFrame:
    """One row per valid line with its id: (name). The regex is a scan-level filter."""
    matched = lines.where(F.col(line_col).rlike(ID_LINE_PATTERN))
    return matched.select(id_line_value(line_col).alias(name)).where(F.col(name).isNotNull())


def scan_ids(lines: DataFrame, name: str = "id", line_col: str = "line") -> DataFrame:
    """Distinct valid ids of a line table with the number of lines behind each: (name, n_lines)."""
    return valid_ids(lines, name, line_col).groupBy(name).agg(F.count(F.lit(1)).alias("n_lines"))


def distinct_ids(lines: DataFrame, name: str = "id", line_col: str = "line") -> DataFrame:
    """Distinct valid ids of a line table: (name)."""
    return valid_ids(lines, name, line_col).distinct()


def id_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not a valid id, exactly as stored: (line_no, line)."""
    return lines.where(~is_id_line(line_col)).select("line_no", line_col)


def read_ids(spark: SparkSession, path: str, name: str = "id", strict: bool = False) -> DataFrame:
    """Read an id list written as text (a file or a folder of part files)."""
    lines = spark.read.text(path).select(F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))
    if strict:
        bad = id_rejects(lines).limit(1).collect()
        if bad:
            raise ValueError(f"invalid id line in {path}: {bad[0]['line']!r}")
    return distinct_ids(lines, name)


def write_ids(ids: DataFrame, path: str, mode: str = "error", column: str = "id") -> None:
    """Write ids as decimal text, one per line. The default mode fails if ``path`` exists."""
    ids.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)

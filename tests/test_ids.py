"""Strict id and edge-line parsing, and the id-list and edge-file round trips."""

import pytest

from repostlens.functions.ids import edge_fields, parse_id
from repostlens.sources.edge_files import read_edges, write_edges
from repostlens.sources.id_lists import distinct_ids, id_rejects, read_ids, scan_ids, write_ids

MAX_ID = 9223372036854775807

ID_CASES = [
    ("7", 7),
    ("007", 7),
    ("  42\t", 42),
    ("\r\n42\r\n", 42),
    (str(MAX_ID), MAX_ID),
    ("9007199254740993", 9007199254740993),
    (str(MAX_ID + 1), None),
    ("99999999999999999999999", None),
    ("0", None),
    ("000", None),
    ("-7", None),
    ("+7", None),
    ("7.0", None),
    ("1e5", None),
    ("0x1F", None),
    ("７", None),          # full-width digit seven
    ("4 2", None),
    ("", None),
    ("   ", None),
    ("7 ", None),         # no-break space is not trimmed
    ("7 ", None),         # line separator is not trimmed
    ("abc", None),
]


def test_parse_id_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(ID_CASES)], "line_no long, line string")
    got = {r["line_no"]: r["id"] for r in df.select("line_no", parse_id("line").alias("id")).collect()}
    for i, (text, want) in enumerate(ID_CASES):
        assert got[i] == want, (text, got[i], want)


EDGE_CASES = [
    ("7, 8", (8, 7)),
    ("7,8", (8, 7)),
    (" 7 ,8 ", (8, 7)),
    ("\t7,\t8\r", (8, 7)),
    ("5, 5", (5, 5)),
    ("1, 2, 3", None),
    ("1", None),
    ("", None),
    ("x, 3", None),
    ("AUTHOR, REPOSTER", None),
    ("-1, 3", None),
    ("1.5, 3", None),
    (f"{MAX_ID}, 1", (1, MAX_ID)),
    (f"{MAX_ID + 1}, 1", None),
    ("1,,2", None),
]


def test_edge_fields_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(EDGE_CASES)], "line_no long, line string")
    src, dst = edge_fields("line")
    got = {r["line_no"]: (r["src"], r["dst"]) for r in df.select("line_no", src.alias("src"), dst.alias("dst")).collect()}
    for i, (text, want) in enumerate(EDGE_CASES):
        assert got[i] == (want if want else (None, None)), (text, got[i])


def test_scan_counts_lines_and_rejects_partition_input(spark):
    lines = spark.createDataFrame(
        [(1, "101"), (2, " 102"), (3, "102\t"), (4, "junk"), (5, ""), (6, "0102")],
        "line_no long, line string")
    scan = {r["post_id"]: r["n_lines"] for r in scan_ids(lines, "post_id").collect()}
    assert scan == {101: 1, 102: 3}
    rejects = sorted((r["line_no"], r["line"]) for r in id_rejects(lines).collect())
    assert rejects == [(4, "junk"), (5, "")]
    assert sum(scan.values()) + len(rejects) == lines.count()


def test_id_list_round_trip(spark, tmp_path):
    ids = spark.createDataFrame([(1,), (9007199254740993,), (MAX_ID,)], "id long")
    path = str(tmp_path / "ids")
    write_ids(ids, path)
    assert sorted(r["id"] for r in read_ids(spark, path).collect()) == [1, 9007199254740993, MAX_ID]
    with pytest.raises(Exception):
        write_ids(ids, path)


def test_edge_file_round_trip_author_first(spark, tmp_path):
    edges = spark.createDataFrame([(2, 1), (1, 2), (9007199254740993, 1)], "src long, dst long")
    path = str(tmp_path / "edges")
    write_edges(edges, path, mode="overwrite")
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert lines == ["1, 2", "1, 9007199254740993", "2, 1"]
    back = sorted(tuple(r) for r in read_edges(spark, path).collect())
    assert back == sorted([(2, 1), (1, 2), (9007199254740993, 1)])


def test_read_edges_drops_or_raises_on_bad_lines(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("1, 2\n2, 1\nx, 3\n4\n")
    edges = read_edges(spark, str(path))
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (2, 1)]
    from repostlens.operators.graph import vertices
    assert vertices(edges).count() == 2
    with pytest.raises(ValueError):
        read_edges(spark, str(path), strict=True)


def test_distinct_ids_ignores_repeats(spark):
    lines = spark.createDataFrame([(1, "5"), (2, "5 "), (3, "6")], "line_no long, line string")
    assert sorted(r["id"] for r in distinct_ids(lines).collect()) == [5, 6]

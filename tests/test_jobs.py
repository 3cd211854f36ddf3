"""End-to-end jobs write their outputs and side outputs."""

import pytest
from pyspark.sql import functions as F

from repostlens.plans import archive, edge_graph
from repostlens.plans.jobs import (
    clean_influencer_band_job, ids_to_topics_job, influencer_topics_job, influencers_job,
)
from repostlens.sources.id_lists import read_ids
from repostlens.sources.tables import read_table


def test_influencers_job_writes_ids_and_refuses_to_overwrite(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    lines = read_table(spark, data_dir, "edge_lines")
    result = influencers_job(spark, lines, str(tmp_path / "ids"), str(tmp_path / "rejects"))
    assert result.n_vertices == edge_graph.vertex_count(spark, data_dir).first()[0]
    assert result.n_rejected_lines == edge_graph.edge_line_rejects(spark, data_dir).count()
    written = {r["id"] for r in read_ids(spark, str(tmp_path / "ids")).collect()}
    assert written == {r["id"] for r in edge_graph.influencers(spark, data_dir).collect()}
    with pytest.raises(Exception):
        influencers_job(spark, lines, str(tmp_path / "ids"))


def test_clean_band_job_side_output(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    lines = read_table(spark, data_dir, "edge_lines")
    clean = clean_influencer_band_job(spark, lines, str(tmp_path / "clean"), str(tmp_path / "bots"), threshold=3)
    clean_ids = {r["id"] for r in read_ids(spark, str(tmp_path / "clean")).collect()}
    bot_ids = {r["id"] for r in read_ids(spark, str(tmp_path / "bots")).collect()}
    band = {r["id"] for r in edge_graph.influencers(spark, data_dir).collect()}
    assert clean_ids | bot_ids == band and not clean_ids & bot_ids
    assert clean_ids == {r["id"] for r in clean.collect()}


def test_build_edges_job_rerun_in_overwrite_mode(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    lines = read_table(spark, data_dir, "post_id_lines")
    raw = read_table(spark, data_dir, "post_archive")
    for _ in range(2):
        archive.build_edges_job(spark, lines, raw, str(tmp_path / "edges"), str(tmp_path / "rejects"),
                                str(tmp_path / "unresolved"), mode="overwrite")
    text = sorted(r["value"] for r in spark.read.text(str(tmp_path / "edges")).collect())
    want = sorted(f"{r['dst']}, {r['src']}" for r in archive.build_edges(spark, data_dir).collect())
    assert text == want
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == archive.post_id_rejects(spark, data_dir).count()
    assert spark.read.parquet(str(tmp_path / "unresolved")).count() == \
        archive.unresolved_post_ids(spark, data_dir).count()


def test_influencer_topics_job_saves_window(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    out = str(tmp_path / "run")
    topics = influencer_topics_job(spark, read_table(spark, data_dir, "post_archive"),
                                   read_table(spark, data_dir, "live_posts"), out)
    window = spark.read.parquet(f"{out}/window")
    assert window.count() == 200
    ids = {r["id"] for r in read_ids(spark, f"{out}/influencers").collect()}
    assert {r["user_id"] for r in window.select("user_id").collect()} <= ids
    assert topics.select("topic").distinct().count() == 3
    assert topics.agg(F.max("term_rank")).first()[0] == 5


def test_follow_list_refresh(spark, data_root, tmp_path):
    from repostlens.plans.edge_graph import clean_influencer_band, graph_edges
    from repostlens.plans.feed import followed_ids, refresh_follow_list

    data_dir = f"{data_root}/sf0.001"
    rows = refresh_follow_list(graph_edges(spark, data_dir), followed_ids(spark, data_dir), str(tmp_path)).collect()
    new = {r["id"]: r["rank"] for r in clean_influencer_band(spark, data_dir).collect()}
    old = {r["id"] for r in followed_ids(spark, data_dir).collect()}
    assert {r["id"]: r["rank"] for r in rows if r["action"] != "drop"} == new
    assert {r["id"] for r in rows if r["action"] != "add"} == old
    assert {int(r["value"]) for r in spark.read.text(f"{tmp_path}/follow_ids").collect()} == set(new)


def test_ids_to_topics_job_chains_files(spark, data_root, tmp_path):
    tables = [read_table(spark, f"{data_root}/sf0.01", name) for name in ("post_id_lines", "post_archive", "live_posts")]
    out = f"{tmp_path}/run"
    rows = ids_to_topics_job(spark, *tables, out, n=20).collect()
    clean, bot_ids = ({r["id"] for r in read_ids(spark, f"{out}/{name}").collect()} for name in ("clean_influencers", "bots"))
    assert clean == {r["id"] for r in read_ids(spark, f"{out}/influencers").collect()} - bot_ids
    records = sorted(r["timestamp"] for r in spark.read.parquet(f"{out}/records").collect())
    expected = sorted(p["received_at"] for p in tables[2].where("lang = 'en'").collect() if p["user"]["id"] in clean)
    assert records == expected and len(records) >= 20
    window = spark.read.parquet(f"{out}/window").collect()
    assert sorted(r["timestamp"] for r in window) == records[-20:]
    text = " ".join(r["value"] or "" for r in window).lower()
    assert len(rows) == 18 and all(r["term"] in text for r in rows)
    published = {(r["topic"], r["value"]) for r in spark.read.parquet(f"{out}/published").collect()}
    assert published == {(f"output_topic_{r['topic']}", r["term"]) for r in rows}


def test_ids_to_topics_job_without_ids_gives_no_topics(spark, data_root, tmp_path):
    tables = [read_table(spark, f"{data_root}/sf0.001", name) for name in ("post_id_lines", "post_archive", "live_posts")]
    assert ids_to_topics_job(spark, tables[0].limit(0), *tables[1:], f"{tmp_path}/run").count() == 0


def test_jobs_on_a_data_folder_write_their_files(spark, data_root, tmp_path):
    from compare import assert_same
    from repostlens.plans import archive, edge_graph, jobs
    from repostlens.sources.edge_files import read_edges

    data_dir = f"{data_root}/odd"

    def lines(name):
        return sorted(int(r.value) for r in spark.read.text(f"{tmp_path}/{name}").collect())

    for _ in range(2):  # a rerun in overwrite mode gives the same edges
        edges = jobs.build_edges(spark, data_dir, f"{tmp_path}/a")
        assert_same(edges, data_dir, archive.BUILD_EDGES_SQL)
        assert sorted((r.src, r.dst) for r in read_edges(spark, f"{tmp_path}/a/edges").select("src", "dst").collect()) \
            == sorted((r.src, r.dst) for r in edges.collect())
    assert_same(spark.read.parquet(f"{tmp_path}/a/rejected_lines"), data_dir, archive.POST_ID_REJECTS_SQL)
    assert_same(spark.read.parquet(f"{tmp_path}/a/unresolved_ids"), data_dir, archive.UNRESOLVED_POST_IDS_SQL)

    band = jobs.influencers(spark, data_dir, f"{tmp_path}/b")
    assert_same(band, data_dir, edge_graph.INFLUENCERS_SQL)
    assert lines("b/influencers") == sorted(r.id for r in band.collect())
    assert_same(spark.read.parquet(f"{tmp_path}/b/rejected_lines"), data_dir, edge_graph.EDGE_LINE_REJECTS_SQL)
    clean = jobs.clean_influencer_band(spark, data_dir, f"{tmp_path}/c")
    assert lines("c/clean_influencers") == sorted(r.id for r in clean.collect())
    assert set(lines("c/bots")) == {r.id for r in band.collect()} - {r.id for r in clean.collect()}
    kept = jobs.clean_influencers(spark, data_dir, f"{tmp_path}/d")
    assert_same(kept, data_dir, archive.CLEAN_INFLUENCERS_SQL)
    assert lines("d/clean_influencers") == sorted(r.id for r in kept.collect())
    topics = jobs.influencer_topics(spark, data_dir, f"{tmp_path}/e")
    assert topics.count() == 18 and lines("e/influencers") and spark.read.parquet(f"{tmp_path}/e/window").count() > 0

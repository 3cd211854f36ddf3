"""Physical plans stay on the JVM, avoid cartesian products, and push work into the scans."""

import contextlib
import io

import pytest

from repostlens.plans import archive, edge_graph, feed, text_topics

PLAN_QUERIES = [
    (edge_graph, "vertices"), (edge_graph, "degree_ratio"), (edge_graph, "repost_counts"),
    (edge_graph, "cliques"), (edge_graph, "mutual_cliques"), (edge_graph, "bot_accounts"),
    (edge_graph, "top_reposters"), (archive, "build_edges"), (archive, "hydrate_posts"),
    (archive, "duplicate_posts"), (archive, "clean_influencers"), (feed, "latest_posts"),
    (feed, "followed_feed_volume"), (text_topics, "term_counts"), (text_topics, "tokenize"),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", PLAN_QUERIES, ids=[n for _, n in PLAN_QUERIES])
def test_no_python_or_cartesian_operators(spark, data_root, module, name):
    plan = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.01"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, name


def test_repost_filter_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(archive.repost_edges(spark, f"{data_root}/sf0.01"))
    assert "IsNotNull(reposted_status.user.id)" in plan
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("text" not in s and "lang" not in s for s in read_schemas)


def test_language_filter_is_pushed_down(spark, data_root):
    plan = plan_text(feed.language_filter(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(lang,en)" in plan
    assert all("reposted_status" not in s for s in plan.splitlines() if s.startswith("ReadSchema"))


def test_topic_subscription_is_pushed_down(spark, data_root):
    plan = plan_text(text_topics.term_counts(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(topic,post_text)" in plan

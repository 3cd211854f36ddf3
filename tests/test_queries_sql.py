"""Each query with a SQL restatement gives the same rows as DuckDB over the same tables."""

import pytest

from compare import assert_same
from repostlens.plans import archive, edge_graph, feed, streams, text_topics

QUERIES = [
    (edge_graph, "edge_csv_scan"), (edge_graph, "edge_line_rejects"), (edge_graph, "vertices"),
    (edge_graph, "vertex_count"), (edge_graph, "in_degrees"), (edge_graph, "out_degrees"),
    (edge_graph, "degree_join"), (edge_graph, "degree_ratio"), (edge_graph, "ratio_bots"),
    (edge_graph, "high_out_degree"), (edge_graph, "repost_counts"), (edge_graph, "graph_summary"),
    (edge_graph, "degree_histogram"), (edge_graph, "mutual_reposts"), (edge_graph, "top_reposted_authors"),
    (edge_graph, "top_reposters"), (edge_graph, "pagerank"), (edge_graph, "top_ranked"),
    (edge_graph, "influencers"), (edge_graph, "clean_influencer_band"), (edge_graph, "influencer_bot_report"),
    (edge_graph, "cliques"), (edge_graph, "k_cliques"), (edge_graph, "mutual_cliques"), (edge_graph, "triangle_counts"),
    (edge_graph, "clique_bots"), (edge_graph, "bot_accounts"), (edge_graph, "influencer_reach"),
    (edge_graph, "hot_reposters"),
    (archive, "post_id_scan"), (archive, "post_id_rejects"), (archive, "followed_id_scan"),
    (archive, "flatten_posts"), (archive, "hydrate_posts"), (archive, "unresolved_post_ids"),
    (archive, "duplicate_posts"), (archive, "repost_edges"), (archive, "edge_csv_lines"),
    (archive, "build_edges"), (archive, "archive_pagerank"), (archive, "archive_influencers"),
    (archive, "archive_bots"), (archive, "clean_influencers"),
    (text_topics, "tokenize"), (text_topics, "remove_stop_words"), (text_topics, "vocabulary"),
    (text_topics, "term_counts"), (text_topics, "window_vocabulary"),
    (feed, "language_filter"), (feed, "followed_posts"), (feed, "latest_posts"), (feed, "followed_feed_volume"),
    (feed, "feed_delay"), (feed, "spreading_posts"), (text_topics, "rising_terms"),
    (streams, "stream_followed_posts"), (streams, "influencer_feed"), (streams, "bot_free_feed"),
    (streams, "stream_text_records"), (streams, "stream_count_window"), (streams, "stream_window_size"),
    (streams, "hourly_followed_volume"),
]

FUNCTION_NAMES = {"remove_stop_words": "remove_stop_words_query"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_query_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    query = getattr(module, FUNCTION_NAMES.get(name, name))
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(query(spark, data_dir), data_dir, sql)

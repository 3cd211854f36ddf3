"""Jobs and queries over a data folder, each taking (spark, data_dir).

A data folder holds one Parquet table per name: post_archive, post_id_lines,
edge_lines, followed_id_lines, live_posts and text_records. Modules here compose
the operators into the end-to-end jobs (build edges, rank influencers, remove
bots, forward the feed, model topics) and into one query per report. Several
modules carry a DuckDB SQL text per query that states the same result
independently; the test suite compares the two.
"""

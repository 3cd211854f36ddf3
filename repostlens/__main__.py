"""Command-line entry: run one job over a data folder and write its outputs.

    python -m repostlens influencers  --data DIR --out DIR
    python -m repostlens clean-band   --data DIR --out DIR [--threshold 1000]
    python -m repostlens build-edges  --data DIR --out DIR [--mode append|overwrite]
    python -m repostlens feed         --data DIR --out DIR
    python -m repostlens topics       --data DIR --out DIR [--window 200]
    python -m repostlens live         --data DIR --out DIR [--window 200] [--every "10 seconds"]
    python -m repostlens ids-to-topics --data DIR --out DIR [--window 200] [--threshold 1000]

Steps can read what earlier ones wrote: ``--edges`` names the edge file of
build-edges for influencers and clean-band, ``--ids`` the id list of either for feed and live.
``live`` runs the feed and the topic job side by side and prints the progress of each poll,
until it is interrupted; started again with the same --out, it goes on from there.

DIR holds the Parquet tables (post_archive, post_id_lines, edge_lines,
followed_id_lines, live_posts, text_records). The session's
spark.checkpoint.dir must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import json

from repostlens.session import build_session
from repostlens.sources.edge_files import read_edge_lines
from repostlens.sources.id_lists import read_ids
from repostlens.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="repostlens", description="Run one repostlens job over a folder of Parquet tables.")
    parser.add_argument("job", choices=["influencers", "clean-band", "build-edges", "feed", "topics", "live", "ids-to-topics"],
                        help="the job to run")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    parser.add_argument("--threshold", type=float, default=1000.0,
                        help="out/in repost ratio above which an account is a bot (default 1000)")
    parser.add_argument("--mode", default="error",
                        help="write mode of the result: error (default), overwrite or append")
    parser.add_argument("--window", type=int, default=200,
                        help="records in the topic model's sliding window (default 200)")
    parser.add_argument("--every", default="10 seconds", help="poll interval of live (default 10 seconds)")
    parser.add_argument("--edges", help="edge text file to rank, instead of the edge_lines table")
    parser.add_argument("--ids", help="id list to follow, instead of the followed_id_lines table")
    args = parser.parse_args(argv)
    spark = build_session()

    def edge_lines():
        return read_edge_lines(spark, args.edges) if args.edges else read_table(spark, args.data, "edge_lines")

    out = args.out.rstrip("/")
    summary: dict = {"job": args.job}
    if args.job == "influencers":
        from repostlens.plans.jobs import influencers_job

        result = influencers_job(spark, edge_lines(), f"{out}/influencers",
                                 f"{out}/rejected_lines", mode=args.mode)
        summary.update(n_vertices=result.n_vertices, n_rejected_lines=result.n_rejected_lines)
    elif args.job == "clean-band":
        from repostlens.plans.jobs import clean_influencer_band_job

        clean_influencer_band_job(spark, edge_lines(), f"{out}/clean_influencers",
                                  f"{out}/bots", args.threshold, mode=args.mode)
    elif args.job == "build-edges":
        from repostlens.plans.archive import build_edges_job

        build_edges_job(spark, read_table(spark, args.data, "post_id_lines"),
                        read_table(spark, args.data, "post_archive"), f"{out}/edges",
                        f"{out}/rejected_lines", f"{out}/unresolved_ids",
                        mode="append" if args.mode == "error" else args.mode)
    elif args.job == "feed":
        from repostlens.plans.feed import followed_ids
        from repostlens.plans.streams import influencer_feed_job, live_post_stream

        ids = read_ids(spark, args.ids) if args.ids else followed_ids(spark, args.data)
        influencer_feed_job(live_post_stream(spark, args.data), ids, out)
    elif args.job == "live":
        from repostlens.plans.feed import followed_ids
        from repostlens.plans.live import PollReport, start_live_topics
        from repostlens.plans.streams import live_post_stream

        spark.streams.addListener(PollReport(lambda poll: print(json.dumps(poll), flush=True)))
        ids = read_ids(spark, args.ids) if args.ids else followed_ids(spark, args.data)
        start_live_topics(live_post_stream(spark, args.data), ids, out, args.every, args.window)
        spark.streams.awaitAnyTermination()
    elif args.job == "ids-to-topics":
        from repostlens.plans.jobs import ids_to_topics_job

        tables = [read_table(spark, args.data, name) for name in ("post_id_lines", "post_archive", "live_posts")]
        ids_to_topics_job(spark, *tables, out, args.window, args.threshold)
    else:
        from repostlens.plans.streams import count_window_job, text_record_stream

        count_window_job(text_record_stream(spark, args.data), out, args.window, publish=True)
    print(json.dumps(summary))


if __name__ == "__main__":
    main()

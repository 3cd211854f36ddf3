"""The command-line entry runs a job over a data folder and writes its outputs."""

import json

from repostlens.__main__ import main
from repostlens.sources.id_lists import read_ids


def test_influencers_command(spark, data_root, tmp_path, capsys):
    out = tmp_path / "run"
    main(["influencers", "--data", f"{data_root}/sf0.001", "--out", str(out)])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["job"] == "influencers" and summary["n_vertices"] > 0
    assert read_ids(spark, str(out / "influencers")).count() == min(summary["n_vertices"], 700)


def test_commands_read_what_earlier_ones_wrote(spark, data_root, tmp_path):
    data = ["--data", f"{data_root}/sf0.001"]
    main(["build-edges", *data, "--out", f"{tmp_path}/a"])
    main(["influencers", *data, "--out", f"{tmp_path}/b", "--edges", f"{tmp_path}/a/edges"])
    main(["feed", *data, "--out", f"{tmp_path}/c", "--ids", f"{tmp_path}/b/influencers"])
    ids = {r["id"] for r in read_ids(spark, f"{tmp_path}/b/influencers").collect()}
    ends = {int(end) for r in spark.read.text(f"{tmp_path}/a/edges").collect() for end in r["value"].split(", ")}
    assert ids and ids <= ends
    posts = spark.read.parquet(f"{data_root}/sf0.001/live_posts.parquet").where("lang = 'en'").collect()
    assert spark.read.parquet(f"{tmp_path}/c/records").count() == sum(p["user"]["id"] in ids for p in posts)

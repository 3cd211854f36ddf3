"""Daily summaries stay within their error, whatever is added again or late."""

import datetime as dt

from repostlens.plans import daily


def exact(posts):
    by_day = {}
    for day, user in posts:
        by_day.setdefault(day, set()).add(user)
    return {day: (len(users), len(set().union(*[by_day.get(day - dt.timedelta(n), set()) for n in range(7)])))
            for day, users in by_day.items()}


def near(found, expected):
    return all(abs(a - b) <= max(1, 0.02 * b) for a, b in zip(found, expected))


def test_known_days(spark, tmp_path):
    start = dt.datetime(2026, 2, 1)
    posts = [(start + dt.timedelta(days=d, hours=h), u) for d in (0, 1, 6, 7, 20) for h in (0, 23) for u in range(d * 300, d * 300 + 2000)]
    table = spark.createDataFrame([(at, (2**60 + u,)) for at, u in posts], "created_at timestamp, user struct<id: bigint>")
    stored = daily.summaries(spark, str(tmp_path))
    late = table.where("created_at < '2026-02-02 12:00:00'")
    for batch, part in enumerate((table.where("created_at >= '2026-02-02 12:00:00'"), late, late)):
        daily.add_posts(stored, part, batch)
    daily.add_posts(stored, late, 2)  # the last addition once more, as after a failure
    found = {r.day: (r.n_accounts, r.n_accounts_7d) for r in daily.active_accounts(stored).collect()}
    expected = exact([(at.date(), u) for at, u in posts])
    assert found.keys() == expected.keys()
    assert all(near(found[day], expected[day]) for day in expected)


def test_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    posts = [(r.created_at.date(), r.user.id) for name in ("post_archive", "live_posts")
             for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select("created_at", "user").collect()]
    expected = exact(posts)
    found = {r.day: (r.n_accounts, r.n_accounts_7d) for r in daily.daily_accounts(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and all(near(found[day], expected[day]) for day in expected)


def test_no_posts(spark, tmp_path):
    stored = daily.summaries(spark, str(tmp_path))
    assert daily.active_accounts(stored).count() == 0
    daily.add_posts(stored, spark.createDataFrame([], "created_at timestamp, user struct<id: bigint>"), 0)
    assert daily.active_accounts(stored).count() == 0

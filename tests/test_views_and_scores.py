"""Warehouse views published for SQL, and scores attached to posts from a separate score table."""

from __future__ import annotations

from collections import Counter

from saltmarsh.operators import posts, reports
from saltmarsh.operators import warehouse as wh_ops
from saltmarsh.plans import jobs
from saltmarsh.sources import readers

from table_checks import folder


def test_views_answer_sql_like_the_dataframes(spark):
    wh = wh_ops.build_warehouse(readers.read_readings(spark, folder("odd")))
    indicant, n_ind = reports.low_oxygen_indicators(wh)
    alert, _ = reports.hypoxia_alerts(wh, after_id=n_ind)
    names = jobs.register_views(wh, alert)
    assert names == ["all_readings", "all_deployments", "bloom_locations"]
    for name, df in [("all_readings", reports.all_readings(wh)), ("all_deployments", reports.all_deployments(wh)),
                     ("bloom_locations", reports.bloom_locations(wh, alert))]:
        via_sql = spark.sql(f"SELECT * FROM {name}")
        assert via_sql.columns == df.columns
        assert Counter(map(tuple, via_sql.collect())) == Counter(map(tuple, df.collect()))
    assert jobs.register_views(wh) == ["all_readings", "all_deployments"]


def _brute_force(post_rows, score_rows):
    best = {}
    for r in score_rows:
        key = tuple((v is not None, v) for v in (r[4], r[3], r[2], r[1]))
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    out = []
    for pid, forum, body in post_rows:
        s = best.get(pid, (None, (pid, None, None, None, None)))[1]
        c = s[4]
        label = None if c is None else "negative" if c < 0 else "positive" if c > 0 else "neutral"
        out.append((pid, label, s[1], s[2], s[3], c, forum, body))
    return Counter(out)


def test_attach_scores_keeps_one_row_per_post(spark):
    # Made-up comments and scores; ids repeat on both sides, one post has no score, one score is NULL.
    post_rows = [("a", "f", "lake one"), ("a", "f", "lake two"), ("b", "g", None), ("c", None, "water"),
                 ("d", "g", "ocean"), ("e", "g", "sea")]
    score_rows = [("a", 0.1, 0.8, 0.1, 0.0), ("a", 0.0, 0.5, 0.5, 0.4404), ("a", 0.0, 0.5, 0.5, 0.4404),
                  ("b", 0.3, 0.7, 0.0, -0.25), ("c", None, None, None, None), ("d", 0.0, 1.0, 0.0, 0.0),
                  ("z", 0.0, 0.0, 1.0, 0.9)]
    p = spark.createDataFrame(post_rows, "id string, subreddit_name string, body string")
    s = spark.createDataFrame(score_rows, "id string, neg double, neu double, pos double, compound double")
    got = posts.attach_scores(p, s)
    assert got.columns == ["id", "type", "neg", "neu", "pos", "compound", "subreddit_name", "body"]
    assert Counter(map(tuple, got.collect())) == _brute_force(post_rows, score_rows)
    assert got.count() == len(post_rows)

"""Nearest neighbours against brute force, and round trips through web archives."""

import hashlib

import numpy as np

from pyspark.sql import functions as F

from shopflow.llm import neighbours, web_archives
from shopflow.session import fresh_path


def test_nearest_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[40:120] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 8), (502, [None] * 8), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (None, [1.0] * 8), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact = vectors.astype(np.float64)
    for query in range(0, 300, 10):
        distance = np.sqrt(np.square(exact - exact[query]).sum(axis=1))
        distance[query] = np.inf
        order = np.lexsort((np.arange(300), distance))[:5]
        assert [v for v, _ in found[query]] == order.tolist()
        assert np.allclose([s for _, s in found[query]], distance[order])
    assert len(found) == 30
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_nearest_replicates_no_vectors_through_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    search = lambda: neighbours.nearest(df, F.col("vec_id") % 10 == 0, 5)
    whole = search().collect()
    for name, size in (("QUERY_TILE", 9), ("CANDIDATE_TILE", 30), ("QUERY_BLOCK", 4), ("CANDIDATE_BLOCK", 11)):
        monkeypatch.setattr(neighbours, name, size)
    found = search()
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_pages_come_back_from_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "RECORDS", 3)
    # Made-up pages: copies, separators inside payloads, one longer than several segments.
    long, tricky = "ü<p>" * 20_000, "a\r\n\r\nWARC/1.1\r\n\r\n" * 100
    pages = [(1, "http://a", long), (2, "http://b", tricky), (3, None, tricky), (4, "http://d", None), (5, "http://e", "same"), (6, "http://f", "same"),
             (7, "http://g", tricky), (8, "http://h", long), (8, "http://h", long)]
    folder = fresh_path(spark, "archive-test")
    web_archives.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    rows = web_archives.read_pages(spark, folder).collect()
    html, stored = {p: (h or "").encode() for p, _, h in pages}, {2: 7, 3: 7, 1: 8}
    assert sorted(r["page_id"] for r in rows) == [1, 2, 3, 4, 5, 6, 7, 8, 8]
    for r in rows:
        payload = html[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["refers_to"] == stored.get(r["page_id"]) and r["intact"]
        assert r["payload"] == (None if r["page_id"] in stored else payload)


def test_framing_is_undone():
    for size in (0, 1, 4096, 10_000):
        assert web_archives.unchunked(web_archives.chunked(b"x" * size)) == b"x" * size


def test_empty_table_gives_no_pages(spark):
    folder = fresh_path(spark, "archive-test")
    web_archives.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archives.read_pages(spark, folder).count() == 0

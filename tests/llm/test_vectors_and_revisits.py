"""Vector search against brute force; revisit resolution on made-up archive records."""

import datetime

import numpy as np

from trackflow.llm import revisits, vector_search


def test_nearest_vectors(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(1500, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 12, 1), (5002, [float("nan")] * 12, 1), (5003, [1.0, None] * 6, 1), (None, [1.0] * 12, 1), (5004, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard int")
    got = vector_search.nearest(table.where("vec_id % 50 = 0 or vec_id > 5000"), table, 10).toPandas()
    assert set(got.query_id) == set(range(0, 1500, 50))
    exact = np.round(vectors.astype(float) @ vectors.astype(float).T, 9)  # equal vectors tie
    hits = 0
    for query, found in got.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(1500), -exact[query])) if i != query][:10]
        assert found.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found.score, [exact[query, i] for i in found.vec_id])
        hits += len(set(order) & set(found.vec_id))
    assert hits / len(got) > 0.9
    assert vector_search.nearest(table.limit(0), table, 10).count() == 0
    assert vector_search.nearest(table.limit(0), table.limit(0), 10).count() == 0


def test_revisits(spark):
    def at(hour):
        return datetime.datetime(2026, 1, 1, hour)

    page = "https://www.example.com/a/?b=2&a=1#top"
    rows = [
        (1, page, at(1), 200, {"ETag": "x", "Content-Type": "text/html", "Date": "1"}, "one"),
        (2, page, at(3), 200, {"ETag": "y"}, "two"),
        (3, "http://example.com/a?a=1&b=2&utm_source=q", at(2), 304, {"etag": "W/x", "date": "2", "Content-Type": "no"}, None),
        (4, page, at(4), 304, {"ETag": "x"}, None),
        (5, page, at(1), 304, {}, None),
        (6, None, at(4), 304, None, None),
        (7, "http://other.example.com/", at(4), 304, None, None),
        (8, page, at(5), 304, None, None),
        (9, page, None, 304, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload string")
    got = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: r.outcome for i, r in got.items()} == {3: "resolved", 4: "changed", 5: "missing", 6: "missing", 7: "missing", 8: "resolved", 9: "missing"}
    assert (got[3].payload, got[3].headers) == ("one", {"etag": "W/x", "date": "2", "content-type": "text/html"})
    assert (got[8].payload, got[8].response_id) == ("two", 2)
    assert revisits.resolve_revisits(table.limit(0)).count() == 0

import json

from trackflow.sources import fetch


def test_playlist_crawl_calls_each_playlist_once_and_keeps_page_order(spark):
    # A made-up service for the test: playlist "pN" has N pages; page 1 fails once, then succeeds.
    calls = spark.sparkContext.accumulator(0)

    def fake_fetch(pid):
        calls.add(1)
        pages = int(pid[1:])
        for page in range(pages):
            if page == 1:
                yield page, 503, None
            yield page, 200, json.dumps({"items": [], "offset": page})

    playlists = spark.createDataFrame([(f"p{n}",) for n in range(1, 6)] + [("p3",)], "playlist_id string")
    rows = fetch.fetch_playlist_pages(playlists, fake_fetch, partitions=3).collect()
    assert calls.value == 5
    for n in range(1, 6):
        mine = [r for r in rows if r.playlist_id == f"p{n}"]
        assert sorted(r.page for r in mine if r.http_status == 200) == list(range(n))
        assert sum(r.http_status == 503 for r in mine) == (1 if n > 1 else 0)
    assert all(r.fetched_at is not None for r in rows)


def test_feature_lookup_batches_and_keeps_misses(spark):
    # A made-up feature service for the test: knows ids ending in an even digit.
    sizes = spark.sparkContext.accumulator(0)
    oversized = spark.sparkContext.accumulator(0)

    def fake_batch(ids):
        sizes.add(len(ids))
        oversized.add(int(len(ids) > 8))
        return {i: json.dumps({"id": i, "tempo": 120}) for i in ids if int(i[-1]) % 2 == 0}

    ids = spark.createDataFrame([(f"t{n}",) for n in range(57)] + [("t4",), (None,)], "id string")
    got = {r.track_id: r.payload for r in fetch.fetch_features(ids, fake_batch, batch_size=8, partitions=4).collect()}
    assert set(got) == {f"t{n}" for n in range(57)}
    assert sizes.value == 57
    assert oversized.value == 0
    for k, v in got.items():
        assert (v is not None) == (int(k[-1]) % 2 == 0)

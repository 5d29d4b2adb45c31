"""Catalogue versions that continue from one another, on made-up pages, against a plain replay."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from trackflow.plans.catalogue import update_catalogue
from trackflow.plans.workspace import VERSION_SCHEMA, Workspace, commit_version, current_version

PAGES = "playlist_id string, page int, fetched_at timestamp, http_status int, body string"
START = datetime(2026, 2, 1, tzinfo=timezone.utc)


def page(playlist, number, hours, tracks, status=200):
    items = [{"track": {"id": i, "name": title}} for i, title in tracks]
    return playlist, number, START + timedelta(hours=hours), status, json.dumps({"items": items}) if status == 200 else None


CRAWL = [
    page("p1", 0, 1, [("a", "a1"), ("b", "b1"), ("a", "a2")]),
    page("p2", 0, 1, [("b", "b2")]),
    page("p1", 0, 30, [("a", "a3"), ("c", None)]),
    page("p1", 0, 30, [("a", "a3"), ("c", None)]),
    page("p1", 1, 20, [("a", "late"), ("c", "late"), ("d", "late")]),
    page("p2", 0, 55, [], 503),
    page("p9", 0, 56, [("a", "playlist not listed")]),
    page("p2", 0, 300, [("e", "e1")]),
]


@pytest.fixture(scope="module")
def inputs(spark):
    playlists = spark.createDataFrame([("p1", 2), ("p2", 1)], "playlist_id string, list_rank long")
    docs = spark.createDataFrame([("x", START, '{"a": "old", "z": "old", "z": "kept"}')], "path string, saved_at timestamp, body string")
    return playlists, docs


def deliver(spark, inputs, *deliveries):
    """Run one update per delivery, each with all pages so far; returns the last catalogue and the pages read."""
    ws, known, read = Workspace.fresh(spark, "test_catalogue"), [], []
    for i, rows in enumerate(deliveries):
        known += rows
        update = update_catalogue(spark, ws, f"2026020{i + 1}", spark.createDataFrame(known, PAGES), *inputs)
        assert current_version(spark, ws) == update.version.previous
        commit_version(spark, ws, update.version)
        read.append(update.page_counts["pages"])
    rows = spark.read.schema(VERSION_SCHEMA).parquet(current_version(spark, ws)).collect()
    return {r.id: (r.title, r.o.fetched_at.astimezone(timezone.utc) if r.o.src else None) for r in rows}, read


def test_deliveries_in_any_split_give_the_same_catalogue(spark, inputs):
    at = {h: START + timedelta(hours=h) for h in (1, 20, 30, 300)}
    expected = {"a": ("a3", at[30]), "b": ("b1", at[1]), "c": (None, at[30]), "d": ("late", at[20]), "e": ("e1", at[300]), "z": ("kept", None)}
    once, read = deliver(spark, inputs, CRAWL)
    assert once == expected and read == [8]
    late, read = deliver(spark, inputs, CRAWL[:4], CRAWL[4:], [])
    assert late == expected and read == [4, 4, 0]
    assert deliver(spark, inputs, [], CRAWL) == (expected, [0, 8])
    backwards, read = deliver(spark, inputs, CRAWL[5:], CRAWL[3:5], CRAWL[1:2] + CRAWL[:1])
    assert backwards == expected and read == [3, 2, 2]


def test_an_earlier_date_continues_from_its_own_past(spark, inputs):
    ws = Workspace.fresh(spark, "test_catalogue_rerun")
    for ds, rows in (("20260201", CRAWL[:2]), ("20260202", CRAWL[:4]), ("20260201", CRAWL[:2])):
        update = update_catalogue(spark, ws, ds, spark.createDataFrame(rows, PAGES), *inputs)
        commit_version(spark, ws, update.version)
    titles = {r.id: r.title for r in spark.read.parquet(update.version.path).collect()}
    assert titles == {"a": "a2", "b": "b1", "z": "kept"}
    assert "ds=20260202" in current_version(spark, ws)

import json

import pytest
from pyspark.sql import functions as F

from trackflow.operators import features
from trackflow.sources import tables as T


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_payloads_are_json_text_even_when_strings(spark):
    # Made-up payloads: strings that look like other JSON values keep their quotes.
    values = ['"abc"', '"{\\"id\\":\\"x\\"}"', '"12"', "12", '"true"', "true", "null", '{"id":"y"}', '" [1]"', '"\\u007b}"']
    body = "{" + ",".join(f'"k{i}":{v}' for i, v in enumerate(values)) + "}"
    docs = spark.createDataFrame([("p", "20260202", 1, body), ("q", "20260202", 1, '{"k0":"abc","k0":"track"}')],
                                 "path string, ds string, run_id long, body string")
    for resolve in (False, True):
        entries = features.doc_entries(docs.where("path = 'p'"), resolve)
        got = {r.track_id: None if r.payload is None else json.loads(r.payload) for r in entries.collect()}
        assert got == json.loads(body)
    assert [r.payload for r in features.doc_entries(docs.where("path = 'q'"), True).collect()] == ['"track"']
    flat = {r.entry_key: r.id for r in features.flatten_payloads(features.doc_entries(docs.where("path = 'p'"))).collect()}
    assert flat["k1"] == "k1" and flat["k7"] == "y"


def test_payload_fields_are_listed_with_their_types(spark):
    payloads = [
        """{"a": 1, "b": "1", "c": null, "d": [1], "e": {"a": "in"}, "f": true, "g": "true", "h": 0.0}""",
        """{"a": "x", "a": 2.5, "A": 1, "new": "{"}""",
        """{"e": {"x": 1, "x": 2}, "b": "[1", "f": false, "a": -1e3, "d": [], "c": null, "z": "plain"}""",
        "{}", '"text"', "7", None]
    entries = spark.createDataFrame([("20260201", p) for p in payloads] + [("20260202", '{"a": []}'), ("20260203", "{}")], "ds string, payload string")
    # Payloads reach the inventory as the documents' parser writes them, without white space.
    compact = entries.withColumn("payload", F.regexp_replace("payload", "([:,]) ", "$1"))
    got = {tuple(r) for r in features.payload_fields(compact).collect()}
    first = {("a", "number", 3), ("b", "string", 2), ("c", "null", 2), ("d", "array", 2), ("e", "object", 2), ("f", "boolean", 2),
             ("g", "string", 1), ("h", "number", 1), ("A", "number", 1), ("new", "string", 1), ("z", "string", 1)}
    assert got == {("20260201", *f, 4) for f in first} | {("20260202", "a", "array", 1, 1)}


def test_rejected_documents_are_not_parsed_in_the_scan(spark, small):
    rejected = features.rejected_documents(T.feature_docs(spark, small))
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and "from_json" not in plan[plan.index("Repartition"):]


def test_a_payload_is_parsed_once_for_all_its_fields(spark):
    entries = spark.createDataFrame([("20260202", "a", '{"energy": 0.5, "tempo": 90}')], "ds string, track_id string, payload string")
    flat = features.flatten_payloads(entries)
    assert [(r.id, r.energy, r.tempo, r.key) for r in flat.collect()] == [("a", 0.5, 90.0, None)]
    flat = flat.where("id is not null and energy is not null and tempo is not null")
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

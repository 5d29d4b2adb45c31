import pytest
from pyspark.sql import functions as F

from trackflow.functions.jsontext import object_members, root_problem, with_resolved_members

from tests.replay import root_problem as py_root_problem

# Made-up document bodies covering every root kind and the lenient forms Spark would accept.
BODIES = ['{"a":"x","b":null,"a":"y"}', "[1,2]", "null", '"str"', "", '{"a":1', "{}", '  {"z":"q"} ',
          '{"a":1} xx', '{"a":1}]', '{"a":1}}', '[1]]', "{'a':1}", '{"a":NaN}', "1,2", "5", "true", '{"a":{"b":[1,{"c":2}]}}', "\n"]


def test_root_problem_matches_python_json(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = dict(df.select("body", root_problem(F.col("body")).alias("r")).collect())
    assert got == {b: py_root_problem(b) for b in BODIES}


def test_members_keep_repeats_in_order_and_last_occurrence_resolves(spark):
    df = spark.createDataFrame([('{"a":"x","b":null,"a":"y","c":{"id":1}}',)], "body string")
    m = df.select(object_members(F.col("body")).alias("m")).collect()[0]["m"]
    assert [(x["pos"], x["key"], x["value"]) for x in m] == [(0, "a", "x"), (1, "b", None), (2, "a", "y"), (3, "c", '{"id":1}')]
    last = with_resolved_members(df, "body", "m").collect()[0]["m"]
    assert {x["key"]: x["value"] for x in last} == {"a": "y", "b": None, "c": '{"id":1}'}


@pytest.mark.parametrize("body", ["[]", "null", '"x"', "{broken"])
def test_non_objects_have_no_members(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(object_members(F.col("body")).alias("m")).collect()[0]["m"] is None

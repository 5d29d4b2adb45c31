import math

import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import functions as F

from trackflow.sources import files
from trackflow.sources import tables as T
from trackflow.sources.workspace import new_run_dir

# Made-up titles with every character class a CSV or JSON writer can trip over.
AWKWARD = [("1", None), ("2", ""), ("3", "\\N"), ("4", ' a, "b" \n c\\ '), ("5", "null"), ("6", "ñ 🌙 café"),
           ("7", "  edge  "), ("8", "line1\r\nline2"), ("9", '"'), ("10", ","), ("11", "a\rb"), ("12", "end\r"), ("13", "\0")]


def test_csv_roundtrip_keeps_awkward_titles(spark):
    path = new_run_dir(spark, "test_csv")
    files.write_csv(spark.createDataFrame(AWKWARD, "id string, title string"), path)
    back = files.read_csv(spark, path, "id string, title string").collect()
    assert sorted(map(tuple, back)) == sorted(AWKWARD)


def test_keyed_json_roundtrip_keeps_nulls(spark):
    path = new_run_dir(spark, "test_keyed")
    df = spark.createDataFrame(AWKWARD, "id string, title string")
    assert files.write_keyed_json(df, path, shard_rows=3) == math.ceil(len(AWKWARD) / 3)
    back = files.read_keyed_json(spark, path).collect()
    assert sorted(map(tuple, back)) == sorted(AWKWARD)
    assert files.read_text_docs(spark, path).count() == math.ceil(len(AWKWARD) / 3)


def test_json_arrays_roundtrip(spark):
    path = new_run_dir(spark, "test_arrays")
    files.write_json_arrays(spark.createDataFrame(AWKWARD, "id string, title string"), path, shard_rows=4)
    back = files.read_json_arrays(spark, path, "id string, title string").collect()
    assert sorted(map(tuple, back)) == sorted(AWKWARD)
    docs = files.read_text_docs(spark, path).collect()
    assert all(d["body"].startswith("[") and d["body"].endswith("]") for d in docs)
    assert any('"title":null' in d["body"] for d in docs)


def test_snapshot_rewrites_only_its_dates(spark):
    path = new_run_dir(spark, "test_snapshot")
    files.write_snapshot(spark.createDataFrame([("a", "20260201"), ("b", "20260202")], "v string, ds string"), path)
    files.write_snapshot(spark.createDataFrame([("c", "20260202")], "v string, ds string"), path, replace=True)
    back = files.read_snapshot(spark, path, "v string, ds string").collect()
    assert sorted(map(tuple, back)) == [("a", "20260201"), ("c", "20260202")]


def test_snapshot_replaces_a_date_that_has_no_rows_now(spark):
    path = new_run_dir(spark, "test_snapshot_emptied")
    rows = spark.createDataFrame([("a", "20260201"), ("b", "20260202")], "v string, ds string")
    files.write_snapshot(rows, path)
    files.write_snapshot(rows.where("v = 'none'"), path, replace=True, values=["20260202"])
    assert [tuple(r) for r in files.read_snapshot(spark, path, "v string, ds string").collect()] == [("a", "20260201")]


def test_a_stopped_snapshot_write_leaves_the_old_rows(spark):
    path = new_run_dir(spark, "test_snapshot_stopped")
    schema = "v int, ds string"
    files.write_snapshot(spark.createDataFrame([(1, "20260201")], schema), path)
    failing = spark.createDataFrame([(1, "20260201"), (0, "20260201")], schema).selectExpr("cast(1 / v as int) v", "ds")
    with pytest.raises(ArithmeticException):
        files.write_snapshot(failing, path, replace=True, values=["20260201"])
    assert [r.v for r in files.read_snapshot(spark, path, schema).collect()] == [1]
    assert files.read_snapshot(spark, path, schema, "20260202").count() == 0


def test_sinks_never_replace_existing_data_unless_asked(spark):
    path = new_run_dir(spark, "test_no_replace")
    df = spark.createDataFrame([("a", "x")], "id string, title string")
    files.write_json_lines(df, f"{path}/jl")
    files.write_csv(df, f"{path}/csv")
    for write in (files.write_json_lines, files.write_csv):
        with pytest.raises(AnalysisException):
            write(df, f"{path}/{'jl' if write is files.write_json_lines else 'csv'}")
    files.write_json_lines(spark.createDataFrame([("b", "y")], "id string, title string"), f"{path}/jl", replace=True)
    assert [r.id for r in files.read_json_lines(spark, f"{path}/jl", "id string, title string").collect()] == ["b"]


def test_a_table_of_one_row_group_is_dealt_although_it_has_many_splits(spark, small, tmp_path):
    path = tmp_path / "playlist_pages.parquet"
    T.playlist_pages(spark, small).coalesce(1).write.parquet(str(path))
    size = max(f.stat().st_size for f in path.iterdir())
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // 10))
    try:
        held = [r["count"] for r in T.playlist_pages(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(held) == T.playlist_pages(spark, small).count() and max(held) < sum(held) / 2

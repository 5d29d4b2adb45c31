"""File formats the jobs exchange: keyed JSON shards, JSON-array shards, JSON Lines, CSV, snapshots.

Shards are sized from a row count so that no single task or file grows with the whole dataset:
rows are hashed on their key into ``ceil(rows / shard_rows)`` shards, and each shard is written
as one file holding one JSON document.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


DEFAULT_SHARD_ROWS = 50_000

# The CSV dialect used on both sides (writer and reader or table). Values are written quoted only
# when needed, a quote is escaped by doubling it, white space is kept, records may span lines,
# and a null is a marker that no title is likely to be, so that empty strings, the text \N and a
# lone U+0000 stay text.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000null\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",  # else a carriage return inside a value ends up as a line feed
    "encoding": "UTF-8",
}


def shard_count(rows: int, shard_rows: int = DEFAULT_SHARD_ROWS) -> int:
    return max(1, math.ceil(rows / shard_rows))


def _mode(replace: bool) -> str:
    """Sinks replace existing data only when asked; by default an existing target is an error."""
    return "overwrite" if replace else "errorifexists"


def _shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _write_one_doc_per_file(docs: DataFrame, path: str, replace: bool) -> None:
    """``docs`` has columns (shard, doc); each shard's single document becomes one file."""
    (docs.repartition("shard").write.mode(_mode(replace)).partitionBy("shard").option("compression", "none").text(path))


def _json_string(name: str) -> Column:
    """A string column as a JSON literal: escaped and quoted, or ``null``."""
    wrapped = f"to_json(array(`{name}`))"  # '["text"]' or '[null]'
    return F.expr(f"substring({wrapped}, 2, length({wrapped}) - 2)")


def write_keyed_json(df: DataFrame, path: str, key: str = "id", value: str = "title",
                     value_is_json: bool = False, shard_rows: int = DEFAULT_SHARD_ROWS, replace: bool = False) -> int:
    """Write ``{key: value, ...}`` objects, one per shard file; null values stay JSON null.

    With ``value_is_json`` the values are JSON text already (payloads) and are embedded as they are.
    With ``replace`` an existing folder at ``path`` is replaced. Returns the number of shards written.
    """
    shards = shard_count(df.count(), shard_rows)
    _write_one_doc_per_file(keyed_documents(df, shards, key, value, value_is_json), path, replace)
    return shards


def keyed_documents(df: DataFrame, shards: int, key: str = "id", value: str = "title", value_is_json: bool = False) -> DataFrame:
    """The rows as ``{key: value, ...}`` objects: one (shard, doc) row per shard that has any."""
    k = _json_string(key)
    v = F.coalesce(F.col(value), F.lit("null")) if value_is_json else _json_string(value)
    frag = F.concat(k, F.lit(":"), v)
    return (df.select(_shard_of(F.col(key), shards).alias("shard"), frag.alias("frag"))
              .groupBy("shard")
              .agg(F.concat(F.lit("{"), F.concat_ws(",", F.collect_list("frag")), F.lit("}")).alias("doc")))


def read_text_docs(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one row: (path, body)."""
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))


def read_keyed_json(spark: SparkSession, path: str, key: str = "id", value: str = "title") -> DataFrame:
    """Read keyed JSON objects back as (key, value) rows; a key repeated in one object keeps its last value."""
    from trackflow.functions.jsontext import with_resolved_members

    docs = with_resolved_members(read_text_docs(spark, path), "body", "members")
    return (docs.select(F.explode_outer("members").alias("m")).where("m is not null")
                .select(F.col("m.key").alias(key), F.col("m.value").alias(value)))


def write_json_arrays(df: DataFrame, path: str, key: str = "id", shard_rows: int = DEFAULT_SHARD_ROWS,
                      replace: bool = False) -> int:
    """Write records as JSON arrays of objects, one array per shard file; null fields are kept."""
    shards = shard_count(df.count(), shard_rows)
    cols = df.columns
    docs = (df.select(_shard_of(F.col(key), shards).alias("shard"), F.struct(*cols).alias("r"))
              .groupBy("shard")
              .agg(F.to_json(F.collect_list("r"), {"ignoreNullFields": "false"}).alias("doc")))
    _write_one_doc_per_file(docs, path, replace)
    return shards


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read shards that each hold one JSON array of records, under a fixed record schema."""
    return (spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("mode", "FAILFAST").json(path))


def write_json_lines(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a JSON Lines dataset, replacing the one at ``path`` when ``replace`` (null fields are
    omitted; read it back with a schema)."""
    df.write.mode(_mode(replace)).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a headerless CSV dataset in :data:`CSV_OPTIONS`, replacing the one at ``path`` when ``replace``."""
    df.write.mode(_mode(replace)).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def write_snapshot(df: DataFrame, path: str, partition: str = "ds", replace: bool = False,
                   values: Iterable[str] = ()) -> None:
    """Write rows under one folder per ``partition`` value. With ``replace`` the values present are
    replaced whole and other values are left alone; otherwise rows are added beside what is there.
    The values named in ``values`` are replaced even if ``df`` has no rows for them.

    Every write goes to a new folder. All its values change in one step, when their entry in the
    snapshot's log is written last: a stopped write leaves the old rows readable.
    """
    run = uuid.uuid4().hex
    df.write.partitionBy(partition).parquet(f"{path}/run={run}")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/run={run}").inputFiles()
    present = {unquote(re.search(rf"/{partition}=([^/]*)/[^/]*$", name)[1]) for name in written}
    entries = [(value, run if value in present else None, replace) for value in sorted(present | set(values))]
    if entries:
        (df.sparkSession.createDataFrame(entries, "value string, run string, replaces boolean")
           .withColumn("at", F.lit(datetime.now(timezone.utc))).coalesce(1).write.mode("append").json(f"{path}/_log"))


def read_snapshot(spark: SparkSession, path: str, schema: str, ds: str | Iterable[str] | None = None,
                  partition: str = "ds") -> DataFrame:
    """Read a dated snapshot; with ``ds``, one date or several, only their folders are scanned."""
    wanted = None if ds is None else {ds} if isinstance(ds, str) else set(ds)
    folders: dict[str, list[str]] = {}
    for entry in spark.read.schema("value string, run string, replaces boolean, at timestamp").json(f"{path}/_log").orderBy("at").collect():
        if entry["replaces"]:
            folders[entry["value"]] = []
        if entry["run"]:
            folders.setdefault(entry["value"], []).append(f"{path}/run={entry['run']}/{partition}={entry['value']}")
    current = [folder for value, found in folders.items() if wanted is None or value in wanted for folder in found]
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*current).select(*StructType.fromDDL(schema).names)


def replace_external_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Drop ``name`` (its files stay) and create it again as a CSV table over ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    struct = spark.createDataFrame([], schema).schema
    return spark.catalog.createTable(name, path=path, source="csv", schema=struct, **CSV_OPTIONS)

"""Feature-document operators: keyed documents of audio-feature payloads, one run per date.

A document is a JSON object ``{track_id: payload | null}``. Documents are parsed where they sit
(no shuffle): members are read in order, repeated keys resolved to their last occurrence inside
the row, and only then exploded into entry rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.jsontext import (has_member, last_occurrence, member_json, member_types, object_members, root_problem,
                                           sorted_by_key, string_members, with_resolved_members)
from trackflow.functions.vocab import FEATURE_TYPES, FEATURES

PAYLOAD_SCHEMA = ", ".join([f"`{n}` {t}" for n, t in FEATURE_TYPES] + ["`id` string"])
FEATURE_COLUMNS = ", ".join(f"{n} {t}" for n, t in FEATURE_TYPES)
FLAT_SCHEMA = "entry_key string, id string, " + FEATURE_COLUMNS
CLEAN_SCHEMA = "id string, title string, " + FEATURE_COLUMNS
SNAPSHOT_SCHEMA = "track_id string, has_features boolean, payload string, ds string"


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a JSON object, with reason 'not_json' or 'not_object'.

    Spark would move a filter on the reason into the scan, and parse there in as few tasks as the table
    has row groups. It leaves a filter on exploded values where it is.
    """
    return (docs.select("path", "ds", "run_id", F.explode_outer(F.array(root_problem(F.col("body")))).alias("reason"))
                .where(F.col("reason").isNotNull()))


def latest_runs(docs: DataFrame, ds: str | None = None) -> DataFrame:
    """Only the documents of the largest run_id of each run date (optionally of one date).

    The per-date maximum is one row per run date, so it is broadcast to the documents.
    """
    if ds is not None:
        docs = docs.where(F.col("ds") == F.lit(ds))
    best = docs.groupBy("ds").agg(F.max("run_id").alias("run_id"))
    return docs.join(F.broadcast(best), ["ds", "run_id"], "left_semi")


def doc_entries(docs: DataFrame, resolve: bool = False) -> DataFrame:
    """One row per member of each object document: (path, ds, run_id, pos, track_id, payload).

    ``payload`` is the member's JSON text. With ``resolve`` a key repeated in one document keeps only
    its last occurrence.
    Non-object bodies give no rows. (Empty rows are dropped after the outer explode: an inner one makes
    Spark test the parsed array in the scan, where it is parsed a second time.)
    """
    keep = [c for c in ("path", "ds", "run_id", "written_at") if c in docs.columns]
    docs = docs.select(*keep, "body", string_members(F.col("body")).alias("strings"))
    if resolve:
        docs = with_resolved_members(docs, "body", "members")
    else:
        docs = docs.withColumn("members", object_members(F.col("body")))
    return (docs.select(*keep, "strings", F.explode_outer("members").alias("m")).where("m is not null")
                .select(*keep, F.col("m.pos").alias("pos"), F.col("m.key").alias("track_id"),
                        member_json(F.col("m"), F.col("strings")).alias("payload")))


def snapshot_rows(docs: DataFrame) -> DataFrame:
    """Raw snapshot rows of the latest run of each date: (track_id, has_features, payload, ds)."""
    e = doc_entries(latest_runs(docs), resolve=True)
    return e.select("track_id", F.col("payload").isNotNull().alias("has_features"), "payload", "ds")


def payload_fields(entries: DataFrame) -> DataFrame:
    """``(ds, field, json_type, payloads, total)``: the payloads of a date that have a field with a value
    of that type, out of all its payloads. A name repeated in a payload counts by its last value."""
    payloads = entries.where(F.col("payload").startswith("{"))
    fields = last_occurrence(F.col("fields"))
    # One row without field per payload counts the payloads themselves.
    rows = payloads.select("ds", sorted_by_key(member_types(F.col("payload"))).alias("fields")).select(
        "ds", F.explode_outer(F.concat(F.array(F.lit(None).cast("struct<key:string,pos:int,value:string>")), fields)).alias("f"))
    counts = rows.groupBy("ds", F.col("f.key").alias("field"), F.col("f.value").alias("json_type")).agg(F.count("*").alias("payloads"))
    total = F.max(F.when(F.col("field").isNull(), F.col("payloads"))).over(Window.partitionBy("ds"))
    return counts.withColumn("total", total).where(F.col("field").isNotNull())


def flatten_payloads(entries: DataFrame, carry: tuple[str, ...] = ("ds",)) -> DataFrame:
    """Typed rows of the non-null payloads: entry_key, id, and the thirteen feature fields, after
    those of the ``carry`` columns that the entries have.

    ``id`` is the payload's own ``id`` member whenever it has one, even a null one, else the key.
    Integers widen to double where the field is a double; link and unknown fields are dropped.
    """
    keep = [c for c in carry if c in entries.columns]
    # Spark parses a payload once for every field taken from the parsing expression, and once more for every
    # later filter on a field. It does neither with an exploded value.
    p = entries.where(F.col("payload").isNotNull()).select(
        *keep, "track_id", F.explode_outer(F.array(F.struct(
            has_member(F.col("payload"), "id").alias("has_id"), F.from_json("payload", PAYLOAD_SCHEMA).alias("fields")))).alias("parsed"))
    return p.select(
        *keep,
        F.col("track_id").alias("entry_key"),
        F.when(F.col("parsed.has_id"), F.col("parsed.fields.id")).otherwise(F.col("track_id")).alias("id"),
        *[F.col(f"parsed.fields.{n}").alias(n) for n in FEATURES],
    )


def flat_features(docs: DataFrame, ds: str | None = None) -> DataFrame:
    """Flattened payloads of the latest run of date ``ds`` (all dates when None, with a ds column)."""
    return flatten_payloads(doc_entries(latest_runs(docs, ds), resolve=True))


def clean_join(catalogue: DataFrame, flat: DataFrame) -> DataFrame:
    """Inner join of the catalogue (id, title) with flattened features on id; null ids never match."""
    feats = flat.where(F.col("id").isNotNull()).drop("entry_key")
    return catalogue.select("id", "title").join(feats, "id", "inner").select("id", "title", *FEATURES,
                                                                             *[c for c in feats.columns if c == "ds"])

"""Resolve "not modified" revisits in web archives to the full responses they stand for.

A crawler that gets status 304 stores a revisit record without the page. Its content is that of the
latest earlier full response from the same canonical URL, if the validators agree, under that
response's headers as updated by those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.corpus import stored

#: Headers that a "not modified" answer may renew.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
URL_PATTERN = r"^(?i:https?)://(?:[^/?#@]*@)?(?i:www\.)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
TRACKING_PATTERN = r"^(?:utm_[a-z]+|ref|fbclid|gclid)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """Host, path and sorted parameters, without scheme, ``www.``, default port, fragment, closing
    slash and tracking parameters. Null for what is no web address."""
    host, path, query = (F.regexp_extract(url, URL_PATTERN, i) for i in (1, 2, 3))
    parameters = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PATTERN)))
    return F.when(host != "", F.concat(
        F.regexp_replace(F.lower(host), ":(80|443)$", ""), F.regexp_replace(path, "/+$", ""),
        F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")))


def _headers(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ in case alone the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")


def latest_responses(records: DataFrame) -> DataFrame:
    """``(record_id, headers, response)`` for each revisit: the latest earlier full response, or null.

    Records are sorted by URL and time over all partitions, so that one URL's records may fill many
    tasks. Each task looks back over its own part; what comes from before it is the last response of
    the parts before, one row per part.
    """
    full = (F.col("status") == 200) & F.col("payload").isNotNull()
    narrow = records.select(
        "record_id", canonical_url(F.col("url")).alias("site"), "fetched_at",
        F.coalesce(full, F.lit(False)).alias("full"), (F.col("status") == 304).alias("revisit"),
        _headers(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    narrow = narrow.where("site is not null and fetched_at is not null and (full or revisit)")
    order = ["site", "fetched_at", "full", "record_id"]  # a response is not earlier than a revisit of the same time
    slots = stored(narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("slot", F.monotonically_increasing_id()), "timeline")
    slots = slots.withColumn("part", F.shiftright("slot", 33))
    response = F.when(F.col("full"), F.struct("site", F.col("record_id").alias("id"), "headers"))
    ends = slots.where("full").groupBy("part").agg(F.max_by(F.struct("site", F.col("record_id").alias("id"), "headers"), "slot").alias("end"))
    parts = slots.select("part").distinct().join(ends, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    own = F.last(response, ignorenulls=True).over(Window.partitionBy("part").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    latest = F.coalesce("own", "carried")
    return (slots.withColumn("own", own).where("revisit").join(F.broadcast(carried), "part")
            .select("record_id", "headers", F.when(latest["site"] == F.col("site"), latest).alias("response")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every revisit (status 304) in records (record_id, url, fetched_at, status, headers,
    payload) with distinct record ids.

    Returns record_id, outcome, response_id, headers and payload. Outcomes: ``resolved``; ``changed``
    when both have an entity tag, or else both a modification time, and these differ; ``missing``
    without an earlier full response, a usable URL or a time. Only resolved ones have the last three.
    """
    matched = latest_responses(records)
    ours, theirs = F.col("headers"), F.col("response.headers")
    same_time = F.try_element_at(ours, F.lit("last-modified")) == F.try_element_at(theirs, F.lit("last-modified"))
    agrees = F.coalesce(_tag(ours) == _tag(theirs), same_time, F.lit(True))
    renewed = F.map_filter(ours, lambda name, _: name.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    outcome = F.when(F.col("response").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    answers = stored(matched.select(F.col("record_id").alias("answered"), outcome.alias("outcome"), F.when(outcome == "resolved", F.col("response.id")).alias("response_id"),
                                    F.when(outcome == "resolved", merged).alias("headers")), "answers")
    revisits = records.where("status = 304").select("record_id")
    payloads = records.where("status = 200").select(F.col("record_id").alias("response_id"), "payload")
    return (revisits.join(answers, F.col("record_id") == F.col("answered"), "left").join(payloads, "response_id", "left")
            .select("record_id", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "response_id", "headers", "payload"))

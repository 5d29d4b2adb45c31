"""The track catalogue as a chain of versions, each made from the one before and the pages new since.

A version keeps, for every track, where in the crawl its title was written, and lists the pages that
went into it. The next run therefore reads only pages that no version of the chain has applied. A page
that arrives late still takes its place in crawl order: it loses to any later write, even one that an
earlier run applied.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.jsontext import with_resolved_members
from trackflow.functions.timecols import utc_date
from trackflow.operators import crawl
from trackflow.plans.workspace import VERSION_SCHEMA, Version, Workspace, lineage


@dataclass
class Update:
    """A written, not yet committed catalogue version and what was read for it."""

    version: Version
    page_counts: dict = field(default_factory=dict)


def stored_entries(catalog_docs: DataFrame) -> DataFrame:
    """Entries of stored catalogue documents, a key repeated in one body resolved to its last
    occurrence: (id, title, seq, pos) where seq/pos order entries for the merge."""
    resolved = with_resolved_members(catalog_docs.select("saved_at", "body"), "body", "members")
    return (resolved.select("saved_at", F.explode_outer("members").alias("m")).where("m is not null")
                        .select(F.col("m.key").alias("id"), F.col("m.value").alias("title"),
                                F.col("saved_at").alias("seq"), F.col("m.pos").alias("pos")))


def observe_page_health(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """Count fetched, failed and malformed (truncated or non-object) page rows of parsed pages
    while a later action reads them, instead of in a pass of their own."""
    health = Observation("page_health")
    return parsed.observe(health, F.count(F.lit(1)).alias("pages"),
                          F.coalesce(F.sum((F.col("http_status") != 200).cast("long")), F.lit(0)).alias("failed"),
                          F.coalesce(F.sum(F.col("malformed").cast("long")), F.lit(0)).alias("malformed")), health


def _fetched_on(days: list) -> "F.Column":
    """A condition on ``fetched_at``, one range for each run of successive days, so that it reaches the scan."""
    found = F.lit(False)
    while days:
        n = next((i for i in range(1, len(days)) if days[i] != days[i - 1] + timedelta(days=1)), len(days))
        start = datetime(days[0].year, days[0].month, days[0].day, tzinfo=timezone.utc)
        found |= (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(start + timedelta(days=n)))
        days = days[n:]
    return found


def not_yet_applied(spark: SparkSession, pages: DataFrame, ws: Workspace, version: Version) -> DataFrame | None:
    """The pages, if any, that no earlier version of the chain has applied; their keys are recorded for ``version``.

    Only keys are compared. Page bodies are read from the days that have new pages, and no others.
    """
    keys = pages.select(*crawl.PAGE_KEY).distinct()
    before = [v.pages for v in lineage(spark, ws, version.previous)]
    if before:
        keys = keys.join(spark.read.schema(crawl.PAGE_KEY_SCHEMA).parquet(*before), crawl.PAGE_KEY, "left_anti")
    keys.write.parquet(version.pages)
    new = spark.read.schema(crawl.PAGE_KEY_SCHEMA).parquet(version.pages)
    days = sorted(r.day for r in new.select(utc_date(F.col("fetched_at")).alias("day")).distinct().collect())
    if not days or not before:
        return pages if days else None
    return pages.where(_fetched_on(days)).join(new, crawl.PAGE_KEY, "left_semi")


def update_catalogue(spark: SparkSession, ws: Workspace, ds: str, pages: DataFrame, playlists: DataFrame,
                     catalog_docs: DataFrame) -> Update:
    """Write the catalogue of run date ``ds`` as a new version, from its predecessor and new pages.

    ``pages`` holds every page known for ``ds``, applied before or not. The first version of a
    workspace starts from ``catalog_docs``. The version counts once it is committed.
    """
    version = ws.new_version(spark, ds)
    if version.previous is None:
        stored = crawl.with_stored_order(stored_entries(catalog_docs))
    else:
        stored = spark.read.schema(VERSION_SCHEMA).parquet(version.previous)
    new = not_yet_applied(spark, pages, ws, version)
    writes, health = None, None
    if new is not None:
        parsed, health = observe_page_health(crawl.parse_pages(new))
        writes = crawl.writes_of_parsed(parsed, playlists)
    crawl.merge_into_catalogue(stored, writes).select("id", "title", "o").write.parquet(version.path)
    return Update(version, health.get if health else {"pages": 0, "failed": 0, "malformed": 0})

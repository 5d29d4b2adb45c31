"""Playlist crawl operators: parse raw page responses, unnest their items, resolve titles.

Crawl order is (fetched_at, list_rank, page, item_pos): later fetches win, and within one fetch
instant the crawl list's rank, the page number and the item position decide. Every operator that
needs "the last write" expresses it as ``max_by`` over that order, which Spark computes with a
partial (map-side) aggregation, so a track listed everywhere never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.jsontext import parse_object
from trackflow.functions.timecols import utc_date


# The fields of a playlist response that the jobs read.
PAGE_DOC = (
    "struct<`limit`:bigint,`total`:bigint,"
    "`items`:array<struct<`track`:struct<`id`:string,`name`:string,"
    "`artists`:array<struct<`id`:string,`name`:string>>>>>>"
)

PAGE_KEY = ["playlist_id", "page", "fetched_at"]
PAGE_KEY_SCHEMA = "playlist_id string, page int, fetched_at timestamp"
CRAWL_ORDER = ["fetched_at", "list_rank", "page", "item_pos"]
# A write's place among stored titles (src 0, by time saved and position) and crawl writes (src 1).
CRAWL_PLACE = "struct<src:int,fetched_at:timestamp,list_rank:bigint,page:int,item_pos:int>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed response, null unless status 200 with a JSON-object body),
    ``valid`` and ``malformed`` (status 200 but the body is not a JSON object)."""
    ok = F.col("http_status") == 200
    doc = F.when(ok, parse_object(F.col("body"), PAGE_DOC))
    return (pages.withColumn("doc", doc)
                 .withColumn("valid", ok & F.col("doc").isNotNull())
                 .withColumn("malformed", ok & F.col("doc").isNull()))


def parsed_pages(pages: DataFrame, until: datetime | None = None, since: datetime | None = None) -> DataFrame:
    """Fetched pages, optionally within [since, until), with their ``doc``: null, and so without items,
    when the body is no JSON object.

    Spark moves a filter on a parsed value into the scan and parses there once more, in as few tasks as
    the file has row groups. Steps that read items need no such filter.
    """
    if until is not None:
        pages = pages.where(F.col("fetched_at") < F.lit(until))
    if since is not None:
        pages = pages.where(F.col("fetched_at") >= F.lit(since))
    return parse_pages(pages.where(F.col("http_status") == 200))


def valid_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages whose body is a JSON object."""
    return parsed_pages(pages).where("valid")


def listed(pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Pages of playlists on the crawl list, with the playlist's ``list_rank``.

    The crawl list is small next to the pages; Spark broadcasts it when its measured size
    allows and shuffles both sides otherwise.
    """
    return pages.join(playlists.select("playlist_id", "list_rank"), "playlist_id", "inner")


def explode_items(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``doc.items`` with its 0-based ``item_pos`` (dropped elements count)."""
    keep = keep if keep is not None else [c for c in parsed.columns if c not in ("doc", "body", "valid", "malformed")]
    return (parsed.select(*keep, F.posexplode_outer(F.col("doc.items")).alias("item_pos", "item")).where("item_pos is not null")
                  .withColumn("item_pos", F.col("item_pos").cast("int")))


def listed_tracks(items: DataFrame) -> DataFrame:
    """Items with a track and a track id, as (…, track_id, title)."""
    return (items.where(F.col("item.track").isNotNull() & F.col("item.track.id").isNotNull())
                 .withColumn("track_id", F.col("item.track.id"))
                 .withColumn("title", F.col("item.track.name")))


def crawl_writes(pages: DataFrame, playlists: DataFrame, until: datetime | None = None,
                 since: datetime | None = None, with_artists: bool = False) -> DataFrame:
    """Every title write of the crawl: (playlist_id, page, fetched_at, list_rank, item_pos, track_id, title)."""
    vp = parsed_pages(pages.drop("valid", "malformed"), until, since)
    return writes_of_parsed(vp, playlists, with_artists)


def writes_of_parsed(parsed: DataFrame, playlists: DataFrame, with_artists: bool = False) -> DataFrame:
    """The title writes of pages already run through :func:`parse_pages` (invalid ones give none)."""
    vp = listed(parsed, playlists)
    items = explode_items(vp, ["playlist_id", "page", "fetched_at", "list_rank"])
    cols = ["playlist_id", "page", "fetched_at", "list_rank", "item_pos", "track_id", "title"]
    if with_artists:
        cols.append(F.col("item.track.artists").alias("artists"))
    return listed_tracks(items).select(*cols)


def crawl_order(prefix: int | None = None) -> Column:
    """The crawl order as one comparable struct, optionally led by a source rank."""
    fields = [F.col(c) for c in CRAWL_ORDER]
    if prefix is not None:
        fields = [F.lit(prefix).alias("src")] + fields
    return F.struct(*fields)


def last_write_wins(writes: DataFrame) -> DataFrame:
    """One (id, title) per track: the title of its last write in crawl order, even a null one."""
    return (writes.groupBy(F.col("track_id").alias("id"))
                  .agg(F.max_by("title", crawl_order()).alias("title")))


def with_stored_order(stored: DataFrame) -> DataFrame:
    """Stored entries (id, title, seq, pos) with their place before all crawl writes, as ``o``."""
    return stored.select("id", "title", F.struct(
        F.lit(0).alias("src"), F.col("seq").cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("list_rank"),
        F.lit(None).cast("int").alias("page"), F.col("pos").cast("int").alias("item_pos")).alias("o"))


def merge_into_catalogue(stored: DataFrame, writes: DataFrame | None) -> DataFrame:
    """Upsert crawl writes into a stored catalogue (id, title, o): new ids are added, written ids take
    the title last written in crawl order, other stored ids keep theirs; nothing is deleted.

    Both sides go through one aggregation keyed on id. Returns (id, title, o, origin) with the place
    ``o`` of the write that gave the title, and origin 'crawl' or 'stored'.
    """
    rows = stored.select("id", "title", "o")
    if writes is not None:
        rows = rows.unionByName(writes.select(F.col("track_id").alias("id"), F.col("title"), crawl_order(1).alias("o")))
    return (rows.groupBy("id")
             .agg(F.max_by(F.struct("title", "o"), F.col("o")).alias("w"))
             .select("id", "w.title", "w.o", F.when(F.col("w.o.src") == 1, "crawl").otherwise("stored").alias("origin")))


def title_changes(writes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Writes whose title differs (null-safely) from the previous write of the same track.

    A track listed everywhere has a huge share of all writes, so its history is not sorted in one
    task: writes are windowed per (track, time bucket), and the first write of each bucket is
    compared with the last write of the track's previous bucket, found from one summary row per
    (track, bucket).
    """
    bucket = F.floor(F.unix_micros(F.col("fetched_at")) / (bucket_seconds * 1_000_000))
    w = writes.withColumn("bucket", bucket)
    in_bucket = Window.partitionBy("track_id", "bucket").orderBy(*CRAWL_ORDER)
    w = w.withColumn("old_title", F.lag("title").over(in_bucket)).withColumn("n", F.row_number().over(in_bucket))
    last = (w.groupBy("track_id", "bucket").agg(F.max_by("title", crawl_order()).alias("last_title")))
    by_bucket = Window.partitionBy("track_id").orderBy("bucket")
    edges = last.select("track_id", "bucket", F.lag("last_title").over(by_bucket).alias("prev_last"),
                        F.lag("bucket").over(by_bucket).isNotNull().alias("has_prev"))
    j = w.join(edges, ["track_id", "bucket"])
    old = F.when(F.col("n") == 1, F.col("prev_last")).otherwise(F.col("old_title"))
    first_ever = (F.col("n") == 1) & ~F.col("has_prev")
    return (j.withColumn("old", old).where(~first_ever & ~F.col("old").eqNullSafe(F.col("title")))
             .select("track_id", "playlist_id", "page", "fetched_at", "item_pos", F.col("old").alias("old_title"),
                     F.col("title").alias("new_title")))


def newest_fetches(fetches: DataFrame) -> DataFrame:
    """The newest of the :func:`page_fetches` of every (playlist_id, page), by a partial aggregation."""
    return (fetches.groupBy("playlist_id", "page")
                   .agg(F.max_by(F.struct("fetched_at", "items"), F.col("fetched_at")).alias("w"))
                   .select("playlist_id", "page", "w.fetched_at", "w.items"))


def page_fetches(pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Fetches of listed playlists' pages, each with its items as one compact array.

    ``fetched_at`` is null where the body is no JSON object, so that such a fetch is never the newest.
    """
    compact = F.transform(F.col("doc.items"), lambda x: F.struct(x["track"]["id"].alias("track_id"),
                                                                  x["track"]["name"].alias("title"),
                                                                  x["track"].isNull().alias("no_track")))
    return listed(parsed_pages(pages), playlists).select(
        "playlist_id", "page", F.when(F.col("valid"), F.col("fetched_at")).alias("fetched_at"), compact.alias("items"))


def fetched_items(fetches: DataFrame) -> DataFrame:
    """The tracks of :func:`page_fetches`, one row each."""
    return (fetches.select("playlist_id", "page", "fetched_at", F.posexplode_outer("items").alias("item_pos", "it"))
                   .where(F.col("item_pos").isNotNull() & ~F.col("it.no_track") & F.col("it.track_id").isNotNull())
                   .select("playlist_id", "page", F.col("item_pos").cast("int").alias("item_pos"),
                           F.col("it.track_id").alias("track_id"), F.col("it.title").alias("title"),
                           "fetched_at"))


def current_contents(pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Items of the latest valid fetch of every (playlist_id, page) of listed playlists."""
    return fetched_items(newest_fetches(page_fetches(pages, playlists)))


def chart_history(pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """When each track was in each listed playlist, and at which places.

    A playlist's days are those with a valid page; a page not fetched on one of them keeps its items.
    Places count from 1 through all items of all pages. A track's ``entries`` are its days that follow
    none or a day without it; ``latest_place`` is null for tracks that have left.

    Which page version holds on which day, and how many items stand before it, is found on narrow rows.
    """
    ids = F.transform("doc.items", lambda x: x["track"]["id"])
    fetched = (listed(parsed_pages(pages), playlists)
               .select("playlist_id", "page", utc_date(F.col("fetched_at")).alias("day"), ids.alias("ids"),
                       F.when(F.col("valid"), F.col("fetched_at")).alias("at"))
               .groupBy("playlist_id", "page", "day").agg(F.max_by(F.struct("ids"), F.col("at")).alias("last"))
               .where("last is not null").select("playlist_id", "page", "day", "last.ids"))
    by_day = Window.partitionBy("playlist_id").orderBy("day")
    days = (fetched.select("playlist_id", "day").distinct().withColumn("n", F.row_number().over(by_day))
            .withColumn("last_n", F.max("n").over(Window.partitionBy("playlist_id"))))
    numbered = fetched.join(days, ["playlist_id", "day"]).withColumnRenamed("n", "since")
    replaced = F.lead("since").over(Window.partitionBy("playlist_id", "page").orderBy("since"))
    held = (numbered.withColumn("until", F.coalesce(replaced - 1, F.col("last_n")))
            .select("playlist_id", "page", "since", F.coalesce(F.size("ids"), F.lit(0)).alias("items"),
                    F.explode(F.sequence("since", "until")).alias("n")))
    earlier_pages = Window.partitionBy("playlist_id", "n").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.withColumn("before", F.coalesce(F.sum(F.greatest("items", F.lit(0))).over(earlier_pages), F.lit(0))).drop("items")
    places = (offsets.join(numbered.select("playlist_id", "page", "since", "ids"), ["playlist_id", "page", "since"])
              .select("playlist_id", "n", "before", F.posexplode("ids").alias("pos", "track_id")).where("track_id is not null")
              .groupBy("playlist_id", "track_id", "n").agg(F.min(F.col("before") + F.col("pos") + 1).alias("place")))
    previous = F.lag("n").over(Window.partitionBy("playlist_id", "track_id").orderBy("n"))
    return (places.withColumn("enters", F.coalesce(previous < F.col("n") - 1, F.lit(True))).join(days, ["playlist_id", "n"])
            .groupBy("playlist_id", "track_id")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
                 F.count_if("enters").alias("entries"), F.min("place").alias("best_place"),
                 F.min(F.when(F.col("n") == F.col("last_n"), F.col("place"))).alias("latest_place")))

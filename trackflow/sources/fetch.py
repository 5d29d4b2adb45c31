"""Distributed fan-out around a caller's HTTP client: crawl playlists, look up audio features.

The library holds no client or credentials. A caller passes a plain function that makes the
requests; Spark spreads the keys over tasks and each task calls the function for its share, in
Arrow batches. Results come back in the layouts the jobs read (``playlist_pages`` rows, and
entries with ``track_id`` and ``payload``), so they can be written as tables and fed to the daily flow.

A lost task is re-run and calls the service again for its keys, so write the returned DataFrame
once (for example to Parquet) before using it more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_ROWS = "playlist_id string, page int, fetched_at timestamp, http_status int, body string"
FEATURE_ROWS = "track_id string, answered boolean, payload string"

# One response of a playlist crawl: (page number, HTTP status, body text or None).
PageResponse = tuple[int, int, "str | None"]


def _spread(keys: DataFrame, partitions: int | None) -> DataFrame:
    n = partitions or keys.sparkSession.sparkContext.defaultParallelism
    return keys.repartition(n)


def fetch_playlist_pages(playlists: DataFrame, fetch: Callable[[str], Iterable[PageResponse]],
                         partitions: int | None = None) -> DataFrame:
    """Crawl every distinct ``playlist_id`` with ``fetch(playlist_id)``, which yields one
    ``(page, http_status, body)`` per request it made (retries included), in order.

    Each response is stamped with the UTC time it came back. Playlists are spread over
    ``partitions`` tasks (default: the cluster's parallelism); one playlist's pages stay in
    order within its task, since each page's request follows the previous page's link.
    """
    def crawl(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for pid in pdf["playlist_id"]:
                for page, status, body in fetch(pid):
                    rows.append((pid, int(page), datetime.now(timezone.utc), int(status), body))
            if rows:
                yield pd.DataFrame(rows, columns=["playlist_id", "page", "fetched_at", "http_status", "body"])

    keys = _spread(playlists.select("playlist_id").distinct(), partitions)
    return keys.mapInPandas(crawl, PAGE_ROWS)


def fetch_features(ids: DataFrame, fetch_batch: Callable[[list[str]], dict], batch_size: int = 100,
                   partitions: int | None = None) -> DataFrame:
    """Look up a payload for every distinct ``id`` with ``fetch_batch(ids)``, called with at most
    ``batch_size`` ids and returning ``{id: payload JSON text or None}``, or None if the request failed.

    Every id comes back exactly once as ``(track_id, answered, payload)``; an id the service does not
    know (missing from the answer, or answered with None) has a null payload, as a miss stays in the
    catalogue without features. Ids of a failed request are not ``answered``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def lookup(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            keys = [k for k in pdf["id"] if k is not None]
            for start in range(0, len(keys), batch_size):
                chunk = keys[start:start + batch_size]
                answer = fetch_batch(chunk)
                yield pd.DataFrame({"track_id": chunk, "answered": answer is not None,
                                    "payload": [(answer or {}).get(k) for k in chunk]})

    keys = _spread(ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct(), partitions)
    return keys.mapInPandas(lookup, FEATURE_ROWS)

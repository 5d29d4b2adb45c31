"""Folder layout of one job workspace and the catalogue version log.

``raw/`` holds inputs kept as received (feature snapshots, quarantined documents), ``final/``
the published results. A catalogue version becomes current only when its row is appended to
the version log, after all of its files are written, so a stopped run never leaves a
half-written version current, and every version stays on disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.crawl import CRAWL_PLACE
from trackflow.sources.workspace import new_run_dir

CATALOGUE_SCHEMA = "id string, title string"
# A version also has the place in crawl order of the write that gave each title.
VERSION_SCHEMA = f"{CATALOGUE_SCHEMA}, o {CRAWL_PLACE}"
LOG_SCHEMA = "ds string, version string, previous string, committed_at timestamp"


class StoppedRun(RuntimeError):
    """Raised when a run is stopped on purpose after one of its writes."""


@dataclass
class Version:
    """A catalogue version: its folder, that of the version it was made from, and its run date."""

    ds: str
    path: str | None
    previous: str | None = None

    @property
    def pages(self) -> str:
        """Keys of the pages that this version applied."""
        return self.path.replace("/catalog/versions/", "/catalog/pages/")


@dataclass
class Workspace:
    base: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(new_run_dir(spark, job))

    def new_version(self, spark: SparkSession, ds: str) -> Version:
        """A folder for a version that follows the last one committed for ``ds`` or a date before."""
        return Version(ds, f"{self.base}/catalog/versions/ds={ds}/v={uuid.uuid4().hex}", current_version(spark, self, ds))

    @property
    def version_log(self) -> str:
        return f"{self.base}/catalog/_log"

    def catalogue_json(self, ds: str) -> str:
        return f"{self.base}/catalog/json/ds={ds}"

    @property
    def feature_snapshot(self) -> str:
        return f"{self.base}/raw/features"

    @property
    def fetched_pages(self) -> str:
        """Responses of the playlist service, by run date."""
        return f"{self.base}/raw/playlist_pages"

    @property
    def fetched_features(self) -> str:
        """Documents made from the feature service's answers, by run date."""
        return f"{self.base}/raw/feature_docs"

    def answers(self, service: str) -> str:
        """A folder for the answers to one round of requests."""
        return f"{self.base}/raw/answers/{service}/{uuid.uuid4().hex}"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/raw/quarantine"

    def cleaned(self, ds: str) -> str:
        return f"{self.base}/raw/cleaned/ds={ds}"

    def genres(self, ds: str, fmt: str) -> str:
        return f"{self.base}/final/genres/{fmt}/ds={ds}"

    def published(self, fmt: str) -> str:
        return f"{self.base}/final/music_and_genres/{fmt}"

    @property
    def backfill(self) -> str:
        return f"{self.base}/final/genres_by_date"

    def new_catalogues(self) -> str:
        """A folder for the catalogues of several dates, written by one run."""
        return f"{self.catalogue_by_date}/v={uuid.uuid4().hex}"

    @property
    def catalogue_by_date(self) -> str:
        return f"{self.base}/catalog/by_date"

    @property
    def backfill_log(self) -> str:
        return f"{self.base}/final/_backfill_log"

    @property
    def model_store(self) -> str:
        return f"{self.base}/models"


def commit_version(spark: SparkSession, ws: Workspace, version: Version) -> None:
    row = [(version.ds, version.path, version.previous, datetime.now(timezone.utc))]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").json(ws.version_log)


def _log(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).json(path).orderBy("committed_at").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # nothing committed yet
            return []
        raise


def committed_versions(spark: SparkSession, ws: Workspace) -> list[Version]:
    """All committed versions, the last committed first."""
    return [Version(r["ds"], r["version"], r["previous"]) for r in reversed(_log(spark, ws.version_log))]


def current_version(spark: SparkSession, ws: Workspace, until: str = "99991231") -> str | None:
    """The version last committed for the latest run date (up to ``until``)."""
    return max((v for v in committed_versions(spark, ws) if v.ds <= until), key=lambda v: v.ds, default=Version("", None)).path


def lineage(spark: SparkSession, ws: Workspace, path: str | None) -> list[Version]:
    """The version at ``path`` and all those it was made from."""
    versions = {v.path: v for v in committed_versions(spark, ws)} if path else {}
    found = []
    while path:
        found.append(versions[path])
        path = versions[path].previous
    return found


def read_catalogue(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(version)


def mark_done(spark: SparkSession, path: str, dates: list[str], version: str) -> None:
    """Record ``dates`` as finished with the catalogues in ``version``, in one appended log file."""
    now = datetime.now(timezone.utc)
    spark.createDataFrame([(ds, version, None, now) for ds in dates], LOG_SCHEMA).coalesce(1).write.mode("append").json(path)


def done_dates(spark: SparkSession, path: str) -> dict[str, str]:
    """The finished dates, each with the folder of its last catalogue."""
    return {r["ds"]: r["version"] for r in _log(spark, path)}

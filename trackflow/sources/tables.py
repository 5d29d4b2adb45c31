"""The raw input tables, always read under fixed schemas (no inference pass, no schema drift)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "playlists": "playlist_id string, playlist_name string, list_rank bigint, owner_name string, "
    "follower_count bigint, created_at timestamp",
    "playlist_pages": "playlist_id string, page int, fetched_at timestamp, http_status int, body string",
    "catalog_docs": "path string, saved_at timestamp, body string",
    "feature_docs": "path string, ds string, run_id bigint, written_at timestamp, body string",
    "genre_labels": "track_id string, genre string, labeled_by string, labeled_at timestamp",
    "genre_forest": "model_id string, tree_id int, node_id int, feature string, threshold double, "
    "left_id int, right_id int, class_weights array<double>",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON text that every job parses: worth spreading over all cores.
PARSED = {"playlist_pages", "feature_docs", "catalog_docs"}


#: A scan with fewer splits than this holds a gigabyte at most (128 MB a split).
SMALL_SCAN = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan to more tasks where few of its splits hold most of them.

    Only one task reads a row group, so a table of a few large ones leaves most splits empty, and all its
    JSON would be parsed in as many tasks. A scan of fewer than ``SMALL_SCAN`` splits is always dealt, a
    larger one only if its fullest split holds clearly more than its share. Filters and column pruning
    still reach the scan.
    """
    splits = df.rdd.getNumPartitions()
    if splits < SMALL_SCAN:
        return df.repartition(SMALL_SCAN)
    # Counting reads no column of a table, but all of a stream's batch. Rows are dealt by their short columns,
    # which needs no sort of whole rows.
    held = df.groupBy(F.spark_partition_id().alias("split")).count().agg(F.max("count").alias("most"), F.sum("count").alias("rows")).first()
    tasks = min(splits, df.sparkSession.sparkContext.defaultParallelism)
    if held.rows is None or held.most * tasks <= 1.25 * held.rows:
        return df
    return df.repartition(splits, *[c for c in df.columns if c != "body"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``{root}/{name}.parquet``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return spread(df) if name in PARSED else df


def playlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlists")


def playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_pages")


def catalog_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_docs")


def feature_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_docs")


def genre_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_labels")


def genre_forest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_forest")

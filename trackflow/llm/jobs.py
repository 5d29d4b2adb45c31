"""Jobs over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm import (fill_in_middle, fingerprints, language_model, line_dedup, mixing, near_duplicates, packing,
                           personal_data, quality, secrets, vector_search)
from trackflow.llm.corpus import table

GOOD_QUALITY = 0.7


def _fold(folds: int) -> Column:
    """The fold a document belongs to, from its id; documents without id are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.duplicate_classes(table(spark, root, "documents"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return fingerprints.fingerprint_edits(table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    return personal_data.personal_data_digest(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mixture_sizes(table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_dedup.line_dedup_report(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model trained on four of five folds."""
    return language_model.score_documents(table(spark, root, "documents"), _fold(5) == 1)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents by a classifier fitted to the labels of three of four folds."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = quality.fit(quality.labelled_statistics(documents.where(~held_out), table(spark, root, "labels")))
    return quality.with_quality(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    return packing.piece_checksums(table(spark, root, "documents"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    return fill_in_middle.rearrangement_digest(table(spark, root, "documents"))


def secret_places(spark: SparkSession, root: str) -> DataFrame:
    return secrets.secrets_digest(table(spark, root, "documents"))

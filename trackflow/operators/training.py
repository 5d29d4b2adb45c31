"""Retraining the genre forest with MLlib and converting it to the node-table format.

MLlib stores a fitted forest's nodes as Parquet rows (tree id, node id, split, children, class
statistics); reading that table back with Spark turns it into the same node rows the scoring
job uses, so a retrained model drops in for the production one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.vocab import FEATURES, GENRES


def fit_pipeline(examples: DataFrame, label: str = "label", features: list[str] = FEATURES, trees: int = 40,
                 depth: int = 8, seed: int = 7) -> PipelineModel:
    """Fit an MLlib random forest that reads the named feature columns itself, ready to be saved for other jobs."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label",
                                    featureSubsetStrategy="sqrt", subsamplingRate=1.0, minInstancesPerNode=2)
    rows = examples.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("label"))
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), forest]).fit(rows)


def fit_forest(examples: DataFrame, label: str = "label", features: list[str] = FEATURES, trees: int = 40,
               depth: int = 8, seed: int = 7) -> RandomForestClassificationModel:
    """The forest alone of :func:`fit_pipeline`."""
    return fit_pipeline(examples, label, features, trees, depth, seed).stages[-1]


def forest_to_nodes(spark: SparkSession, model, path: str, model_id: str, features: list[str] = FEATURES,
                    n_classes: int = len(GENRES)) -> DataFrame:
    """Save an MLlib forest at ``path`` and read its node data back as node-table rows."""
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(f) for f in features])
    n = F.col("nodeData")
    is_leaf = n["leftChild"] < 0
    stats = n["impurityStats"]
    padded = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                         lambda i: F.coalesce(F.try_element_at(stats, i + 1), F.lit(0.0)))
    return data.select(
        F.lit(model_id).alias("model_id"),
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].cast("int").alias("node_id"),
        F.when(~is_leaf, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(~is_leaf, F.element_at(n["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(~is_leaf, n["leftChild"]).cast("int").alias("left_id"),
        F.when(~is_leaf, n["rightChild"]).cast("int").alias("right_id"),
        F.when(is_leaf, padded).alias("class_weights"),
    )

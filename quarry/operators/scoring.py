"""Score any table with a fitted or saved model of any kind: one typed ``prediction`` column."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering
from quarry.operators.models import load_model


def predictions(model: PipelineModel, kind: str, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction`` as a double.

    It is the class or value of a supervised model, the number of the nearest
    cluster, most probable component or main topic, or a rating to three
    decimals. It is NULL where a feature is missing, or a user or item unseen.
    """
    if kind == "als_ratings":
        return clustering.score_pairs(model, df)
    if kind == "kmeans":
        features = model.stages[0].getOrDefault("inputCols")
        told = clustering.assign_clusters(model, df, features).drop("distance").withColumnRenamed("cluster", "prediction")
    elif kind == "gaussian_mixture":
        k = len(model.stages[-1].weights)
        told = clustering.assign_components(model, df, k).drop("component_probability").withColumnRenamed("component", "prediction")
    elif kind == "lda_topics":
        k = model.stages[-1].getOrDefault("k")
        told = clustering.assign_topics(model, df, k).withColumnRenamed("topic", "prediction")
    else:
        told = model.transform(df)
    return told.withColumn("prediction", F.col("prediction").cast("double"))


def score_saved_model(spark: SparkSession, model_id: str, df: DataFrame) -> DataFrame:
    """Score ``df`` with the model saved under ``model_id`` (features are read by name)."""
    model, kind = load_model(spark, model_id)
    return predictions(model, kind, df)

"""Saving and loading trained models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ordermart.sources.tables import BatchFolder
from ordermart.workspace import new_folder


def publish_model(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    """Save a model as the next batch under ``path`` and return the reloaded copy.

    Scoring with the reloaded copy verifies that the saved model is complete.
    """
    folder = BatchFolder(spark, path or new_folder(spark, "model"))
    return PipelineModel.load(folder.publish(model.save).path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model published under ``path``."""
    return PipelineModel.load(BatchFolder(spark, path).latest().path)

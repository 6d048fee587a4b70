"""Click-probability job: learn from the log's effective impressions and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import model as M
from bidscope.plans import inputs


def click_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every effective impression with its click label and the click probability that a
    model of other sessions gives it."""
    return M.cross_scored_clicks(M.click_training_rows(inputs.events(spark, folder)))

"""Model jobs: learn from finished orders, score held-out orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takt import schemas
from takt.operators import models
from takt.sources.snapshots import conform
from takt.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "production_orders"), schemas.ORDERS)


def actual_hours_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted actual man-hours of held-out orders."""
    return models.actual_hours(_orders(spark, folder))


def overrun_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that held-out orders overrun their quote."""
    return models.overrun(_orders(spark, folder))

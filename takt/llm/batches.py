"""How many texts a Python worker holds at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Spark and the worker each keep a batch whole, so this bounds the memory of both.
BATCH_ROWS = 1_000
_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is; its session sends rows to Python in batches of ``BATCH_ROWS`` at most from now on."""
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(_KEY, "10000")) <= BATCH_ROWS:
        conf.set(_KEY, str(BATCH_ROWS))
    return texts

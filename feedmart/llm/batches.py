"""How many texts a Python task gets at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1_000


def use_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``TEXT_ROWS`` rows from now on.

    Spark's usual 10,000 rows are meant for numbers; as many texts can fill a task's memory.
    A smaller setting is kept.
    """
    rows = int(spark.conf.get(BATCH_ROWS))
    if rows <= 0 or rows > TEXT_ROWS:
        spark.conf.set(BATCH_ROWS, TEXT_ROWS)

"""Intermediate tables in the session's shared checkpoint folder.

Writing a table and reading it again cuts the lineage with files that every
executor can read, so losing an executor never repeats the steps before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pnlscope.session import new_work_dir

BATCH_BYTES = 7 << 20  # a little less than two slices of text
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in batches of ``BATCH_BYTES`` in the jobs that run inside the block.

    Spark's own limit is far higher, and each task holds several batches at
    once, inside and outside the Python worker.
    """
    before = spark.conf.get(_BATCH_KEY, None)
    spark.conf.set(_BATCH_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_KEY)
        else:
            spark.conf.set(_BATCH_KEY, before)


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it as read from there."""
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

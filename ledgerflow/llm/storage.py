"""Shared scratch folders for steps that write a table or files once and read them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import checkpoint_root

# Rows alone do not bound a batch of texts: 10,000 of them can take a large part of an executor's memory.
BATCH_BYTES = 3_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python workers in batches of a few megabytes at most."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def fresh_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared storage and continue from the written table.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

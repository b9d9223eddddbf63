"""The shared scratch space: the cluster's checkpoint directory, read from the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering ``spark.checkpoint.dir`` when only configured.

    Where none is named, a folder in the SQL warehouse serves: it is storage that
    the driver and all executors share. Machine-local folders are never used.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{shared}/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and continue from the stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

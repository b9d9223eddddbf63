"""Joins against side tables that are usually small, such as watch lists and per-key statistics."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerflow.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived side table to a fresh folder of the shared storage and continue from there.

    It is computed once, every reader sees the same rows, and Spark knows its size:
    it broadcasts a small one and splits the hot keys of a join with a large one.
    Nothing stays cached, so later runs see files that were added meanwhile.
    """
    folder = f"{checkpoint_root(df.sparkSession).rstrip('/')}/side-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` with a side table that is usually small; Spark picks the strategy by its size.

    Pass aggregates through :func:`materialize` first.
    """
    return big.join(small, list(on), how)

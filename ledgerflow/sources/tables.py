"""Readers for the project's Parquet tables.

Each reader selects only the columns a job asks for, so Parquet column pruning
and filter pushdown reach the scan. Paths are arguments; nothing here knows
where a data set lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_MESSAGES = "log_messages"
RAW_EVENTS = "raw_events"
SUBSCRIPTION_FRAMES = "subscription_frames"
WEBHOOK_REQUESTS = "webhook_requests"
WATCHED_CONTRACTS = "watched_contracts"
EVENTS = "events"
BLOCKS = "blocks"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in folder ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic as captured: topic, partition, offset, timestamp, timestampType, value."""
    return read_table(spark, data_dir, LOG_MESSAGES)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log table."""
    return read_table(spark, data_dir, RAW_EVENTS)


def subscription_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames of node subscription connections."""
    return read_table(spark, data_dir, SUBSCRIPTION_FRAMES)


def webhook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests landed by the webhook receiver."""
    return read_table(spark, data_dir, WEBHOOK_REQUESTS)


def watched_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's contract watch list."""
    return read_table(spark, data_dir, WATCHED_CONTRACTS)


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time of each block."""
    return read_table(spark, data_dir, BLOCKS)

"""Normalising parsed logs into the stored table's columns, and the load rules.

One narrow projection serves batch and streaming input alike: hex block number
and log index to integers, first topic as signature, topics packed with commas,
and an ingestion time. The required-field rule then names the first reason a
row cannot be stored, so the loader can set it aside instead of failing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import LOG_FIELDS
from ledgerflow.functions.hexcodec import block_number, log_index

STORED_FIELDS = (
    "contract_address",
    "block_number",
    "transaction_hash",
    "log_index",
    "event_signature",
    "topics",
    "raw_data",
)


def normalize_logs(parsed: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Replace the six parsed JSON fields by the stored log columns plus ``ingested_at``.

    Other columns (message keys, flags) pass through in front. ``ingested_at``
    defaults to the query's current time, one value for the whole batch.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    rest = [c for c in parsed.columns if c not in LOG_FIELDS]
    return parsed.select(
        *rest,
        F.col("address").alias("contract_address"),
        block_number("blockNumber").alias("block_number"),
        F.col("transactionHash").alias("transaction_hash"),
        log_index("logIndex").alias("log_index"),
        F.try_element_at(F.col("topics"), F.lit(1)).alias("event_signature"),
        F.concat_ws(",", F.col("topics")).alias("topics"),
        F.col("data").alias("raw_data"),
        stamp.alias("ingested_at"),
    )


def load_time() -> Column:
    """One fixed load time for every row and action of a load."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def with_load_time(rows: DataFrame) -> DataFrame:
    """``rows`` with the current time as ``ingested_at`` where that column is missing; stated values stay."""
    return rows if "ingested_at" in rows.columns else rows.withColumn("ingested_at", load_time())


def reject_reason(is_object: str = "is_object") -> Column:
    """First rule a normalised log breaks, or NULL when it can be stored.

    Rules in order: the payload must be one JSON object, then contract address,
    block number, transaction hash and log index must be present. An empty
    string is present.
    """
    return (
        F.when(~F.col(is_object), F.lit("not_json"))
        .when(F.col("contract_address").isNull(), F.lit("no_contract_address"))
        .when(F.col("block_number").isNull(), F.lit("bad_block_number"))
        .when(F.col("transaction_hash").isNull(), F.lit("no_transaction_hash"))
        .when(F.col("log_index").isNull(), F.lit("bad_log_index"))
    )


def with_reject_reason(normalized: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a storable row)."""
    return normalized.withColumn("reason", reject_reason())


def valid_logs(normalized: DataFrame) -> DataFrame:
    """Rows that pass every load rule."""
    return normalized.where(reject_reason().isNull())

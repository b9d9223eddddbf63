"""Decoding stored logs into token transfers.

Sender and recipient come from the second and third packed topics, the amount
from the first 32 bytes of the payload, as exact base-10 text. Decoding is a
single projection: no shuffle, no Python, and malformed input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import TRANSFER_SIGNATURE
from ledgerflow.functions.hexcodec import has_payload_word, topic_address, with_uint256


def decode_transfers(
    events: DataFrame, signature: str | None = None, keep: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Decode every log (or only those whose first topic is ``signature``) as a transfer.

    Output: the ``keep`` columns, then ``from_address``, ``to_address``, ``amount``.
    With no ``signature`` every row is decoded whatever its event, as the
    staging view does.
    """
    src = events
    if signature is not None:
        src = src.where(F.lower(F.col("event_signature")) == signature.lower())
    cols = [*keep, *[c for c in ("topics", "raw_data") if c not in keep]]
    decoded = with_uint256(src.select(*cols), "raw_data", "amount")
    return decoded.select(
        *keep,
        topic_address("topics", 2).alias("from_address"),
        topic_address("topics", 3).alias("to_address"),
        "amount",
    )


def decode_amounts(events: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Exact amount of every log's payload, with a DECIMAL(38,0) copy where it fits."""
    decoded = with_uint256(events.select(*keep, "raw_data"), "raw_data", "amount")
    return decoded.select(
        *keep,
        "amount",
        F.when(F.length("amount") <= 38, F.col("amount").cast("decimal(38,0)")).alias("amount_decimal"),
    )


def is_transfer() -> Column:
    """True for logs that :func:`transfers` keeps; reads the raw fields and decodes nothing."""
    # The amount is NULL exactly when the payload holds no whole word; testing
    # that directly keeps the decoder out of the filter.
    return (
        (F.lower(F.col("event_signature")) == TRANSFER_SIGNATURE)
        & (F.length(F.split_part(F.col("topics"), F.lit(","), F.lit(2))) >= 42)
        & (F.length(F.split_part(F.col("topics"), F.lit(","), F.lit(3))) >= 42)
        & has_payload_word("raw_data")
    )


def transfers(events: DataFrame) -> DataFrame:
    """Genuine token transfers: transfer signature and a fully decoded sender, recipient, amount.

    Addresses are lower-cased so that analytics group them regardless of how a
    node cased them. The signature filter runs before decoding.
    """
    decoded = with_uint256(events.where(is_transfer()), "raw_data", "amount")
    return decoded.select(
        "id",
        F.lower(F.col("contract_address")).alias("contract_address"),
        "block_number",
        "transaction_hash",
        "log_index",
        F.lower(topic_address("topics", 2)).alias("from_address"),
        F.lower(topic_address("topics", 3)).alias("to_address"),
        "amount",
    )

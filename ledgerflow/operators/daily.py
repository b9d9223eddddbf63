"""Analytics by calendar day: block times turn block numbers into UTC days.

Rows are first reduced per block, so a busy contract or block is pre-combined in
every task before block times are joined to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.functions.bignum import amount_limbs, limbs_to_text, sum_limbs


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def block_days(blocks: DataFrame) -> DataFrame:
    """The UTC day of each block: ``block_number``, ``day``."""
    return blocks.select("block_number", utc_day("block_time").alias("day"))


def daily_transfer_volume(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per contract and UTC day: transfers and exact volume; blocks without a time share the day NULL."""
    per_block = transfers.groupBy("contract_address", "block_number").agg(
        F.count(F.lit(1)).alias("n"), *sum_limbs(amount_limbs(F.col("amount")), "b")
    )
    sums = (
        per_block.join(block_days(blocks), "block_number", "left")
        .groupBy("contract_address", "day")
        .agg(F.sum("n").alias("transfers"), *sum_limbs([F.col(f"b{k}") for k in range(3)], "v"))
    )
    return sums.select(
        "contract_address", "day", "transfers", limbs_to_text([F.col(f"v{k}") for k in range(3)]).alias("volume")
    )


def holder_retention(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per contract and first day of use: how many of that day's new addresses are active so many days later.

    Sending and receiving both count as activity; the zero address never does.
    Windows hold one row per day, so none grows with a holder's transfers.
    """
    sides = F.explode(F.array("from_address", "to_address")).alias("address")
    seen = transfers.select("contract_address", "block_number", sides).where(F.col("address") != ZERO_ADDRESS).distinct()
    days = seen.join(block_days(blocks), "block_number").select("contract_address", "address", "day").distinct()
    first = F.min("day").over(Window.partitionBy("contract_address", "address"))
    active = (
        days.withColumn("first_day", first)
        .groupBy("contract_address", "first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohort = Window.partitionBy("contract_address", "first_day")
    joined = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(cohort)
    return active.select("contract_address", "first_day", "days_later", joined.alias("new_addresses"), "active")

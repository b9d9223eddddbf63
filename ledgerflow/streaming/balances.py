"""Token balances kept current while logs arrive on the topic.

A log may be delivered many times, and the copy that counts is the earliest one
by creation time, even when it is read last. Each micro-batch therefore writes

- ``claims``: for every log key whose counted copy is new or changed, that copy;
- ``changes``: per contract and holder, what the batch adds to the balance, with
  the amounts of replaced copies taken back.

Both are partitioned by batch, and a batch looks only at earlier ones, so
repeating it after a stop writes the same rows again. A balance is the sum of its
changes, readable after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.constants import LOG_KEY
from ledgerflow.functions.bignum import LIMBS, limbs_to_text
from ledgerflow.operators.analytics import holder_legs
from ledgerflow.operators.decode import decode_transfers, is_transfer
from ledgerflow.operators.dedupe import earliest_per_key
from ledgerflow.operators.joins import materialize
from ledgerflow.plans.store import work_dir
from ledgerflow.plans.topic import ARRIVAL_ORDER, first_copies, normalized_messages, valid_messages
from ledgerflow.sources import tables
from ledgerflow.streaming.jobs import BATCH, run_to_end, write_batch
from ledgerflow.streaming.sources import ParquetFeed

TRANSFER = ("contract_address", "from_address", "to_address", "amount")
CLAIMS = (
    "transaction_hash string, log_index int, timestamp timestamp, partition int, offset bigint, "
    "contract_address string, from_address string, to_address string, amount string, batch_id bigint"
)
CHANGES = (
    "contract_address string, holder string, legs bigint, "
    "v0 decimal(38,0), v1 decimal(38,0), v2 decimal(38,0), batch_id bigint"
)


def claims_of(messages: DataFrame) -> DataFrame:
    """The earliest valid message per log key; the transfer fields are null when it is no transfer."""
    logs = first_copies(valid_messages(normalized_messages(messages))).withColumn("is_transfer", is_transfer())
    decoded = decode_transfers(logs, keep=(*LOG_KEY, *ARRIVAL_ORDER, "contract_address", "is_transfer"))
    return decoded.select(*LOG_KEY, *ARRIVAL_ORDER, *[F.when(F.col("is_transfer"), _plain(c)).alias(c) for c in TRANSFER])


def _plain(column: str) -> F.Column:
    return F.col(column) if column == "amount" else F.lower(column)


def balance_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that brings the balances under ``root`` up to date with a batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(claims_of(batch))
        known = spark.read.schema(CLAIMS).parquet(f"{root}/claims").where(F.col(BATCH) < batch_id).drop(BATCH)
        counted = earliest_per_key(known.join(fresh.select(*LOG_KEY), list(LOG_KEY), "left_semi"), LOG_KEY, ARRIVAL_ORDER)
        copy = F.struct(*ARRIVAL_ORDER, *TRANSFER)
        both = fresh.select(*LOG_KEY, copy.alias("new")).join(counted.select(*LOG_KEY, copy.alias("old")), list(LOG_KEY), "left")
        arrival = [F.struct(*[F.col(f"{side}.{c}") for c in ARRIVAL_ORDER]) for side in ("new", "old")]
        changed = materialize(both.where(F.col("old").isNull() | (arrival[0] < arrival[1])))

        added = changed.select("new.*").withColumn("count", F.lit(1))
        taken_back = changed.where(F.col("old").isNotNull()).select("old.*").withColumn("count", F.lit(-1))
        legs = holder_legs(added.unionByName(taken_back).where(F.col("amount").isNotNull()), keep=("count",))
        changes = legs.groupBy("contract_address", "holder").agg(
            F.sum("count").alias("legs"),
            *[F.sum(F.col(f"v{k}") * F.col("count")).cast("decimal(38,0)").alias(f"v{k}") for k in range(LIMBS)],
        )
        write_batch(changes, f"{root}/changes", batch_id)
        write_batch(changed.select(*LOG_KEY, "new.*"), f"{root}/claims", batch_id)

    return handle


def current_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every holder's balance per contract after the last micro-batch, exact and signed."""
    changes = spark.read.schema(CHANGES).parquet(f"{root}/changes")
    sums = changes.groupBy("contract_address", "holder").agg(
        F.sum("legs").alias("legs"), *[F.sum(f"v{k}").cast("decimal(38,0)").alias(f"v{k}") for k in range(LIMBS)]
    )
    # A holder whose transfers were all taken back has no balance, not a balance of 0.
    counted = sums.where(F.col("legs") > 0)
    return counted.select("contract_address", "holder", limbs_to_text([F.col(f"v{k}") for k in range(LIMBS)]).alias("balance"))


def follow_balances(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Run the balance stream over all available messages; resumes from the checkpoint under ``root``."""
    for name, schema in (("claims", CLAIMS), ("changes", CHANGES)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(f"{root}/{name}")
    run_to_end(messages.writeStream.foreachBatch(balance_handler(spark, root)), f"{root}/checkpoint")


def stream_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token balances after the balance stream has read the whole topic."""
    root = work_dir(spark, "stream-balances")
    follow_balances(spark, ParquetFeed(tables.table_path(data_dir, tables.LOG_MESSAGES)).read(spark), root)
    return current_balances(spark, root)

"""Mending the stored log table: lost history, wrapped logs and chain reorganisations.

The loader keeps the first copy of each log and refuses what it cannot read. These jobs
bring in what it had to leave out: rows of an export, logs inside a provider's envelope,
and the block that a log moved to after a reorganisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.constants import LOG_KEY, RAW_EVENT_COLUMNS
from ledgerflow.operators.dedupe import drop_stored_keys, earliest_per_key
from ledgerflow.operators.joins import materialize
from ledgerflow.operators.normalize import STORED_FIELDS, normalize_logs, reject_reason
from ledgerflow.plans.store import LoadReport, LogStore, append_new, work_dir
from ledgerflow.plans.topic import ARRIVAL_ORDER, MESSAGE_ID, RAW_EVENTS_TABLE, incremental_load, normalized_messages, valid_messages
from ledgerflow.sources import tables
from ledgerflow.sources.messages import STRICT_JSON, is_one_json_value, opens_object, parse_log_text


def append_export(
    spark: SparkSession, store: LogStore, export: DataFrame, batch: str, order: Sequence[str] = ()
) -> LoadReport:
    """Append exported rows of a stored table whose log keys ``store`` lacks, under new ids.

    ``export`` holds the stored fields. Of several rows with one key the first by the
    columns ``order`` counts, then by the stored fields. An export without ``ingested_at``
    gets the time of the append. Appending an export again changes nothing.
    """
    kept = [*STORED_FIELDS, *(c for c in ["ingested_at"] if c in export.columns)]
    rows = earliest_per_key(export.select(*order, *kept), LOG_KEY, order)
    return append_new(spark, store, rows.select(*kept), batch)


# ---------------------------------------------------------------- logs in envelopes and arrays


def unwrap(rejected: DataFrame) -> DataFrame:
    """The elements of wrappers among ``rejected`` messages, each with its ``position`` and its own JSON text.

    A wrapper is a JSON array, or an object whose ``event.logs`` is one. ``payload`` is
    replaced by the element's text; all other columns stay.
    """
    text = F.col("payload")
    is_list = is_one_json_value(text) & ~opens_object(text)

    def elements(kind: str):
        # One more element type for all: from_json gives NULL for a value that is no array.
        listed = F.from_json(text, f"array<{kind}>", STRICT_JSON)
        enveloped = F.from_json(text, f"event struct<logs: array<{kind}>>", STRICT_JSON)["event"]["logs"]
        return F.when(is_list, listed).when(F.col("is_object"), enveloped)

    # Objects keep their text as sent. Other values are written anew, so that a text stays in its quotes.
    pairs = F.arrays_zip(elements("string").alias("text"), elements("variant").alias("value"))
    rest = [c for c in rejected.columns if c != "payload"]
    items = rejected.select(*rest, F.posexplode(pairs).alias("position", "_item"))
    is_object = F.schema_of_variant(F.col("_item.value")).startswith("OBJECT")
    own = F.when(is_object, F.col("_item.text")).otherwise(F.to_json(F.col("_item.value")))
    return items.select(*rest, "position", F.coalesce(own, F.lit("null")).alias("payload"))


def recover_wrapped_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs found in envelopes and arrays on the topic that are neither stored nor sent on their own.

    They are appended to the stored table; elements that are no valid log go to its reject
    table. Each row names the message and the position it was found at.
    """
    store = LogStore(work_dir(spark, "recover-wrapped"), [tables.table_path(data_dir, tables.RAW_EVENTS)], RAW_EVENTS_TABLE)
    messages = normalized_messages(tables.log_messages(spark, data_dir))
    wrappers = messages.where(reject_reason().isNotNull()).select(*ARRIVAL_ORDER, "payload", "is_object")
    elements = materialize(normalize_logs(parse_log_text(unwrap(wrappers).drop("is_object"), "payload")))
    found_at = [*MESSAGE_ID, "position"]
    store.set_aside(
        elements.select(*found_at, reject_reason().alias("reason"), "payload").where("reason IS NOT NULL"), "wrapped"
    )
    order = [*ARRIVAL_ORDER, "position"]
    first = earliest_per_key(valid_messages(elements).select(*order, *STORED_FIELDS), LOG_KEY, order)
    known = tables.raw_events(spark, data_dir).select(*LOG_KEY).unionByName(valid_messages(messages).select(*LOG_KEY))
    recovered = materialize(drop_stored_keys(materialize(first), known))
    append_new(spark, store, recovered, "wrapped")
    return recovered.select(*LOG_KEY, *found_at, *(c for c in STORED_FIELDS if c not in LOG_KEY))


# ---------------------------------------------------------------- chain reorganisations


def in_doubt(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Keys of stored logs that a reorganisation may have touched; all others are right as they are.

    A log is right if no message retracts it and its first or last block is the stored one.
    """
    told = valid.groupBy(*LOG_KEY).agg(
        F.min("block_number").alias("low"), F.max("block_number").alias("high"),
        F.coalesce(F.bool_or("removed_flag"), F.lit(False)).alias("retracted"),
    )
    settled = ~F.col("retracted") & F.coalesce(F.col("block_number").isin(F.col("low"), F.col("high")), F.lit(False))
    return stored.select(*LOG_KEY, "block_number").join(told, list(LOG_KEY)).where(~settled).select(*LOG_KEY).distinct()


def repair_reorgs(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """``stored`` without retracted logs, and with re-included ones in their new block.

    A message that retracts a log cancels all its copies in the same block, whatever order
    they came in. A log with nothing but cancelled copies goes. One whose stored block is
    not among those of its other copies takes the values of the copy in the highest block.
    Logs without any message stay as they are.
    """
    fields = [c for c in STORED_FIELDS if c not in LOG_KEY]
    valid = valid_messages(normalized_messages(messages, more=["blockHash"]))
    # Whole messages are moved for the logs in doubt only.
    valid = valid.join(materialize(in_doubt(stored, valid)), list(LOG_KEY), "left_semi")
    # Copies first shrink to one row per log and block, so a log sent very often is no large group.
    blocks = valid.groupBy(*LOG_KEY, "blockHash", "block_number").agg(
        F.bool_or("removed_flag").alias("removed"), F.min(F.struct(*ARRIVAL_ORDER, *fields)).alias("first")
    )
    blocks = blocks.withColumn("live", ~F.bool_or("removed").over(Window.partitionBy(*LOG_KEY, "blockHash")))
    now = stored.select(*LOG_KEY, F.col("block_number").alias("stored_block"))
    best = F.min(F.when(F.col("live"), F.struct((-F.col("block_number")).alias("down"), "first")))
    verdicts = blocks.join(now, list(LOG_KEY)).groupBy(*LOG_KEY).agg(
        F.bool_or(F.col("live") & (F.col("block_number") == F.col("stored_block"))).alias("right"), best.alias("best")
    )
    joined = stored.join(verdicts, list(LOG_KEY), "left").where(F.col("right").isNull() | F.col("best").isNotNull())
    moved = F.coalesce(~F.col("right"), F.lit(False))
    return joined.select(
        *(F.when(moved, F.col(f"best.first.{c}")).otherwise(F.col(c)).alias(c) if c in fields else c for c in RAW_EVENT_COLUMNS)
    )


def reorg_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after loading the topic, corrected for reorganisations and written beside it."""
    stored = incremental_load(spark, data_dir)
    folder = f"{work_dir(spark, 'reorg-repair')}/events"
    repair_reorgs(stored, tables.log_messages(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)

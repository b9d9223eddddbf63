"""Jobs over the message topic: parse, normalise, validate, deduplicate, load, and report.

Each public function taking ``(spark, data_dir)`` reads the tables from
``data_dir`` and returns the job's result as a DataFrame; the DataFrame-in,
DataFrame-out functions they are built from are reusable on any batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.constants import LOG_FIELDS, LOG_KEY, TRANSFER_SIGNATURE, ZERO_WORD
from ledgerflow.operators.decode import decode_transfers
from ledgerflow.operators.dedupe import drop_stored_keys, earliest_per_key
from ledgerflow.operators.filters import filter_by_watchlist, topic_predicate
from ledgerflow.operators.joins import materialize
from ledgerflow.operators.normalize import STORED_FIELDS, load_time, normalize_logs, reject_reason
from ledgerflow.operators.scan import max_before
from ledgerflow.plans.store import LOAD_COUNTS_SCHEMA, LogStore, assign_ids, load_events, work_dir
from ledgerflow.sources import tables
from ledgerflow.sources.messages import is_one_json_value, message_text, opens_object, parse_log_text, parse_messages as parse_topic

# The stored table's name for SQL users.
RAW_EVENTS_TABLE = "raw.events"

# Order that picks the copy of a log a load keeps: earliest creation, then position.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
MESSAGE_ID = ("partition", "offset")


def normalized_messages(messages: DataFrame, ingested_at: Column | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Topic messages parsed and normalised, with payload, flags and arrival columns kept.

    Columns: partition, offset, timestamp, payload, removed_flag, is_object,
    the seven stored log fields and ingested_at, and the text fields named in ``more``.
    """
    with_text = messages.select(
        "partition", "offset", "timestamp", message_text(F.col("value")).alias("payload")
    )
    return normalize_logs(parse_log_text(with_text, "payload", more), ingested_at)


def valid_messages(normalized: DataFrame) -> DataFrame:
    """Normalised messages that pass every load rule."""
    return normalized.where(reject_reason().isNull())


def rejected(normalized: DataFrame) -> DataFrame:
    """Messages that cannot be stored, with the first rule they break and the payload."""
    return normalized.select(*MESSAGE_ID, reject_reason().alias("reason"), "payload").where(
        F.col("reason").isNotNull()
    )


def first_copies(valid: DataFrame) -> DataFrame:
    """One message per log key: the earliest by creation time, partition and offset."""
    return earliest_per_key(valid.select(*ARRIVAL_ORDER, *STORED_FIELDS, "ingested_at"), LOG_KEY, ARRIVAL_ORDER)


# ---------------------------------------------------------------- jobs


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message read with the fixed six-field log schema; no row is dropped."""
    return parse_topic(tables.log_messages(spark, data_dir))


def normalize_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message normalised into the stored columns, keyed by partition and offset."""
    norm = normalized_messages(tables.log_messages(spark, data_dir))
    return norm.select(*MESSAGE_ID, *STORED_FIELDS, "ingested_at")


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages set aside by the load rules, with reason and original payload, written to a reject table."""
    folder = f"{work_dir(spark, 'rejected-logs')}/rejects"
    rejected(normalized_messages(tables.log_messages(spark, data_dir))).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages chosen to become new stored rows (earliest copy, key not yet stored)."""
    valid = valid_messages(normalized_messages(tables.log_messages(spark, data_dir)))
    # The candidates are counted (broadcast check) and then joined: compute them once.
    return drop_stored_keys(materialize(first_copies(valid)), tables.raw_events(spark, data_dir))


def unique_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which message becomes the stored row of each new log key."""
    return new_logs(spark, data_dir).select(*LOG_KEY, *MESSAGE_ID)


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the new rows: distinct and above the stored maximum, without a global sort."""
    top = tables.raw_events(spark, data_dir).agg(F.max("id")).first()[0]
    numbered, _ = assign_ids(materialize(new_logs(spark, data_dir).select(*LOG_KEY)), lambda count: int(top or 0))
    return numbered


def end_to_end_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages straight to transfers: parse, normalise, validate, deduplicate, decode."""
    valid = valid_messages(normalized_messages(tables.log_messages(spark, data_dir)))
    kept = first_copies(valid)
    return decode_transfers(kept, keep=(*LOG_KEY, "contract_address", "block_number"))


def _topic_store(spark: SparkSession, data_dir: str, name: str, seeded: bool = True) -> LogStore:
    seeds = [tables.table_path(data_dir, tables.RAW_EVENTS)] if seeded else []
    return LogStore(work_dir(spark, name), seeds, RAW_EVENTS_TABLE)


def _load_topic(spark: SparkSession, data_dir: str, store: LogStore, batch: str):
    norm = normalized_messages(tables.log_messages(spark, data_dir), load_time())
    return load_events(spark, norm, store, batch, ARRIVAL_ORDER, MESSAGE_ID)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after loading the whole topic as one batch under the load rules."""
    store = _topic_store(spark, data_dir, "incremental_load")
    _load_topic(spark, data_dir, store, "topic-0")
    return store.read(spark)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one load did: messages, rejected, duplicates, already stored, stored."""
    store = _topic_store(spark, data_dir, "load_counts")
    report = _load_topic(spark, data_dir, store, "topic-0")
    return spark.createDataFrame([report.as_row()], LOAD_COUNTS_SCHEMA)


def idempotent_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of loading the same messages a second time: nothing new is stored."""
    store = _topic_store(spark, data_dir, "idempotent_reload")
    _load_topic(spark, data_dir, store, "topic-0")
    report = _load_topic(spark, data_dir, store, "topic-1")
    return spark.createDataFrame([report.as_row()], LOAD_COUNTS_SCHEMA)


def rebuild_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table rebuilt from the whole topic into an empty table."""
    store = _topic_store(spark, data_dir, "rebuild_from_topic", seeded=False)
    _load_topic(spark, data_dir, store, "rebuild-0")
    return store.read(spark)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per validation outcome ('valid' or the reject reason) and their share."""
    norm = normalized_messages(tables.log_messages(spark, data_dir))
    counts = norm.groupBy(F.coalesce(reject_reason(), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    # At most six rows remain, so a window over all of them is trivial.
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(Window.partitionBy()))


# Fields the fixed read schema takes from a message.
USED_FIELDS = LOG_FIELDS


def unknown_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON field names across message objects, and whether the reader uses them."""
    msgs = tables.log_messages(spark, data_dir).select(message_text(F.col("value")).alias("payload"))
    objects = msgs.where(opens_object(F.col("payload")) & is_one_json_value(F.col("payload")))
    keys = objects.select(F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field"))
    return keys.groupBy("field").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "used", F.col("field").isin(*USED_FIELDS)
    )


def message_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log keys delivered more than once: copies, differing variants, retraction flags."""
    valid = valid_messages(normalized_messages(tables.log_messages(spark, data_dir)))
    variant = F.struct("contract_address", "block_number", "event_signature", "topics", "raw_data")
    return (
        valid.groupBy(*LOG_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(variant).alias("variants"),
            F.count_if(F.col("removed_flag")).alias("retracted"),
        )
        .where(F.col("copies") >= 2)
    )


def reorg_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log keys whose copies disagree on the block: the trace of a chain reorganisation."""
    valid = valid_messages(normalized_messages(tables.log_messages(spark, data_dir)))
    first = F.min(F.struct(*ARRIVAL_ORDER, "block_number"))
    return (
        valid.groupBy(*LOG_KEY)
        .agg(
            F.sort_array(F.collect_set("block_number")).alias("blocks"),
            F.count_if(F.col("removed_flag")).alias("retracted"),
            first.alias("_first"),
        )
        .where(F.size("blocks") >= 2)
        .select(*LOG_KEY, "blocks", "retracted", F.col("_first.block_number").alias("first_block"))
    )


LATE_AFTER_US = 10 * 60 * 1_000_000


def late_messages(spark: SparkSession, data_dir: str, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Messages created more than ten minutes before the newest earlier message of their partition."""
    msgs = tables.log_messages(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    with_prior = max_before(msgs, ["topic", "partition"], "offset", "timestamp", "_prior")
    lateness = F.unix_micros("_prior") - F.unix_micros("timestamp")
    return with_prior.select("partition", "offset", "timestamp", lateness.alias("lateness_us")).where(
        F.col("lateness_us") > late_after_us
    )


def hour_of(ts: str) -> Column:
    """The whole UTC hour a timestamp falls in, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per partition and creation hour: messages, payload bytes, offset range."""
    msgs = tables.log_messages(spark, data_dir)
    return msgs.groupBy("partition", hour_of("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("value")).cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def approx_distinct_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages and an estimate of distinct log keys among them (HyperLogLog++, 0.5% rsd)."""
    valid = valid_messages(normalized_messages(tables.log_messages(spark, data_dir)))
    return valid.agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(F.struct(*LOG_KEY), 0.005).alias("keys_est"),
    )


# ---------------------------------------------------------------- filters

# Burns of any token: the transfer signature first, any sender, the zero address as recipient.
BURN_FILTER = ([TRANSFER_SIGNATURE], None, [ZERO_WORD])


def watched_contract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages emitted by watched contracts (any case, any event); an empty list keeps all."""
    norm = normalized_messages(tables.log_messages(spark, data_dir))
    kept = filter_by_watchlist(norm, tables.watched_contracts(spark, data_dir))
    return kept.select(*MESSAGE_ID, "contract_address", "event_signature")


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages selected by a positional topic filter; here, the burns."""
    parsed = parse_topic(tables.log_messages(spark, data_dir))
    return parsed.where(topic_predicate(BURN_FILTER)).select(*MESSAGE_ID)


def transfer_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer messages of watched contracts, matched case-insensitively, repeats kept; an empty list keeps all."""
    norm = normalized_messages(tables.log_messages(spark, data_dir)).where(
        F.lower("event_signature") == TRANSFER_SIGNATURE
    )
    kept = filter_by_watchlist(norm, tables.watched_contracts(spark, data_dir))
    return kept.select(*MESSAGE_ID, "contract_address", "transaction_hash", "log_index")


def decode_message_texts(messages: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """JSON log texts normalised and decoded as transfers, one row per message, no load rules."""
    parsed = parse_log_text(messages.select(*keep, F.col(text).alias("payload")), "payload")
    return decode_transfers(normalize_logs(parsed), keep=keep)


# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB restatements of the jobs above over a view named log_messages, used by the tests.

TOPIC_THROUGHPUT_SQL = """
SELECT "partition", to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour, count(*) AS messages,
       sum(octet_length(value)) AS bytes, min("offset") AS min_offset, max("offset") AS max_offset
FROM log_messages GROUP BY ALL
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", lateness_us FROM (
  SELECT "partition", "offset", "timestamp",
         epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp") AS lateness_us
  FROM log_messages)
WHERE lateness_us > 600000000
"""

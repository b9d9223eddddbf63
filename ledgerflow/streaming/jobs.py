"""Structured Streaming jobs: ingestion into the stored table and continuous decoding.

Every job reads its input as a stream from the earliest offset, runs the same
DataFrame operators as the batch jobs, and keeps a checkpoint so a restart
resumes where the last committed micro-batch ended. Writes that must be exact
(deduplicated logs, window counts) go through ``foreachBatch`` into a partition per
batch id, overwritten when Spark replays an uncommitted batch; those to the stored
table are loads, which recognise a repeated batch. So a crash between the write and
the commit stores nothing twice. Stateless outputs use the file sink, which is exactly-once by
itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.constants import LOG_KEY, TRANSFER_SIGNATURE
from ledgerflow.operators.daily import utc_day
from ledgerflow.operators.decode import decode_transfers
from ledgerflow.operators.dedupe import drop_stored_keys
from ledgerflow.operators.filters import filter_by_watchlist
from ledgerflow.operators.normalize import load_time, normalize_logs
from ledgerflow.plans.jdbc import Database, create_tables_if_missing, embedded_database, import_rows, load_events_jdbc, read_events
from ledgerflow.plans.store import LoadReport, LogStore, load_events, work_dir
from ledgerflow.plans.topic import ARRIVAL_ORDER, MESSAGE_ID, RAW_EVENTS_TABLE, normalized_messages, valid_messages
from ledgerflow.sources import frames as FR
from ledgerflow.sources import tables
from ledgerflow.sources import webhooks as WH
from ledgerflow.sources.messages import parse_log_text
from ledgerflow.session import cut_lineage
from ledgerflow.streaming.sources import ParquetFeed

BATCH = "batch_id"


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (``availableNow`` trigger)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition, replacing it when the batch is replayed."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(folder)
    )


# ------------------------------------------------------------ ingestion


@dataclass
class IngestRun:
    """An ingestion stream: where it stores, how it reads its input, and what each batch did.

    ``messages`` normalises a batch with the given load time. ``load`` stores the result;
    the tables in a folder (``load_events``) and in a database (``load_events_jdbc``) share
    one way of being called.
    """

    store: LogStore | Database
    checkpoint: str
    counts_path: str
    fail_after_write: set[int] = field(default_factory=set)
    latency_path: str | None = None
    messages: Callable[[DataFrame, Column], DataFrame] = normalized_messages
    order: Sequence[str] = ARRIVAL_ORDER
    source_keys: Sequence[str] = MESSAGE_ID
    load: Callable[..., LoadReport] = load_events


class SimulatedCrash(RuntimeError):
    """Raised on purpose after a batch is written but before it is committed."""


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that ``checkpoint`` belongs to, which it keeps across restarts."""
    text = spark.read.text(f"{checkpoint}/metadata")
    return text.select(F.get_json_object("value", "$.id")).first()[0]


def batch_latency(batch: DataFrame, ingested_at: Column, batch_id: int) -> DataFrame:
    """How long the messages of one micro-batch waited between creation and ingestion, in microseconds."""
    lag = F.unix_micros(ingested_at) - F.unix_micros("timestamp")
    return batch.agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("oldest_created"),
        F.max("timestamp").alias("newest_created"),
        F.min(lag).alias("min_lag_us"),
        F.max(lag).alias("max_lag_us"),
        F.avg(lag).alias("mean_lag_us"),
    ).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        ingested_at.alias("ingested_at"),
        "messages", "oldest_created", "newest_created", "min_lag_us", "max_lag_us", "mean_lag_us",
    )


def ingest_handler(spark: SparkSession, run: IngestRun) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: load the batch, record its size; an empty batch writes nothing.

    Batches are stored under the stream's id and their number, so several streams
    can fill one table and a replayed batch replaces only itself.
    """
    stream: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not stream:
            stream.append(query_id(spark, run.checkpoint))
        key = f"{stream[0]}-{batch_id}"
        # One processing time for every row of the batch.
        stamp = load_time()
        report = run.load(spark, run.messages(batch, stamp), run.store, key, run.order, run.source_keys)
        if report.messages == 0:
            return
        # The loader's first pass counted the batch; no extra scan is needed.
        spark.createDataFrame([(batch_id, report.messages)], "batch_id bigint, rows bigint").write.mode(
            "overwrite"
        ).parquet(f"{run.counts_path}/batch={key}")
        if run.latency_path:
            batch_latency(batch, stamp, batch_id).write.mode("overwrite").parquet(f"{run.latency_path}/batch={key}")
        if batch_id in run.fail_after_write:
            run.fail_after_write.discard(batch_id)
            raise SimulatedCrash(f"stopped after writing batch {batch_id}, before its commit")

    return handle


def start_ingest(spark: SparkSession, source: DataFrame, run: IngestRun, every: str | None = "10 seconds"):
    """Start the ingestion stream as a long-running query, one micro-batch per ``every``.

    Returns the ``StreamingQuery``; it starts from the earliest offset the first
    time and from its checkpoint after any stop or crash. With ``every=None`` it
    stops by itself once the input available now is stored.
    """
    if isinstance(run.store, LogStore):
        # Every batch looks its keys up in the stored ones; an index keeps that from scanning all history.
        run.store.index_keys(spark)
    pace = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(ingest_handler(spark, run))
        .outputMode("append")
        .option("checkpointLocation", run.checkpoint)
        .trigger(**pace)
        .start()
    )


def run_ingest(spark: SparkSession, source: DataFrame, run: IngestRun) -> None:
    """Run the ingestion stream over all available input; resumes from ``run.checkpoint``."""
    start_ingest(spark, source, run, every=None).awaitTermination()


def batch_counts_of(spark: SparkSession, run: IngestRun) -> DataFrame:
    """The recorded (batch_id, rows) of every non-empty micro-batch so far."""
    schema = "batch_id bigint, rows bigint"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run.counts_path}/none")
    return spark.read.schema(schema).parquet(f"{run.counts_path}/*")


def _ingest_run(spark: SparkSession, data_dir: str, name: str) -> IngestRun:
    root = work_dir(spark, name)
    store = LogStore(f"{root}/table", [tables.table_path(data_dir, tables.RAW_EVENTS)], RAW_EVENTS_TABLE)
    return IngestRun(store=store, checkpoint=f"{root}/checkpoint", counts_path=f"{root}/batch_counts")


def _topic(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return ParquetFeed(tables.table_path(data_dir, tables.LOG_MESSAGES), max_files).read(spark)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after the ingestion stream has processed the whole topic."""
    run = _ingest_run(spark, data_dir, "stream-ingest")
    run_ingest(spark, _topic(spark, data_dir), run)
    return run.store.read(spark)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion that crashes after a write and before its commit, then restarts twice.

    The topic is read one file per micro-batch. The first run commits a batch and stops
    with the next one written but uncommitted; the second run meets that batch again,
    finds it stored and goes on; a third run finds nothing new. The table ends as one
    clean ingestion leaves it.
    """
    run = _ingest_run(spark, data_dir, "stream-restart")
    run.fail_after_write.add(1)
    try:
        run_ingest(spark, _topic(spark, data_dir, max_files=1), run)
    except StreamingQueryException as exc:
        if "stopped after writing batch" not in str(exc):
            raise
    run_ingest(spark, _topic(spark, data_dir, max_files=1), run)
    run_ingest(spark, _topic(spark, data_dir, max_files=1), run)
    return run.store.read(spark)


def stream_jdbc_ingest(spark: SparkSession, data_dir: str, database: Database | None = None) -> DataFrame:
    """The ingestion stream into a relational table that starts with the stored rows, read back at the end.

    Without ``database`` the table lives in an embedded in-memory database, which only
    this process can see.
    """
    database = database or embedded_database()
    create_tables_if_missing(spark, database)
    if database.read(spark, f"SELECT id FROM {database.schema}.events").isEmpty():
        import_rows(spark, database, tables.raw_events(spark, data_dir))
    root = work_dir(spark, "stream-jdbc")
    run = IngestRun(database, f"{root}/checkpoint", f"{root}/batch_counts", load=load_events_jdbc)
    run_ingest(spark, _topic(spark, data_dir), run)
    return read_events(spark, database)


def normalized_requests(requests: DataFrame, ingested_at: Column) -> DataFrame:
    """Webhook requests whose body is JSON, each body read as one message and normalised."""
    return normalize_logs(parse_log_text(WH.webhook_messages(requests).withColumnRenamed("value", "payload"), "payload"), ingested_at)


def parallel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after two streams filled it at the same time: the topic and the webhook requests.

    Each has its own checkpoint. They share no state but the table, which keeps log keys
    and ids unique between them.
    """
    topic = _ingest_run(spark, data_dir, "parallel-ingest")
    root = topic.checkpoint.removesuffix("/checkpoint")
    hooks = IngestRun(
        topic.store, f"{root}/webhook_checkpoint", f"{root}/webhook_counts", messages=normalized_requests,
        order=("received_at", "request_id"), source_keys=("request_id",),
    )
    requests = ParquetFeed(tables.table_path(data_dir, tables.WEBHOOK_REQUESTS)).read(spark)
    for query in [start_ingest(spark, _topic(spark, data_dir), topic, None), start_ingest(spark, requests, hooks, None)]:
        query.awaitTermination()
    return topic.store.read(spark)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty micro-batch of the ingestion stream with its id and message count."""
    run = _ingest_run(spark, data_dir, "batch-counts")
    run_ingest(spark, _topic(spark, data_dir), run)
    return batch_counts_of(spark, run)


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the ingestion stream: its size and its messages' lag, to choose a trigger."""
    run = _ingest_run(spark, data_dir, "load-latency")
    run.latency_path = f"{run.checkpoint.removesuffix('checkpoint')}latency"
    run_ingest(spark, _topic(spark, data_dir), run)
    return spark.read.parquet(run.latency_path).drop("batch")


def archive_messages(messages: DataFrame, folder: str, checkpoint: str) -> None:
    """Archive every message of a topic stream as it is, in a folder for each UTC day of its creation.

    The file sink lists finished files in its own log, so a batch that is repeated adds nothing.
    """
    columns = ["topic", "partition", "offset", "timestamp", "timestampType", "value"]
    daily = messages.select(*columns, utc_day("timestamp").alias("day"))
    run_to_end(daily.writeStream.format("parquet").partitionBy("day").option("path", folder), checkpoint)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of the whole topic: every message unaltered, by day."""
    root = work_dir(spark, "topic-archive")
    archive_messages(_topic(spark, data_dir), f"{root}/messages", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages")


# ------------------------------------------------------------ continuous decoding


def _file_sink(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, name)
    run_to_end(stream.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/out")


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Each message normalised and decoded as a transfer, with no storage rules."""
    norm = normalized_messages(messages)
    return decode_transfers(norm, keep=MESSAGE_ID)


def stream_decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers decoded continuously from the topic, one row per message."""
    return _file_sink(spark, decoded_stream(_topic(spark, data_dir)), "stream-decode")


def watchlist_stream(messages: DataFrame, watched: DataFrame) -> DataFrame:
    """Transfer messages of watched contracts, or of all when the static watch list is empty at the start."""
    norm = normalized_messages(messages).where(F.lower("event_signature") == TRANSFER_SIGNATURE)
    kept = filter_by_watchlist(norm, watched)
    return kept.select(*MESSAGE_ID, "contract_address", "transaction_hash", "log_index")


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic stream filtered to transfers of watched contracts."""
    stream = watchlist_stream(_topic(spark, data_dir), tables.watched_contracts(spark, data_dir))
    return _file_sink(spark, stream, "stream-watchlist")


WINDOW = "1 hour"
LATENESS = "1 hour"


def windowed_counts(messages: DataFrame) -> DataFrame:
    """Valid transfer messages per lower-cased contract and event-time hour, late by at most an hour."""
    valid = valid_messages(normalized_messages(messages)).where(F.lower("event_signature") == TRANSFER_SIGNATURE)
    return (
        valid.withWatermark("timestamp", LATENESS)
        .groupBy(F.window("timestamp", WINDOW).alias("w"), F.lower("contract_address").alias("contract_address"))
        .agg(F.count(F.lit(1)).alias("transfers"))
        .select(F.col("w.start").alias("window_start"), "contract_address", "transfers")
    )


def run_windowed_counts(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Run the hourly counts over a message stream; return each window's final count.

    The aggregate runs in update mode: each batch writes the windows it changed
    into its own partition, and the final count of a window is the one from its
    latest batch. Windows still open when the input ends are reported too.
    """
    updates = f"{root}/updates"
    stream = windowed_counts(messages)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, updates, batch_id)
    )
    run_to_end(writer, f"{root}/checkpoint")
    schema = T.StructType([*stream.schema.fields, T.StructField(BATCH, T.LongType())])
    latest = spark.read.schema(schema).parquet(updates).groupBy("window_start", "contract_address").agg(
        F.max_by("transfers", BATCH).alias("transfers")
    )
    return latest.where(F.col("transfers") > 0)


def stream_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly transfer counts per contract on the topic stream, late messages tolerated for an hour."""
    return run_windowed_counts(spark, _topic(spark, data_dir), work_dir(spark, "stream-windows"))


DEDUPE_HORIZON = "4 hours"


def deduped_stream(messages: DataFrame) -> DataFrame:
    """Valid messages with repeats of a log key dropped within a four-hour event-time horizon."""
    valid = valid_messages(normalized_messages(messages))
    return (
        valid.withWatermark("timestamp", DEDUPE_HORIZON)
        .dropDuplicatesWithinWatermark(list(LOG_KEY))
        .select(*MESSAGE_ID, *LOG_KEY)
    )


def stream_dedupe_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages kept after dropping repeated deliveries within four hours of event time."""
    return _file_sink(spark, deduped_stream(_topic(spark, data_dir)), "stream-dedupe")


def stream_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webhook requests turned into messages as they land (file sink, checkpointed)."""
    requests = ParquetFeed(tables.table_path(data_dir, tables.WEBHOOK_REQUESTS)).read(spark)
    return _file_sink(spark, WH.webhook_messages(requests), "stream-webhooks")


def subscription_log_handler(
    spark: SparkSession, acks: DataFrame, folder: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping each frame's log once across all batches."""
    schema = "conn_id string, seq bigint, received_at timestamp, log string, batch_id bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs = FR.subscription_logs(batch, acks)
        earlier = spark.read.schema(schema).parquet(folder).where(F.col(BATCH) != batch_id)
        fresh = drop_stored_keys(logs, earlier, key=("conn_id", "seq"))
        write_batch(fresh, folder, batch_id)

    return handle


def stream_subscription_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs extracted from frames read as a stream, against acknowledgements computed once."""
    root = work_dir(spark, "stream-frames")
    folder = f"{root}/logs"
    static_frames = tables.subscription_frames(spark, data_dir)
    acks = cut_lineage(FR.subscription_acks(static_frames))
    schema = T.StructType(
        [
            T.StructField("conn_id", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("log", T.StringType()),
            T.StructField(BATCH, T.LongType()),
        ]
    )
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(folder)
    frames = ParquetFeed(tables.table_path(data_dir, tables.SUBSCRIPTION_FRAMES)).read(spark)
    writer = frames.writeStream.foreachBatch(subscription_log_handler(spark, acks, folder))
    run_to_end(writer, f"{root}/checkpoint")
    return spark.read.schema(schema).parquet(folder).drop(BATCH)

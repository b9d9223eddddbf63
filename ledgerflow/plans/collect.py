"""Jobs over the collection routes: subscription frames and webhook requests.

Both routes end on the same message topic, so their outputs are merged with a
``UNION ALL``; the publish jobs write Kafka-shaped records (topic, key, value)
to a folder sink and the store job runs the full load rules over both routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.constants import LOG_KEY, MESSAGE_TOPIC, TRANSFER_SIGNATURE
from ledgerflow.operators.filters import filter_by_watchlist
from ledgerflow.operators.joins import materialize
from ledgerflow.operators.normalize import normalize_logs
from ledgerflow.plans.store import LogStore, load_events, work_dir
from ledgerflow.plans.topic import load_time, normalized_messages, valid_messages
from ledgerflow.sources import frames as FR
from ledgerflow.sources import tables
from ledgerflow.sources import webhooks as WH
from ledgerflow.sources.messages import parse_log_text


def subscription_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection classified by its acknowledgement frame."""
    return FR.subscription_acks(tables.subscription_frames(spark, data_dir)).drop("ack_seq")


def subscription_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs delivered on healthy subscription connections."""
    return FR.subscription_logs(tables.subscription_frames(spark, data_dir))


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that yield no log, with the reason; also written to a quarantine folder."""
    rejects = FR.frame_rejects(tables.subscription_frames(spark, data_dir))
    folder = f"{work_dir(spark, 'frame-quarantine')}/frames"
    rejects.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: status, frames, logs, rejected frames and active time."""
    return FR.connection_summary(tables.subscription_frames(spark, data_dir))


def webhook_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per POST request whose body is one JSON value."""
    return WH.webhook_messages(tables.webhook_requests(spark, data_dir))


def webhook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that produce no message, with the reason."""
    return WH.webhook_rejects(tables.webhook_requests(spark, data_dir))


def merge_routes(sub_logs: DataFrame, hook_msgs: DataFrame) -> DataFrame:
    """Both routes as one message set: source, source_id, received_at, value."""
    from_subs = sub_logs.select(
        F.lit("subscription").alias("source"),
        F.concat_ws(":", "conn_id", F.col("seq").cast("string")).alias("source_id"),
        "received_at",
        F.col("log").alias("value"),
    )
    from_hooks = hook_msgs.select(
        F.lit("webhook").alias("source"),
        F.col("request_id").alias("source_id"),
        "received_at",
        "value",
    )
    return from_subs.unionByName(from_hooks)


def collected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription logs and webhook bodies merged as they would land on the shared topic."""
    return merge_routes(
        FR.subscription_logs(tables.subscription_frames(spark, data_dir)),
        WH.webhook_messages(tables.webhook_requests(spark, data_dir)),
    )


def to_messages(values: DataFrame, value: str = "value", topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Kafka records for JSON texts: the topic, no key, the text as UTF-8 bytes."""
    return values.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, folder: str) -> None:
    """Append records to a folder sink (the offline stand-in for a Kafka topic).

    On a cluster with the Kafka connector the same frame is written with
    ``messages.write.format("kafka").option("kafka.bootstrap.servers", ...)``.
    """
    messages.write.mode("append").parquet(folder)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs extracted from frames published as unkeyed UTF-8 JSON to the 'transaction' topic."""
    logs = FR.subscription_logs(tables.subscription_frames(spark, data_dir))
    folder = f"{work_dir(spark, 'published')}/{MESSAGE_TOPIC}"
    publish(to_messages(logs, "log"), folder)
    return spark.read.parquet(folder)


def transfer_feed(sub_logs: DataFrame, watched: DataFrame) -> DataFrame:
    """Logs of watched contracts whose first topic is the transfer signature; an empty watch list keeps all."""
    parsed = parse_log_text(sub_logs.select("conn_id", "seq", "log"), "log")
    first_topic = F.lower(F.try_element_at(F.col("topics"), F.lit(1)))
    candidates = parsed.where(first_topic == TRANSFER_SIGNATURE).select(
        "conn_id", "seq", F.lower("address").alias("contract_address"), F.col("log").alias("value")
    )
    return filter_by_watchlist(candidates, watched).select("conn_id", "seq", "value")


def subscription_transfer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's filter re-applied to frame logs: watched contracts' transfers, published."""
    feed = transfer_feed(
        FR.subscription_logs(tables.subscription_frames(spark, data_dir)),
        tables.watched_contracts(spark, data_dir),
    )
    folder = f"{work_dir(spark, 'transfer-feed')}/feed"
    feed.write.mode("overwrite").parquet(folder)
    publish(to_messages(spark.read.parquet(folder)), f"{folder}-topic")
    return spark.read.parquet(folder)


def collectors_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both collection routes normalised, validated, deduplicated and appended to the stored table."""
    frames = tables.subscription_frames(spark, data_dir)
    requests = tables.webhook_requests(spark, data_dir)
    root = work_dir(spark, "collectors-to-store")
    store = LogStore(root, [tables.table_path(data_dir, tables.RAW_EVENTS)])
    acks = materialize(FR.subscription_acks(frames))
    FR.frame_rejects(frames, acks).write.mode("overwrite").parquet(f"{root}/quarantine/frames")
    WH.webhook_rejects(requests).write.mode("overwrite").parquet(f"{root}/quarantine/requests")
    merged = merge_routes(FR.subscription_logs(frames, acks), WH.webhook_messages(requests))
    parsed = parse_log_text(merged.withColumnRenamed("value", "payload"), "payload")
    normalized = normalize_logs(parsed, load_time())
    load_events(spark, normalized, store, "collectors-0", ("received_at", "source", "source_id"), ("source", "source_id"))
    return store.read(spark)


def reconcile_routes(routes: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """One row per log key: how many valid logs each route holds, and whether the key is stored.

    ``routes`` maps a name to normalised messages. One aggregate, combined in
    every task first, covers all routes, so no key depends on another route.
    """
    found = stored.select(*LOG_KEY, F.lit("stored").alias("_route"))
    for name, normalized in routes.items():
        found = found.unionByName(valid_messages(normalized).select(*LOG_KEY, F.lit(name).alias("_route")))
    return found.groupBy(*LOG_KEY).agg(
        *(F.count_if(F.col("_route") == name).alias(name) for name in routes),
        F.bool_or(F.col("_route") == "stored").alias("stored"),
    )


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs on the subscription, webhook and topic routes and in the stored table, key by key."""
    subscribed = FR.subscription_logs(tables.subscription_frames(spark, data_dir)).select(F.col("log").alias("payload"))
    posted = WH.webhook_messages(tables.webhook_requests(spark, data_dir)).select(F.col("value").alias("payload"))
    routes = {
        "subscription": normalize_logs(parse_log_text(subscribed, "payload")),
        "webhook": normalize_logs(parse_log_text(posted, "payload")),
        "topic": normalized_messages(tables.log_messages(spark, data_dir)),
    }
    return reconcile_routes(routes, tables.raw_events(spark, data_dir))

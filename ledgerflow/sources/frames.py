"""Captured node-subscription frames: acknowledgements, notifications and rejects.

A connection's first frame (lowest ``seq``) acknowledges the subscription with
a ``result`` id or fails with an ``error``. Later frames carry
``params.subscription`` and ``params.result`` (a log object); only those for
the acknowledged id count. Frames are parsed with ``try_parse_json`` into a
VARIANT, so a frame that is not JSON is skipped, never fatal, and field types
(string id, non-null result) are checked exactly.

Identical captured copies of a frame (same connection and seq) count once.
The acknowledgement of each connection is an aggregate (``min`` over a struct
led by seq), so a connection holding a third of all frames is still combined
map-side; the classified connections are joined back with a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_small, materialize
from ledgerflow.sources.messages import is_one_json_value, opens_object


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (conn_id, seq); captured copies are identical, so any one will do."""
    return frames.dropDuplicates(["conn_id", "seq"])


def subscription_acks(frames: DataFrame) -> DataFrame:
    """Classify each connection by its lowest-seq frame: 'ok', 'failed' or 'unknown'.

    Columns: conn_id, ack_seq, status, subscription_id, error.
    """
    first = frames.groupBy("conn_id").agg(F.min(F.struct("seq", "frame")).alias("_a"))
    parsed = first.select(
        "conn_id",
        F.col("_a.seq").alias("ack_seq"),
        F.col("_a.frame").alias("frame"),
        F.try_parse_json(F.col("_a.frame")).alias("v"),
    )
    is_object = F.col("v").isNotNull() & opens_object(F.col("frame")) & is_one_json_value(F.col("frame"))
    has_error = is_object & F.array_contains(F.json_object_keys("frame"), "error")
    err = F.variant_get(F.col("v"), "$.error", "variant")
    err_type = F.schema_of_variant(err)
    message = F.variant_get(F.col("v"), "$.error.message", "variant")
    error_text = (
        F.when(
            err_type.startswith("OBJECT") & (F.schema_of_variant(message) == "STRING"),
            F.variant_get(F.col("v"), "$.error.message", "string"),
        )
        .when(err_type == "STRING", F.variant_get(F.col("v"), "$.error", "string"))
        .otherwise(F.to_json(err))
    )
    result = F.variant_get(F.col("v"), "$.result", "variant")
    ok = is_object & ~has_error & (F.schema_of_variant(result) == "STRING")
    status = F.when(has_error, "failed").when(ok, "ok").otherwise("unknown")
    return parsed.select(
        "conn_id",
        "ack_seq",
        status.alias("status"),
        F.when(ok, F.variant_get(F.col("v"), "$.result", "string")).alias("subscription_id"),
        F.when(has_error, error_text).alias("error"),
    )


def classify_frames(frames: DataFrame, acks: DataFrame) -> DataFrame:
    """Every distinct frame with ``log`` (kept notifications) or ``reason`` (set aside).

    Reasons, first that applies: 'ack', 'not_json', 'connection_not_ok',
    'no_params', 'other_subscription', 'no_result'.
    """
    f = distinct_frames(frames)
    joined = join_small(f, acks.select("conn_id", "ack_seq", "status", "subscription_id"), ["conn_id"], "left")
    v = F.try_parse_json(F.col("frame"))
    parsed = joined.withColumn("_v", v)
    is_object = F.col("_v").isNotNull() & opens_object(F.col("frame")) & is_one_json_value(F.col("frame"))
    params = F.variant_get(F.col("_v"), "$.params", "variant")
    sub = F.variant_get(F.col("_v"), "$.params.subscription", "variant")
    res = F.variant_get(F.col("_v"), "$.params.result", "variant")
    has_params = F.coalesce(F.schema_of_variant(params).startswith("OBJECT"), F.lit(False))
    same_sub = F.coalesce(
        (F.schema_of_variant(sub) == "STRING")
        & (F.variant_get(F.col("_v"), "$.params.subscription", "string") == F.col("subscription_id")),
        F.lit(False),
    )
    has_result = res.isNotNull() & ~F.coalesce(F.is_variant_null(res), F.lit(True))
    reason = (
        F.when(F.col("seq") == F.col("ack_seq"), "ack")
        .when(~F.coalesce(is_object, F.lit(False)), "not_json")
        .when(F.coalesce(F.col("status"), F.lit("unknown")) != "ok", "connection_not_ok")
        .when(~has_params, "no_params")
        .when(~same_sub, "other_subscription")
        .when(~has_result, "no_result")
    )
    classified = parsed.select("conn_id", "seq", "received_at", "frame", reason.alias("reason"), "_v")
    result = F.variant_get(F.col("_v"), "$.params.result", "variant")
    # Objects are passed on as they were sent: reading them into numbers would round large ones.
    sent = F.from_json("frame", "params struct<result: string>")["params"]["result"]
    log = F.when(F.schema_of_variant(result) == "STRING", F.to_json(result)).otherwise(sent)
    return classified.select(
        "conn_id", "seq", "received_at", "frame", "reason", F.when(F.col("reason").isNull(), log).alias("log")
    )


def subscription_logs(frames: DataFrame, acks: DataFrame | None = None) -> DataFrame:
    """Logs delivered on healthy connections: conn_id, seq, received_at, log (JSON text)."""
    acks = acks if acks is not None else materialize(subscription_acks(frames))
    return classify_frames(frames, acks).where(F.col("reason").isNull()).select(
        "conn_id", "seq", "received_at", "log"
    )


def frame_rejects(frames: DataFrame, acks: DataFrame | None = None) -> DataFrame:
    """Frames that yield no log: conn_id, seq, reason, frame."""
    acks = acks if acks is not None else materialize(subscription_acks(frames))
    return classify_frames(frames, acks).where(F.col("reason").isNotNull()).select(
        "conn_id", "seq", "reason", "frame"
    )


def connection_summary(frames: DataFrame) -> DataFrame:
    """Per connection: status, distinct frames, delivered logs, rejected frames, active time."""
    acks = materialize(subscription_acks(frames))
    classified = classify_frames(frames, acks)
    per_conn = classified.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count("log").alias("logs"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_conn.join(acks.select("conn_id", "status"), "conn_id").select(
        "conn_id",
        "status",
        "frames",
        "logs",
        (F.col("frames") - F.col("logs")).alias("rejected"),
        "first_received",
        "last_received",
    )

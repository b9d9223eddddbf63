"""Landed webhook requests: each POSTed JSON body becomes exactly one message.

Bodies are forwarded whole: an envelope or an array of logs stays one message,
neither unwrapped nor checked against a schema. A body counts as JSON when it
parses as exactly one value with nothing but white space around it, and is passed
on as it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.messages import JSON_WHITESPACE, is_one_json_value

def json_value(body: Column) -> Column:
    """The body without white space around it, or NULL when it is not exactly one JSON value."""
    return F.when(is_one_json_value(body), F.btrim(body, F.lit(JSON_WHITESPACE)))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``value`` (its message) or ``reason`` ('not_post', 'not_json')."""
    is_post = F.col("method") == "POST"
    value = F.when(is_post, json_value(F.col("body")))
    out = requests.select("request_id", "received_at", "method", value.alias("value"))
    return out.withColumn(
        "reason", F.when(~is_post, "not_post").when(F.col("value").isNull(), "not_json")
    )


def webhook_messages(requests: DataFrame) -> DataFrame:
    """One message per POST whose body is one JSON value: request_id, received_at, value."""
    return classify_requests(requests).where(F.col("reason").isNull()).select(
        "request_id", "received_at", "value"
    )


def webhook_rejects(requests: DataFrame) -> DataFrame:
    """Requests that produce no message: request_id, method, reason."""
    return classify_requests(requests).where(F.col("reason").isNotNull()).select(
        "request_id", "method", "reason"
    )

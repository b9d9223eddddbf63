"""Subscription frames and webhook requests, case by case.

All frames, requests and logs here are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from ledgerflow.plans.collect import merge_routes, to_messages, transfer_feed
from ledgerflow.sources import frames as FR
from ledgerflow.sources import webhooks as WH
from tests.helpers import log

T = datetime(2026, 3, 2, tzinfo=timezone.utc)
LOG = log()


def _frames(spark, rows):
    return spark.createDataFrame(
        [(c, s, T, f) for c, s, f in rows], "conn_id string, seq bigint, received_at timestamp, frame string"
    )


def notification(sub, result=LOG):
    return json.dumps({"jsonrpc": "2.0", "method": "eth_subscription", "params": {"subscription": sub, "result": result}})


def test_acks_logs_and_rejects(spark):
    rows = [
        ("a", 0, '{"id":1,"result":"0xs1"}'),
        ("a", 1, notification("0xs1")),
        ("a", 1, notification("0xs1")),  # identical captured copy
        ("a", 2, notification("0xs2")),
        ("a", 3, '{"id":7,"result":true}'),
        ("a", 4, "not json at all"),
        ("a", 5, notification("0xs1", None)),
        ("a", 6, notification("0xS1")),
        ("b", 0, '{"id":1,"error":{"message":"denied"}}'),
        ("b", 1, notification("0xs1")),
        ("c", 0, '{"id":1,"error":"bare text"}'),
        ("d", 3, notification("0xs1")),  # capture began after the acknowledgement
        ("e", 0, '{"id":1,"error":{"code":5}}'),
    ]
    frames = _frames(spark, rows)
    acks = {r.conn_id: r for r in FR.subscription_acks(frames).collect()}
    assert (acks["a"].status, acks["a"].subscription_id, acks["a"].error) == ("ok", "0xs1", None)
    assert (acks["b"].status, acks["b"].error) == ("failed", "denied")
    assert (acks["c"].status, acks["c"].error) == ("failed", "bare text")
    assert acks["d"].status == "unknown" and acks["d"].subscription_id is None
    assert acks["e"].error == '{"code":5}'
    logs = FR.subscription_logs(frames).collect()
    assert [(r.conn_id, r.seq) for r in logs] == [("a", 1)]
    assert json.loads(logs[0].log) == LOG
    rejects = {(r.conn_id, r.seq): r.reason for r in FR.frame_rejects(frames).collect()}
    assert rejects == {
        ("a", 0): "ack", ("a", 2): "other_subscription", ("a", 3): "no_params", ("a", 4): "not_json",
        ("a", 5): "no_result", ("a", 6): "other_subscription", ("b", 0): "ack", ("b", 1): "connection_not_ok",
        ("c", 0): "ack", ("d", 3): "ack", ("e", 0): "ack",
    }
    summary = {r.conn_id: r for r in FR.connection_summary(frames).collect()}
    assert (summary["a"].frames, summary["a"].logs, summary["a"].rejected) == (7, 1, 6)


def test_webhooks(spark):
    rows = [
        ("r1", "POST", json.dumps(LOG)),
        ("r2", "POST", json.dumps({"event": {"logs": [LOG]}})),
        ("r3", "POST", "{oops"),
        ("r4", "GET", None),
        ("r5", "POST", None),
        ("r6", "POST", "  \n" + json.dumps(LOG, indent=2) + "\n"),
        ("r7", "POST", "[1, 2]"),
        ("r8", "POST", "42"),
        ("r9", "post", json.dumps(LOG)),
        ("r10", "POST", ""),
        ("r11", "POST", '{"a": 1} trailing'),
        ("r12", "POST", "null"),
    ]
    req = spark.createDataFrame([(i, T, m, b) for i, m, b in rows], "request_id string, received_at timestamp, method string, body string")
    msgs = {r.request_id: json.loads(r.value) for r in WH.webhook_messages(req).collect()}
    assert set(msgs) == {"r1", "r2", "r6", "r7", "r8", "r12"}
    assert msgs["r6"] == LOG and msgs["r2"] == {"event": {"logs": [LOG]}}
    rejects = {r.request_id: r.reason for r in WH.webhook_rejects(req).collect()}
    assert rejects == {"r3": "not_json", "r4": "not_post", "r5": "not_json", "r9": "not_post", "r10": "not_json", "r11": "not_json"}


def test_merge_publish_and_feed(spark):
    frames = _frames(spark, [("a", 0, '{"result":"0xs"}'), ("a", 1, notification("0xs")), ("a", 2, notification("0xs", log(address="0xDEAD")))])
    logs = FR.subscription_logs(frames)
    req = spark.createDataFrame([("r1", T, "POST", json.dumps(LOG))], "request_id string, received_at timestamp, method string, body string")
    merged = merge_routes(logs, WH.webhook_messages(req)).collect()
    assert sorted((r.source, r.source_id) for r in merged) == [("subscription", "a:1"), ("subscription", "a:2"), ("webhook", "r1")]
    published = to_messages(logs, "log").collect()
    assert all(r.topic == "transaction" and r.key is None for r in published)
    assert sorted(json.loads(bytes(r.value).decode()) ["address"] for r in published) == sorted([LOG["address"], "0xDEAD"])
    watched = spark.createDataFrame([("0xdead", "x")], "contract_address string, label string")
    feed = transfer_feed(logs, watched).collect()
    assert [(r.conn_id, r.seq) for r in feed] == [("a", 2)]

"""Topic, frame and webhook jobs on the sf0.01 tables against plain-Python readings of their rules."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from ledgerflow.plans import collect, topic

HEX = re.compile(r"0x0*[0-9a-fA-F]{1,16}")


def hexval(h, bits):
    if h is None or not HEX.fullmatch(h):
        return None
    v = int(h[2:], 16)
    return v if v < 2**bits else None


def py_log_fields(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def messages(folder):
    m = pd.read_parquet(os.path.join(folder, "log_messages.parquet"))
    out = []
    for r in m.itertuples():
        text = bytes(r.value).decode("utf-8", "replace")
        obj = py_log_fields(text)
        f = {k: (obj.get(k) if obj else None) for k in ("address", "blockNumber", "transactionHash", "logIndex", "topics", "data")}
        li = f["logIndex"]
        norm = dict(
            partition=r.partition, offset=r.offset, ts=r.timestamp, obj=obj, payload=text,
            contract_address=f["address"], block_number=hexval(f["blockNumber"], 63),
            transaction_hash=f["transactionHash"],
            log_index=0 if li in (None, "", "0x") else hexval(li, 31),
            topics=f["topics"],
            signature=(f["topics"][0] if f["topics"] else None),
            packed=",".join(t for t in (f["topics"] or []) if t is not None),
            raw_data=f["data"],
        )
        norm["reason"] = (
            "not_json" if obj is None else "no_contract_address" if norm["contract_address"] is None
            else "bad_block_number" if norm["block_number"] is None else "no_transaction_hash"
            if norm["transaction_hash"] is None else "bad_log_index" if norm["log_index"] is None else None
        )
        out.append(norm)
    return out


def test_rejected_logs(spark, folder, messages):
    got = {(r.partition, r.offset): (r.reason, r.payload) for r in topic.rejected_logs(spark, folder).collect()}
    want = {(m["partition"], m["offset"]): (m["reason"], m["payload"]) for m in messages if m["reason"]}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert got == want


def test_parse_messages(spark, folder, messages):
    got = {(r.partition, r.offset): r for r in topic.parse_messages(spark, folder).collect()}
    assert len(got) == len(messages)
    for m in messages:
        r = got[(m["partition"], m["offset"])]
        assert r.address == m["contract_address"] and r.topics == m["topics"]


def test_unique_logs_and_counts(spark, folder, messages):
    raw = pd.read_parquet(os.path.join(folder, "raw_events.parquet"))
    stored = set(zip(raw.transaction_hash, raw.log_index))
    first = {}
    for m in messages:
        if m["reason"]:
            continue
        key = (m["transaction_hash"], m["log_index"])
        order = (m["ts"], m["partition"], m["offset"])
        if key not in first or order < first[key][0]:
            first[key] = (order, m)
    want = {k: (v[1]["partition"], v[1]["offset"]) for k, v in first.items() if k not in stored}
    got = {(r.transaction_hash, r.log_index): (r.partition, r.offset) for r in topic.unique_logs(spark, folder).collect()}
    assert got == want
    counts = topic.load_counts(spark, folder).first()
    valid = sum(1 for m in messages if not m["reason"])
    assert counts.messages == len(messages)
    assert counts.rejected == len(messages) - valid
    assert counts.duplicates == valid - len(first)
    assert counts.stored == len(want)
    assert counts.already_stored == len(first) - len(want)


def test_duplicates_and_reorgs(spark, folder, messages):
    groups = defaultdict(list)
    for m in messages:
        if not m["reason"]:
            groups[(m["transaction_hash"], m["log_index"])].append(m)
    got = {
        (r.transaction_hash, r.log_index): (r.copies, r.variants, r.retracted)
        for r in topic.message_duplicates(spark, folder).collect()
    }
    want = {
        k: (
            len(v),
            len({(m["contract_address"], m["block_number"], m["signature"], m["packed"], m["raw_data"]) for m in v}),
            sum(1 for m in v if m["obj"].get("removed") is True),
        )
        for k, v in groups.items()
        if len(v) > 1
    }
    assert got == want
    reorgs = {(r.transaction_hash, r.log_index): (list(r.blocks), r.first_block) for r in topic.reorg_conflicts(spark, folder).collect()}
    want_r = {}
    for k, v in groups.items():
        blocks = sorted({m["block_number"] for m in v})
        if len(blocks) > 1:
            first = min(v, key=lambda m: (m["ts"], m["partition"], m["offset"]))
            want_r[k] = (blocks, first["block_number"])
    assert reorgs == want_r


def test_unknown_fields(spark, folder, messages):
    counts = defaultdict(int)
    for m in messages:
        if m["obj"] is not None:
            for k in m["obj"]:
                counts[k] += 1
    got = {r.field: r.messages for r in topic.unknown_fields_report(spark, folder).collect()}
    assert got == dict(counts)


def test_frames(spark, folder):
    f = pd.read_parquet(os.path.join(folder, "subscription_frames.parquet")).drop_duplicates(["conn_id", "seq"])
    acks, logs = {}, {}
    for conn, g in f.groupby("conn_id"):
        g = g.sort_values("seq")
        first = g.iloc[0]
        try:
            o = json.loads(first.frame)
        except ValueError:
            o = None
        if isinstance(o, dict) and "error" in o:
            acks[conn] = ("failed", None)
        elif isinstance(o, dict) and isinstance(o.get("result"), str):
            acks[conn] = ("ok", o["result"])
        else:
            acks[conn] = ("unknown", None)
        for r in g.iloc[1:].itertuples():
            try:
                o = json.loads(r.frame)
            except ValueError:
                continue
            p = o.get("params") if isinstance(o, dict) else None
            if acks[conn][0] == "ok" and isinstance(p, dict) and p.get("subscription") == acks[conn][1] and p.get("result") is not None:
                logs[(conn, r.seq)] = p["result"]
    got_acks = {r.conn_id: (r.status, r.subscription_id) for r in collect.subscription_acks(spark, folder).collect()}
    assert got_acks == acks
    got_logs = {(r.conn_id, r.seq): json.loads(r.log) for r in collect.subscription_logs(spark, folder).collect()}
    assert got_logs == logs
    rejects = collect.frame_rejects(spark, folder).collect()
    assert len(rejects) + len(got_logs) == len(f)


def test_webhooks(spark, folder):
    w = pd.read_parquet(os.path.join(folder, "webhook_requests.parquet"))
    want = {}
    for r in w.itertuples():
        if r.method != "POST" or r.body is None:
            continue
        try:
            want[r.request_id] = json.loads(r.body)
        except ValueError:
            pass
    got = {r.request_id: json.loads(r.value) for r in collect.webhook_messages(spark, folder).collect()}
    assert got == want

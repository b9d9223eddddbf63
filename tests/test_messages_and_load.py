"""Message parsing, normalisation, load rules and the append-only store.

Messages, including the truncated and corrupted ones, are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerflow.constants import TRANSFER_SIGNATURE
from ledgerflow.plans.store import LogStore, load_events, work_dir
from ledgerflow.plans.topic import ARRIVAL_ORDER, MESSAGE_ID, load_time, normalized_messages, rejected
from ledgerflow.sources.messages import parse_messages
from tests.helpers import MESSAGE_SCHEMA, RAW_SCHEMA, log, message_rows, raw_row, addr


def test_parse_keeps_every_row_and_nulls_broken_payloads(spark):
    good = log()
    payloads = [
        good,
        b"\xff\xfe" + json.dumps(good).encode(),  # made-up corrupt bytes before valid JSON
        json.dumps(good)[:40],  # truncated
        "",
        json.dumps([good]),
        json.dumps({"event": {"logs": [good]}}),
        json.dumps(dict(good, topics=["a", None, "c"], Address="X")),
        "null",
        "\n\t" + json.dumps(good),  # white space before the object is allowed
    ]
    df = spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA)
    rows = {r.offset: r for r in parse_messages(df).collect()}
    assert len(rows) == len(payloads)
    assert rows[0].address == good["address"] and rows[0].topics == good["topics"]
    for off in (1, 2, 3, 4, 5, 7):
        assert rows[off].address is None and rows[off].topics is None, off
    assert rows[6].topics == ["a", None, "c"]
    assert rows[8].address == good["address"]


def test_normalise_and_reject_reasons(spark):
    payloads = [
        log(index=None),  # missing logIndex -> 0
        log(topics=[]),
        log(topics=["A", None, "C"]),
        log(address=None),
        log(block=None),
        dict(log(), blockNumber="12345"),
        log(tx=None),
        dict(log(), logIndex="0x80000000"),
        "{not json",
        log(address=""),
    ]
    df = spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA)
    norm = normalized_messages(df)
    n = {r.offset: r for r in norm.collect()}
    assert n[0].log_index == 0
    assert n[1].event_signature is None and n[1].topics == ""
    assert n[2].event_signature == "A" and n[2].topics == "A,C"
    reasons = {r.offset: r.reason for r in rejected(norm).collect()}
    assert reasons == {
        3: "no_contract_address",
        4: "bad_block_number",
        5: "bad_block_number",
        6: "no_transaction_hash",
        7: "bad_log_index",
        8: "not_json",
    }


def _store(spark, seed_rows=None, name="store"):
    root = work_dir(spark, name)
    seeds = []
    if seed_rows is not None:
        path = f"{root}-seed"
        spark.createDataFrame(seed_rows, RAW_SCHEMA).write.parquet(path)
        seeds = [path]
    return LogStore(root, seeds)


def test_load_rules_counts_and_replay(spark):
    stored_tx = "0x" + "aa" * 32
    seed = [raw_row(10, addr(9), 90, stored_tx, 1, addr(1), addr(2), 5)]
    store = _store(spark, seed, "load-rules")
    payloads = [
        log(tx="0x" + "01" * 32, index=0, block=100),
        log(tx="0x" + "01" * 32, index=0, block=101),  # later copy of the same key
        log(tx="0x" + "01" * 32, index=1),
        log(tx=stored_tx, index=1),  # already stored
        "{oops",
        log(tx="0x" + "02" * 32, index=None),
        log(tx="0x" + "02" * 32, index=0),  # same key as the row above once the index defaults to 0
    ]
    df = spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA)
    norm = normalized_messages(df, load_time())
    report = load_events(spark, norm, store, "b0", ARRIVAL_ORDER, MESSAGE_ID)
    assert (report.messages, report.rejected, report.duplicates, report.already_stored, report.stored) == (7, 1, 2, 1, 3)
    assert report.rejected + report.duplicates + report.already_stored + report.stored == report.messages
    table = store.read(spark)
    rows = table.collect()
    assert len(rows) == 4
    keys = [(r.transaction_hash, r.log_index) for r in rows]
    assert len(set(keys)) == len(keys)
    new_ids = [r.id for r in rows if r.id != 10]
    assert len(set(new_ids)) == 3 and min(new_ids) > 10
    kept = {(r.transaction_hash, r.log_index): r.block_number for r in rows}
    assert kept[("0x" + "01" * 32, 0)] == 100  # earliest copy wins
    before = sorted(tuple(r) for r in rows)
    again = load_events(spark, normalized_messages(df, load_time()), store, "b1", ARRIVAL_ORDER, MESSAGE_ID)
    assert again.stored == 0 and again.already_stored == 4
    # Replaying the first batch under its own id rewrites its partition with the same rows.
    replay = load_events(spark, normalized_messages(df, load_time()), store, "b0", ARRIVAL_ORDER, MESSAGE_ID)
    assert replay.stored == 3
    after = sorted((r.id, r.transaction_hash, r.log_index) for r in store.read(spark).collect())
    assert after == sorted((r[0], r[3], r[4]) for r in before)
    rejects = store.rejects(spark).where(F.col("load_batch") == "b0").collect()
    assert [r.reason for r in rejects] == ["not_json"]


def test_load_is_independent_of_partitioning(spark):
    payloads = [log(tx="0x%064x" % (i % 37), index=i % 3, block=100 + i) for i in range(300)]
    df = spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA)
    results = []
    for parts in (1, 7):
        store = _store(spark, None, f"parts-{parts}")
        load_events(spark, normalized_messages(df.repartition(parts), load_time()), store, "b", ARRIVAL_ORDER, MESSAGE_ID)
        results.append(sorted((r.transaction_hash, r.log_index, r.block_number) for r in store.read(spark).collect()))
    assert results[0] == results[1]
    assert len(results[0]) == len({(p["transactionHash"], p["logIndex"]) for p in payloads})


def test_signature_case_does_not_matter_for_transfers(spark):
    from ledgerflow.operators.decode import transfers

    rows = [raw_row(1, "0xABC", 5, "0x01", 0, addr(1), addr(2), 7, signature=TRANSFER_SIGNATURE.upper().replace("0X", "0x"))]
    got = transfers(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(got) == 1 and got[0].contract_address == "0xabc" and got[0].amount == "7"


def test_a_log_sent_again_a_million_blocks_later_is_stored_once(spark):
    tx = "0x" + "aa" * 32
    store = _store(spark, [raw_row(10, addr(9), 1000, tx, 1, addr(1), addr(2), 5)], "resent")
    df = spark.createDataFrame(message_rows([log(tx=tx, index=1, block=1_001_000)]), MESSAGE_SCHEMA)
    report = load_events(spark, normalized_messages(df, load_time()), store, "b", ARRIVAL_ORDER, MESSAGE_ID)
    assert (report.already_stored, report.stored) == (1, 0)
    assert store.read(spark).count() == 1


def test_json_is_read_strictly_and_passed_on_unchanged(spark):
    from ledgerflow.sources.frames import subscription_acks
    from ledgerflow.sources.messages import parse_messages
    from ledgerflow.sources.webhooks import json_value

    bad = ['{"address":"0xa"} junk', '{"address":"0xa"} {"b":2}', "{'address':'0xa'}", '{"address":NaN}', '{"a":1},{"b":2}', "", "[1", "1 2"]
    good = ['{"address":"0xa","topics":"text"}', '{"address":"0xa","topics":{"b":1}}', '{"address":"0xa","n":%d}' % 2**256]
    rows = [(0, i, v.encode()) for i, v in enumerate(bad + good)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    assert [r.address for r in parse_messages(messages).orderBy("offset").collect()] == [None] * len(bad) + ["0xa"] * 3
    values = messages.orderBy("offset").select(json_value(messages["value"].cast("string")).alias("v")).collect()
    assert [r.v for r in values] == [None] * len(bad) + good
    frames = spark.createDataFrame([("c", 0, None, '{"result":"0xs"} junk')], "conn_id string, seq long, received_at timestamp, frame string")
    assert subscription_acks(frames).first().status == "unknown"

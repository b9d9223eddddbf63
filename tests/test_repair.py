"""Wrapped logs and chain reorganisations against plain-Python readings of made-up messages."""

from __future__ import annotations

import json
import random

from ledgerflow.plans.repair import in_doubt, recover_wrapped_logs, repair_reorgs
from ledgerflow.plans.store import work_dir
from ledgerflow.plans.topic import normalized_messages, valid_messages
from tests.helpers import MESSAGE_SCHEMA, RAW_SCHEMA, addr, log, message_rows, raw_row


def tx(n):
    return "0x%064x" % n


def test_wrapped_logs_are_recovered_once_and_bad_elements_spare_their_neighbours(spark):
    folder = work_dir(spark, "wrapped")
    one = [log(tx=tx(i)) for i in range(9)]
    payloads = [
        [one[0], 5, None, "text", json.dumps(one[8]), one[1], log(address=None), [one[8]]],
        {"event": {"logs": [one[1], one[2], {"a": 1}]}},
        one[2],  # sent on its own as well
        {"event": {"logs": one[8]}},  # no array
        {"event": [one[8]]},
        {"logs": [one[8]]},
        [one[3]],  # already stored
        json.dumps([one[8]]) + " x",
        dict(one[4], event={"logs": [one[8]]}),  # a valid log is no wrapper
        [],
    ]
    spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA).write.parquet(f"{folder}/log_messages.parquet")
    stored = [raw_row(1, addr(1), 5, tx(3), 0, addr(1), addr(2), 5)]
    spark.createDataFrame(stored, RAW_SCHEMA).write.parquet(f"{folder}/raw_events.parquet")
    got = {r.transaction_hash: (r.offset, r.position) for r in recover_wrapped_logs(spark, folder).collect()}
    assert got == {tx(0): (0, 0), tx(1): (0, 5)}
    assert {r.transaction_hash for r in spark.table("raw.events").collect()} == {tx(0), tx(1), tx(3)}


def corrected(row, copies):
    """One stored row after the reorganisations told by its log's copies (block, hash, removed, time)."""
    gone = {c["hash"] for c in copies if c["removed"] is True}
    live = [c for c in copies if c["hash"] not in gone]
    if not copies or any(c["block"] == row["block"] for c in live):
        return row["block"], row["data"]
    if not live:
        return None
    best = min(live, key=lambda c: (-c["block"], c["time"]))
    return best["block"], best["data"]


def test_reorganisations_as_told_by_the_messages_in_any_order(spark):
    rnd = random.Random(5)
    stored = [{"tx": tx(n), "block": rnd.randrange(3, 7), "data": "0xold%d" % n} for n in range(60)]
    copies = []
    for _ in range(170):
        block = rnd.randrange(3, 7)
        hash_ = rnd.choice([None, "0xh%d" % block, "0xh%d" % block, "0xH"])
        copies.append({"tx": tx(rnd.randrange(70)), "block": block, "hash": hash_, "removed": rnd.choice([True, False, False, "true"])})
    payloads = []
    for time, copy in enumerate(copies):
        copy |= {"time": time, "data": "0xnew%d" % time}
        payloads.append(log(tx=copy["tx"], block=copy["block"], data=copy["data"], removed=copy["removed"]))
        if copy["hash"] or time % 2:  # a missing hash equals null
            payloads[-1]["blockHash"] = copy["hash"]
    want = {}
    for row in stored:
        result = corrected(row, [c for c in copies if c["tx"] == row["tx"]])
        if result:
            want[row["tx"]] = result
    table = spark.createDataFrame([raw_row(i, addr(1), r["block"], r["tx"], 0, addr(1), addr(2), 5, data=r["data"]) for i, r in enumerate(stored)], RAW_SCHEMA)
    rows = message_rows(payloads)
    for order in (rows, rows[::-1], rows + [(*r[:2], r[2] + 1000, *r[3:]) for r in rows]):
        fixed = repair_reorgs(table, spark.createDataFrame(order, MESSAGE_SCHEMA)).collect()
        assert {r.transaction_hash: (r.block_number, r.raw_data) for r in fixed} == want
    assert 0 < len(want) < 60 and {r.id for r in fixed} <= set(range(60))


def test_only_logs_touched_by_a_reorganisation_are_in_doubt(spark):
    table = spark.createDataFrame([raw_row(i, addr(1), 5, tx(i), 0, addr(1), addr(2), 5) for i in range(5)], RAW_SCHEMA)
    payloads = [log(tx=tx(0), block=5), log(tx=tx(1), block=5), log(tx=tx(1), block=6), log(tx=tx(2), block=5, removed=True), log(tx=tx(3), block=7)]
    messages = valid_messages(normalized_messages(spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA), more=["blockHash"]))
    assert {r.transaction_hash for r in in_doubt(table, messages).collect()} == {tx(2), tx(3)}

"""Day-based analytics, general event decoding, route reconciliation and ingestion latency."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerflow.constants import TRANSFER_SIGNATURE, ZERO_ADDRESS
from ledgerflow.operators import abi
from ledgerflow.plans import collect, stored
from ledgerflow.sources import tables
from ledgerflow.streaming import jobs


def _days(spark, folder):
    rows = tables.blocks(spark, folder).select("block_number", F.unix_seconds("block_time").alias("s")).collect()
    return {r.block_number: r.s // 86400 for r in rows}


def _number(day):
    return None if day is None else day.toordinal() - 719163


def test_daily_volume_adds_up(spark, small_dir):
    days = _days(spark, small_dir)
    count, volume = Counter(), Counter()
    for r in stored.transfers(spark, small_dir).collect():
        key = r.contract_address, days.get(r.block_number)
        count[key] += 1
        volume[key] += int(r.amount)
    got = {(r.contract_address, _number(r.day)): (r.transfers, r.volume) for r in stored.daily_transfer_volume(spark, small_dir).collect()}
    assert got == {k: (n, str(volume[k])) for k, n in count.items()}


def test_holder_retention(spark, small_dir):
    days = _days(spark, small_dir)
    active = defaultdict(set)
    for r in stored.transfers(spark, small_dir).collect():
        for address in {r.from_address, r.to_address} - {ZERO_ADDRESS}:
            if r.block_number in days:
                active[r.contract_address, address].add(days[r.block_number])
    want = Counter((contract, min(own), day - min(own)) for (contract, _), own in active.items() for day in own)
    got = stored.holder_retention(spark, small_dir).collect()
    assert {(r.contract_address, _number(r.first_day), r.days_later): r.active for r in got} == want
    assert all(r.new_addresses == want[r.contract_address, _number(r.first_day), 0] for r in got)


def test_event_parameters_of_every_type(spark):
    word = "{:064x}".format
    payload = "0x" + word(2**256 - 5) + word(1)
    topics = f"0xAB,0x{word(7)},0x{'F' * 64}"
    rows = [
        (1, "0xAB", topics, payload),
        (2, "0xab", "0xab", "0x" + word(2**255)),
        (3, "0xab", None, payload + "0"),
        (4, None, topics, payload),
        (5, "0xother", topics, payload),
        (6, "0xab", topics, "0x" + word(0) + word(0)),
    ]
    logs = spark.createDataFrame(rows, "id long, event_signature string, topics string, raw_data string")
    got = defaultdict(list)
    for r in abi.decode_events(logs, {"0xaB": abi.COMMON_LAYOUT}).orderBy("id", "position").collect():
        got[r.id].append(r.value)
    assert got == {
        1: ["0x" + word(7)[-40:], "0x" + "f" * 64, "-5", "true"],
        2: [None, None, str(-(2**255)), None],
        3: [None] * 4,
        6: ["0x" + word(7)[-40:], "0x" + "f" * 64, "0", "false"],
    }


def test_transfer_parameters_equal_decoded_transfers(spark, small_dir):
    raw = tables.raw_events(spark, small_dir).where(F.lower("event_signature") == TRANSFER_SIGNATURE).select("id")
    events = stored.abi_events(spark, small_dir).join(raw, "id").groupBy("id").pivot("name", ["from", "to", "value"])
    got = {tuple(r) for r in events.agg(F.first("value")).collect()}
    assert got == {tuple(r) for r in stored.decode_transfers(spark, small_dir).join(raw, "id").collect()}


def test_reconciliation_counts_every_valid_log(spark, small_dir):
    got = collect.route_reconciliation(spark, small_dir).collect()
    assert len({(r.transaction_hash, r.log_index) for r in got}) == len(got)
    valid = collect.valid_messages(collect.normalized_messages(tables.log_messages(spark, small_dir)))
    assert sum(r.topic for r in got) == valid.count()
    assert sum(r.stored for r in got) == tables.raw_events(spark, small_dir).count()
    assert any(r.subscription and not r.topic for r in got) or any(r.topic and not r.subscription for r in got)


def test_load_latency(spark, small_dir):
    messages = tables.log_messages(spark, small_dir)
    batches = jobs.stream_load_latency(spark, small_dir).collect()
    first, last, n = messages.agg(F.min("timestamp"), F.max("timestamp"), F.count(F.lit(1))).first()
    assert (min(b.oldest_created for b in batches), max(b.newest_created for b in batches)) == (first, last)
    assert sum(b.messages for b in batches) == n
    for b in batches:
        assert b.max_lag_us == round((b.ingested_at - b.oldest_created).total_seconds() * 1e6)
        assert b.min_lag_us <= b.mean_lag_us <= b.max_lag_us

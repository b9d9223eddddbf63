"""Small builders shared by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from ledgerflow.constants import TRANSFER_SIGNATURE

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def word(value: int) -> str:
    return "0x%064x" % value


def addr_word(address: str) -> str:
    return "0x" + address[2:].rjust(64, "0")


def addr(n: int) -> str:
    return "0x%040x" % n


def log(address="0x" + "ab" * 20, block=100, tx="0x" + "11" * 32, index=0, topics=None, data=None, **extra):
    """A log object as a node sends it (all values invented for the tests)."""
    obj = {
        "address": address,
        "blockNumber": None if block is None else hex(block),
        "transactionHash": tx,
        "logIndex": None if index is None else hex(index),
        "topics": topics if topics is not None else [TRANSFER_SIGNATURE, addr_word(addr(1)), addr_word(addr(2))],
        "data": data if data is not None else word(5),
    }
    obj.update(extra)
    return obj


def message_rows(payloads, partition=0, start=0, t0=T0):
    """Topic records (topic, partition, offset, timestamp, timestampType, value) for payloads."""
    rows = []
    for i, p in enumerate(payloads):
        raw = p if isinstance(p, (bytes, bytearray)) else (json.dumps(p) if not isinstance(p, str) else p).encode()
        rows.append(("transaction", partition, start + i, t0 + timedelta(seconds=start + i), 0, bytes(raw)))
    return rows


MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, value binary"

RAW_SCHEMA = (
    "id bigint, contract_address string, block_number bigint, transaction_hash string, log_index int, "
    "event_signature string, topics string, raw_data string, ingested_at timestamp"
)


def raw_row(id_, contract, block, tx, index, sender, recipient, amount, signature=TRANSFER_SIGNATURE, data=None):
    topics = ",".join([signature, addr_word(sender), addr_word(recipient)])
    return (id_, contract, block, tx, index, signature, topics, data if data is not None else word(amount), T0)

"""Jobs compared row for row with their DuckDB restatements on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from ledgerflow.plans import stored, topic

CASES = {
    "decode_transfers": (stored.decode_transfers, stored.DECODE_TRANSFERS_SQL),
    "decode_amounts": (stored.decode_amounts, stored.DECODE_AMOUNTS_SQL),
    "transfers": (stored.transfers, stored.TRANSFERS_SQL),
    "sql_decoders": (stored.sql_decoders, stored.SQL_DECODERS_SQL),
    "staging_view": (stored.staging_view, stored.STAGING_VIEW_SQL),
    "token_balances": (stored.token_balances, stored.TOKEN_BALANCES_SQL),
    "token_supply": (stored.token_supply, stored.TOKEN_SUPPLY_SQL),
    "contract_volume": (stored.contract_volume, stored.CONTRACT_VOLUME_SQL),
    "block_activity": (stored.block_activity, stored.BLOCK_ACTIVITY_SQL),
    "top_senders": (stored.top_senders, stored.TOP_SENDERS_SQL),
    "largest_transfers": (stored.largest_transfers, stored.LARGEST_TRANSFERS_SQL),
    "address_activity": (stored.address_activity, stored.ADDRESS_ACTIVITY_SQL),
    "transaction_log_counts": (stored.transaction_log_counts, stored.TRANSACTION_LOG_COUNTS_SQL),
    "counterparty_pairs": (stored.counterparty_pairs, stored.COUNTERPARTY_PAIRS_SQL),
    "block_window_volume": (stored.block_window_volume, stored.BLOCK_WINDOW_VOLUME_SQL),
    "balance_history": (stored.balance_history, stored.BALANCE_HISTORY_SQL),
    "transfer_anomalies": (stored.transfer_anomalies, stored.TRANSFER_ANOMALIES_SQL),
    "watched_transfers": (stored.watched_transfers, stored.WATCHED_TRANSFERS_SQL),
    "watchlist_coverage": (stored.watchlist_coverage, stored.WATCHLIST_COVERAGE_SQL),
    "load_batches": (stored.load_batches, stored.LOAD_BATCHES_SQL),
    "contract_first_seen": (stored.contract_first_seen, stored.CONTRACT_FIRST_SEEN_SQL),
    "raw_table_audit": (stored.raw_table_audit, stored.RAW_TABLE_AUDIT_SQL),
    "approx_heavy_senders": (stored.approx_heavy_senders, stored.APPROX_HEAVY_SENDERS_SQL),
    "topic_throughput": (topic.topic_throughput, topic.TOPIC_THROUGHPUT_SQL),
    "late_messages": (topic.late_messages, topic.LATE_MESSAGES_SQL),
}

TABLES = ("raw_events", "log_messages", "watched_contracts", "subscription_frames", "webhook_requests")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck, name):
    con, folder = duck
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert list(df.columns) == [c for c in rel.columns], name
    assert len(got) == len(want), name
    assert got == want, name

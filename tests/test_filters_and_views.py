"""Address and topic filters, the staging view over a growing table, activity clusters.

Addresses and topics below are made up for the tests.
"""

from __future__ import annotations

import os

from ledgerflow.constants import TRANSFER_SIGNATURE, ZERO_WORD
from ledgerflow.functions.sqlfuncs import register_staging_view
from ledgerflow.operators.filters import filter_by_watchlist, filter_logs
from ledgerflow.plans.store import work_dir
from tests.helpers import RAW_SCHEMA, addr, raw_row

LOGS = [
    ("m1", "0xAbC", [TRANSFER_SIGNATURE, "0x01", ZERO_WORD]),
    ("m2", "0xabc", [TRANSFER_SIGNATURE.upper().replace("0X", "0x"), "0x02", "0x03"]),
    ("m3", "0xdef", [TRANSFER_SIGNATURE]),
    ("m4", None, [TRANSFER_SIGNATURE, "0x01", ZERO_WORD]),
    ("m5", "0xdef", None),
    ("m6", "0xdef", []),
    ("m7", "0x123", ["0xother", None, ZERO_WORD]),
]


def _logs(spark):
    return spark.createDataFrame(LOGS, "id string, address string, topics array<string>")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_address_filter(spark):
    df = _logs(spark)
    every = [r[0] for r in LOGS]
    assert ids(filter_logs(df)) == every
    assert ids(filter_logs(df, address="")) == every
    assert ids(filter_logs(df, address=[])) == every
    assert ids(filter_logs(df, address="0xABC")) == ["m1", "m2"]
    assert ids(filter_logs(df, address=["0xabc", "0xDEF"])) == ["m1", "m2", "m3", "m5", "m6"]


def test_topic_filter(spark):
    df = _logs(spark)
    every = [r[0] for r in LOGS]
    assert ids(filter_logs(df, topics=[])) == every
    assert ids(filter_logs(df, topics=[TRANSFER_SIGNATURE])) == ["m1", "m2", "m3", "m4"]
    # Null position is a wildcard; fewer topics than a constrained position never match.
    assert ids(filter_logs(df, topics=[TRANSFER_SIGNATURE, None, ZERO_WORD])) == ["m1", "m4"]
    assert ids(filter_logs(df, topics=[None, None, [ZERO_WORD, "0x03"]])) == ["m1", "m2", "m4", "m7"]
    assert ids(filter_logs(df, topics=[None, ["0x01", "0x02"]])) == ["m1", "m2", "m4"]
    assert ids(filter_logs(df, address="0xabc", topics=[None, "0x02"])) == ["m2"]


def test_watchlist_filter(spark):
    logs = _logs(spark).withColumnRenamed("address", "contract_address")
    watched = spark.createDataFrame([("0xABC", "a"), ("0xabc", "b"), (None, "c")], "contract_address string, label string")
    assert ids(filter_by_watchlist(logs, watched)) == ["m1", "m2"]
    empty = spark.createDataFrame([], "contract_address string, label string")
    assert ids(filter_by_watchlist(logs, empty)) == [r[0] for r in LOGS]


def test_staging_view_sees_appended_rows(spark):
    folder = f"{work_dir(spark, 'view-test')}/events"
    spark.createDataFrame([raw_row(1, "0xc", 5, "0x01", 0, addr(1), addr(2), 7)], RAW_SCHEMA).write.parquet(folder)
    name = register_staging_view(spark, folder, f"{folder}-schema")
    assert [tuple(r) for r in spark.table(name).collect()] == [(addr(1), addr(2), "7")]
    spark.createDataFrame([raw_row(2, "0xc", 6, "0x02", 0, addr(3), addr(4), 9)], RAW_SCHEMA).write.mode("append").parquet(folder)
    assert sorted(r.amount for r in spark.table(name).collect()) == ["7", "9"]


def test_activity_clusters(spark, data_root):
    from ledgerflow.plans import graph, stored

    folder = os.path.join(data_root, "sf0.001")
    got = graph.address_activity_clusters(spark, folder, k=3).collect()
    addresses = {r.address for r in stored.address_activity(spark, folder).collect()}
    assert {r.address for r in got} == addresses and len(got) == len(addresses)
    assert {r.cluster for r in got} <= {0, 1, 2}

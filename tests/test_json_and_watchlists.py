"""Texts that only look like one JSON value, and watch lists that are empty.

All texts are made up for the tests; some are corrupted on purpose.
"""

from __future__ import annotations

import pytest

from ledgerflow.plans import collect
from ledgerflow.plans.topic import message_duplicates, normalized_messages, transfer_watchlist, unknown_fields_report
from ledgerflow.plans.store import work_dir
from ledgerflow.sources.frames import subscription_acks
from ledgerflow.sources.messages import parse_messages
from ledgerflow.sources.webhooks import json_value
from ledgerflow.streaming import jobs
from tests.helpers import MESSAGE_SCHEMA, addr, log, message_rows

# Each closes the array or object that a reader might put around it.
BREAKOUTS = ['{"address":"0xa"}],"b":[1', '{"address":"0xa"}]', '{"address":"0xa"}]}', '{"result":"0xs"}],"b":[1', '1],"_x":[2', "1],[2", '1,"end"]']


def test_no_text_closes_the_frame_around_it(spark):
    messages = spark.createDataFrame(message_rows(BREAKOUTS), MESSAGE_SCHEMA)
    assert not any(r.is_object for r in normalized_messages(messages).collect())
    values = messages.select(json_value(messages["value"].cast("string")).alias("v")).collect()
    assert [r.v for r in values] == [None] * len(BREAKOUTS)
    frames = spark.createDataFrame(
        [(str(i), 0, None, t) for i, t in enumerate(BREAKOUTS)], "conn_id string, seq long, received_at timestamp, frame string"
    )
    assert {r.status for r in subscription_acks(frames).collect()} == {"unknown"}


def test_fields_of_another_type_are_null_and_spare_the_others(spark):
    good = log()
    payloads = [dict(good, topics='["0xq"]'), dict(good, topics={"a": 1}), dict(good, address={"b": [1]}), dict(good, removed="true")]
    rows = parse_messages(spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.topics for r in rows] == [None, None, good["topics"], good["topics"]]
    assert [r.transactionHash for r in rows] == [good["transactionHash"]] * 4
    assert rows[2].address == '{"b":[1]}'


@pytest.fixture(scope="module")
def folder(spark):
    """A topic with transfers of two contracts, one log without address, and one text after an object."""
    path = work_dir(spark, "json-rules")
    payloads = [log(address=addr(7)), dict(log(address=addr(7)), removed="true"), log(address=addr(8), index=1), log(address=None, index=2)]
    payloads += [dict(log(index=3), topics=["0x01"]), '{"stray": 1} x']
    spark.createDataFrame(message_rows(payloads), MESSAGE_SCHEMA).write.parquet(f"{path}/log_messages.parquet")
    return path


def test_only_the_json_value_true_retracts_and_only_whole_objects_have_fields(spark, folder):
    assert [(r.copies, r.retracted) for r in message_duplicates(spark, folder).collect()] == [(2, 0)]
    assert "stray" not in {r.field for r in unknown_fields_report(spark, folder).collect()}


def test_an_empty_watch_list_keeps_every_transfer(spark, folder):
    schema = "contract_address string, label string, listed_at timestamp"
    for watched, offsets in [([], {0, 1, 2, 3}), ([(addr(8).upper().replace("X", "x"), "a", None)], {2})]:
        spark.createDataFrame(watched, schema).write.mode("overwrite").parquet(f"{folder}/watched_contracts.parquet")
        assert {r.offset for r in transfer_watchlist(spark, folder).collect()} == offsets
        assert {r.offset for r in jobs.stream_watchlist(spark, folder).collect()} == offsets
    logs = spark.createDataFrame([("c", 1, '{"topics":["%s"]}' % log()["topics"][0])], "conn_id string, seq long, log string")
    assert collect.transfer_feed(logs, spark.createDataFrame([], schema)).count() == 1

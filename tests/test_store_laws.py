"""Laws of the stored table after every job that writes it, on the sf0.01 tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerflow.operators.normalize import load_time
from ledgerflow.plans import collect, topic
from ledgerflow.sources import tables
from ledgerflow.streaming import jobs as streams

REQUIRED = ["id", "contract_address", "block_number", "transaction_hash", "log_index"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def stored(folder):
    return pd.read_parquet(os.path.join(folder, "raw_events.parquet"))


def check_laws(table, stored, seeded=True):
    rows = table.toPandas()
    assert not rows[REQUIRED].isna().any().any()
    assert not rows.duplicated(["transaction_hash", "log_index"]).any()
    assert rows.id.is_unique
    if not seeded:
        return rows
    old = rows[rows.id.isin(stored.id)]
    keep = ["id", "contract_address", "block_number", "transaction_hash", "log_index", "event_signature", "topics", "raw_data"]
    merged = old[keep].merge(stored[keep], on="id", suffixes=("", "_s"))
    for c in keep[1:]:
        assert (merged[c].fillna("<null>").astype(str) == merged[c + "_s"].fillna("<null>").astype(str)).all(), c
    new = rows[~rows.id.isin(stored.id)]
    assert len(old) == len(stored)
    assert (new.id > stored.id.max()).all()
    assert new.ingested_at.notna().all()
    return rows


def key_set(rows):
    return set(zip(rows.transaction_hash, rows.log_index))


def test_rebuild_and_collectors(spark, folder, stored):
    rebuilt = check_laws(topic.rebuild_from_topic(spark, folder), stored, seeded=False)
    assert len(rebuilt) == topic.rebuild_from_topic(spark, folder).count()
    check_laws(collect.collectors_to_store(spark, folder), stored)


def test_streams_side_by_side_and_into_a_database(spark, folder, stored):
    both = check_laws(streams.parallel_ingest(spark, folder), stored)
    alone = check_laws(streams.stream_jdbc_ingest(spark, folder), stored)
    # What the webhooks add is what their bodies hold as logs of their own.
    requests = streams.normalized_requests(tables.webhook_requests(spark, folder), load_time())
    posted = topic.valid_messages(requests).select("transaction_hash", "log_index").toPandas()
    assert key_set(both) == key_set(alone) | key_set(posted)


def test_new_ids_and_a_second_load(spark, folder, stored):
    ids = topic.surrogate_ids(spark, folder).toPandas()
    assert ids.id.is_unique and ids.id.min() == stored.id.max() + 1 and ids.id.max() == stored.id.max() + len(ids)
    assert key_set(ids) == key_set(topic.unique_logs(spark, folder).toPandas())
    again = topic.idempotent_reload(spark, folder).first()
    assert again.stored == 0 and again.already_stored + again.duplicates + again.rejected == again.messages

"""The stored table with several writers, merged files, a key index and a name in the catalog."""

from __future__ import annotations

import pytest

from ledgerflow.functions.sqlfuncs import register_staging_view
from ledgerflow.plans.repair import append_export
from ledgerflow.plans.store import KEYS_PER_BUCKET, LogStore, load_events, work_dir
from ledgerflow.plans.topic import ARRIVAL_ORDER, MESSAGE_ID, normalized_messages
from tests.helpers import MESSAGE_SCHEMA, RAW_SCHEMA, addr, log, message_rows, raw_row


def load(spark, store, numbers, batch):
    rows = message_rows([log(tx="0x%064x" % n, index=n % 3, block=n) for n in numbers])
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return load_events(spark, normalized_messages(messages), store, batch, ARRIVAL_ORDER, MESSAGE_ID)


def rows_of(store, spark):
    return sorted(tuple(r) for r in store.read(spark).collect())


def check_unique(rows, count):
    assert len(rows) == count
    assert len({r[0] for r in rows}) == count and len({(r[3], r[4]) for r in rows}) == count


def test_writers_taking_turns_share_no_id_and_ids_are_dense(spark):
    root = work_dir(spark, "turns")
    writers = [LogStore(root), LogStore(root)]
    for turn in range(4):
        load(spark, writers[turn % 2], range(turn * 5, turn * 5 + 8), f"b{turn}")
    rows = rows_of(writers[0], spark)
    check_unique(rows, 23)
    assert [r[0] for r in rows] == list(range(1, 24))


def test_a_log_published_while_another_load_ran_is_stored_once(spark):
    root = work_dir(spark, "race")

    class Overtaken(LogStore):
        """Another writer loads right after this one looked at the stored keys."""

        overtaken = False

        def stored_keys(self, spark, folders, wanted):
            if not self.overtaken:
                self.overtaken = True
                assert load(spark, LogStore(root), range(5, 15), "fast").stored == 10
            return super().stored_keys(spark, folders, wanted)

    report = load(spark, Overtaken(root), range(10), "slow")
    assert (report.stored, report.already_stored) == (5, 5)
    check_unique(rows_of(LogStore(root), spark), 15)


@pytest.mark.parametrize("keys_per_bucket", [3, KEYS_PER_BUCKET])
def test_merging_changes_no_row_and_later_loads_know_every_key(spark, keys_per_bucket):
    root = work_dir(spark, "merge")
    seed = [raw_row(10 + i, addr(9), 90 + i, "0x%064x" % (90 + i), i % 3, addr(1), addr(2), 5) for i in range(3)]
    spark.createDataFrame(seed, RAW_SCHEMA).write.parquet(f"{root}/seed")
    store = LogStore(f"{root}/table", [f"{root}/seed"])
    for batch in range(3):
        load(spark, store, range(batch * 10, batch * 10 + 10), f"b{batch}")
    before, reader = rows_of(store, spark), store.read(spark)
    assert store.compact(spark, keys_per_bucket=keys_per_bucket) == 1
    assert rows_of(store, spark) == before == sorted(tuple(r) for r in reader.collect())
    assert store.compact(spark) == 1 and len(store.replaced(spark)) == 4
    # A log comes again long after it was stored, among new ones and one from the seed.
    report = load(spark, store, [0, 17, 90, 1_000_000, 1_000_001], "late")
    assert (report.already_stored, report.stored) == (3, 2)
    check_unique(rows_of(store, spark), 35)


def test_a_load_reads_the_buckets_of_its_own_keys_only(spark):
    root = work_dir(spark, "buckets")
    seed = [raw_row(i + 1, addr(9), i, "0x%064x" % i, i % 3, addr(1), addr(2), 5) for i in range(200)]
    spark.createDataFrame(seed, RAW_SCHEMA).write.parquet(f"{root}/seed")
    store = LogStore(f"{root}/table", [f"{root}/seed"])
    store.index_keys(spark, keys_per_bucket=10)
    wanted = store.read(spark).where("id IN (5, 6)")
    keys = store.stored_keys(spark, store.state(spark)["folders"], wanted).collect()
    assert len(keys) < 60 and {r.transaction_hash for r in wanted.collect()} <= {r.transaction_hash for r in keys}
    assert load(spark, store, [4, 5, 500], "b").stored == 1


def test_the_catalog_shows_each_load_at_once(spark):
    store = LogStore(work_dir(spark, "named"), table="raw_test.events")
    load(spark, store, range(3), "b0")
    register_staging_view(spark, table="raw_test.events")
    assert spark.table("raw_test.events").count() == spark.table("staging.testing_events").count() == 3
    load(spark, store, range(5), "b1")
    assert spark.table("raw_test.events").count() == spark.table("staging.testing_events").count() == 5


def test_an_export_fills_gaps_with_new_ids_and_a_load_time(spark):
    store = LogStore(work_dir(spark, "export"))
    load(spark, store, range(3), "b0")
    before = rows_of(store, spark)
    tx = ["0x%064x" % n for n in (1, 7, 7)]
    rows = [raw_row(i, "0xAb", 50 + i, t, 1, addr(1), addr(2), 5) for i, t in enumerate(tx)]
    export = spark.createDataFrame(rows, RAW_SCHEMA).drop("ingested_at")
    assert append_export(spark, store, export, "e", ["id"]).stored == 1
    assert append_export(spark, store, export, "e", ["id"]).stored == 0
    after = rows_of(store, spark)
    new = [r for r in after if r not in before]
    assert len(after) == 4 and len(new) == 1
    assert new[0][0] > before[-1][0] and new[0][1:3] == ("0xAb", 51) and new[0][-1] is not None

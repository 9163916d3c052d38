"""Stores that merge their batches while a stream writes them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from clicklake.plans import profiles
from clicklake.sources.tables import read_table
from clicklake.streaming.tiers import TieredStore, blocks_in_force
from tests.oracle import assert_matches


def test_few_blocks_hold_all_batches():
    for n in range(300):
        blocks = blocks_in_force(n)
        assert sorted(b for tier, k in blocks for b in range(k * 4**tier, (k + 1) * 4**tier)) == list(range(n))
        assert len(blocks) <= 3 * (1 + len(bin(n)) // 2)


def total(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_a_stop_at_any_write_changes_no_count(spark, scratch, monkeypatch):
    """Seventeen batches; the store fails in turn at each of its writes, and the stream delivers the batch again."""
    store = TieredStore(scratch + "/s", "k string, n long", total)
    store.create(spark.createDataFrame([("base", 5)], "k string, n long"))
    folders, real = set(), TieredStore._write
    for b in range(17):
        rows = spark.createDataFrame([("all", 1), (f"b{b}", b)], "k string, n long").coalesce(1)
        expected = {r.k: r.n for r in store.read(spark).collect()}
        for stop in range(1 + b % 3):
            writes = iter(range(9))

            def failing(self, rows, folder):
                if next(writes) == stop:
                    raise OSError("stopped")
                real(self, rows, folder)

            with monkeypatch.context() as m:
                m.setattr(TieredStore, "_write", failing)
                m.setattr(TieredStore, "_set_record", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
                with pytest.raises(OSError):
                    store.add(rows, b)
            assert {r.k: r.n for r in store.read(spark).collect()} == expected
        store.add(rows, b)
        store.add(rows, b)
        assert len(store.folders(spark)) <= 7
        folders.update(store.folders(spark))
        if b == 9:
            store.fold(spark)
            assert len(store.folders(spark)) == 1
    assert {r.k: r.n for r in store.read(spark).collect()} == {"base": 5, "all": 17, **{f"b{b}": b for b in range(17)}}


def test_interests(spark, sf001):
    assert_matches(profiles.live_user_interests(spark, sf001), profiles.LIVE_USER_INTERESTS_SQL, sf001)


def test_interests_are_the_same_in_any_batches(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "event_messages")
    os.makedirs(scratch + "/t")
    for name in ("user_profiles", "product_categories"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/t/{name}.parquet")
    messages.repartition(6).write.parquet(f"{scratch}/t/event_messages.parquet")
    got, want = (profiles.live_user_interests(spark, d, k=5) for d in (scratch + "/t", sf0001))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < want.count()


def test_many_message_files_take_few_batches(spark, sf0001, scratch, monkeypatch):
    for name in ("user_profiles", "product_categories"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, sf0001, "event_messages").repartition(20).write.parquet(f"{scratch}/event_messages.parquet")
    batches, add = [], TieredStore.add
    monkeypatch.setattr(TieredStore, "add", lambda store, rows, batch_id: (batches.append(batch_id), add(store, rows, batch_id)))
    assert_matches(profiles.live_user_interests(spark, scratch), profiles.LIVE_USER_INTERESTS_SQL, sf0001)
    assert batches == list(range(10))

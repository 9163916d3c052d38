"""Late rows, replays, reruns and joined records, on small rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklake.functions.json_checks import parse_exact
from clicklake.operators import sketches, topics
from clicklake.operators.graphs import connected_components
from clicklake.schemas import EVENT_STREAM_DDL
from clicklake.sources.tables import read_table
from clicklake.streaming import profiles, windows


def test_dedup_keeps_records_of_a_lagging_shard(spark, sf001, scratch):
    """Three micro-batches, the oldest records last."""
    records = read_table(spark, sf001, "event_stream")
    parts = records.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("approximate_arrival_ts"))))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for k in (1, 2, 3):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(EVENT_STREAM_DDL).parquet(source).dropDuplicates(["shard_id", "sequence_number"])
        stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "c")).trigger(availableNow=True).start(out).awaitTermination()
    keys = ["shard_id", "sequence_number"]
    assert spark.read.parquet(out).count() == records.select(*keys).distinct().count()


def test_alarm_fields_keep_their_text(spark):
    value = '{"id": 1.0, "alarm_id": {"z": 1, "a": 2}, "trck_id": null, "more": true}'
    rows = spark.createDataFrame([("alarms", value.encode()), ("alarms", b'{"id":"x"} {}')], "topic string, value binary")
    assert [tuple(r) for r in topics.parse_alarms(rows).collect()] == [("1.0", '{"z":1,"a":2}', None)]


def test_sessions_split_at_the_gap_and_join_over_midnight(spark):
    night = datetime(2026, 3, 1, 23, 50)
    at = [night, night + timedelta(minutes=20), night + timedelta(minutes=50), night + timedelta(minutes=79, seconds=59)]
    rows = spark.createDataFrame([("d", t, 1) for t in at], windows.SESSION_KEY_SCHEMA)
    found = sorted((r.session_start, r.session_end, r.events) for r in windows.sessions_from_keys(rows).collect())
    half = timedelta(minutes=30)
    assert found == [(at[0], at[1] + half, 2), (at[2], at[3] + half, 2)]


def test_replayed_profile_batch_changes_nothing(spark, scratch):
    store = "uid string, category_id string, event_count bigint, last_ts bigint"
    profiles.write_change_batch(spark.createDataFrame([("u", "c", 5, 1)], store), scratch, 0)
    new = spark.createDataFrame([("u", "c", 2, 9)], store)
    for _ in range(2):
        assert [tuple(r) for r in profiles.upsert_profiles(spark, new, scratch, 1).collect()] == [("u", "c", 7, 9)]
    folded = profiles.compact_profiles(spark, scratch, os.path.join(scratch, "folded"))
    assert [tuple(r) for r in folded.collect()] == [("u", "c", 7, 9)]


def test_sample_ignores_how_rows_are_split(spark, sf001):
    facts = read_table(spark, sf001, "ctr_facts")
    one, other = (sketches.sample_facts(f, 0.05) for f in (facts, facts.repartition(7)))
    assert one.count() > 0 and one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.concat(F.lit("n"), "id").alias("a"), F.concat(F.lit("n"), F.col("id") + 1).alias("b"))
    alone = spark.createDataFrame([("x", "x"), ("y", None)], "a string, b string")
    found = connected_components(chain.union(alone)).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in found} == {"n0": 3001, "x": 1}

"""Streams against batch computations of the same question."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklake.functions.identity import message_unique_id
from clicklake.operators import topics
from clicklake.plans import streams
from clicklake.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_windowed_ctr_matches_batch(spark, sf001):
    got = streams.stream_windowed_ctr(spark, sf001)
    m = read_table(spark, sf001, "event_messages").where(F.col("event_common.timestamp").isNotNull())
    w = F.window(F.timestamp_micros("event_common.timestamp"), "1 hour")
    spm = F.split("event_common.spm", r"\.", -1)
    et = F.col("event_type")
    uid = message_unique_id()
    want = m.groupBy(w.start.alias("window_start"), w.end.alias("window_end"),
                     F.get(spm, 0).alias("page"), F.get(spm, 1).alias("module")).agg(
        F.count_distinct(F.when(et == "exposure", uid)).alias("exposures"),
        F.count_distinct(F.when(et == "action", uid)).alias("actions"),
    ).withColumn("ctr", F.try_divide(F.col("actions").cast("double"), F.col("exposures").cast("double")))
    assert _same(got, want)


def test_sessions_match_a_sort_and_scan(spark, sf001):
    got = {(r.device_id, r.session_start): (r.session_end, r.events)
           for r in streams.stream_session_windows(spark, sf001).collect()}
    rows = read_table(spark, sf001, "event_messages").where(
        F.col("logger.device_id").isNotNull() & F.col("event_common.timestamp").isNotNull()
    ).select(F.col("logger.device_id").alias("d"), F.col("event_common.timestamp").alias("t")).collect()
    import datetime as dt
    from collections import defaultdict

    per = defaultdict(list)
    for r in rows:
        per[r.d].append(r.t)
    gap = 30 * 60 * 1_000_000
    want = {}
    for d, ts in per.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev >= gap:
                want[(d, start)] = (prev + gap, n)
                start, n = t, 0
            prev = t
            n += 1
        want[(d, start)] = (prev + gap, n)

    def micros(x):
        return int((x.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))

    got_m = {(d, micros(s)): (micros(e), n) for (d, s), (e, n) in got.items()}
    assert got_m == want


def test_archive_buckets_and_counts(spark, sf001):
    got = streams.stream_archive_hourly(spark, sf001)
    recs = read_table(spark, sf001, "topic_records")
    n = recs.where((F.col("topic") == "app_logs") & F.col("value").isNotNull()).count()
    assert got.count() == n
    assert got.where(~F.col("bucket").rlike(r"^\d{4}-\d{2}-\d{2}--\d{2}$")).count() == 0


def test_hour_boundary(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("app_logs", dt.datetime(2026, 3, 1, 2, 59, 59, 999999, tzinfo=dt.timezone.utc), b"a"),
         ("app_logs", dt.datetime(2026, 3, 1, 3, 0, 0, tzinfo=dt.timezone.utc), b"b\n c\xff")],
        "topic string, timestamp timestamp, value binary",
    )
    got = sorted(tuple(r) for r in topics.archive_lines(df, hourly=True).collect())
    assert got == [("2026-03-01--02", "a"), ("2026-03-01--03", "b\n c�")]


def test_profiles_stream_equals_batch(spark, sf001):
    from clicklake.operators import enrichment

    got = streams.stream_user_profile(spark, sf001)
    want = enrichment.profile_counts(read_table(spark, sf001, "event_messages"),
                                     read_table(spark, sf001, "product_categories"))
    assert _same(got, want)

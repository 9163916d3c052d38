"""The log archive gives back what was archived."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

from pyspark.sql import functions as F

from clicklake.operators import topics
from clicklake.plans import streams
from clicklake.schemas import TOPIC_RECORD_DDL
from clicklake.sources.tables import read_table
from clicklake.streaming.archive import read_archive, start_archive

# Made-up records with all that could end, split or join lines.
RECORDS = ["plain", "", "", " \t ", "two\nlines", "\n", "\n\n", "cr\r", "\r\n", "a\x1enb", "\x1e", "\x1e0", "\x1e\n", "end\\n", "日本 x", "plain", "\x85"]


def archived(spark, folder, rows, name):
    """Archive ``rows`` as one more file of the source."""
    spark.createDataFrame(rows, TOPIC_RECORD_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    source = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(f"{folder}/in")
    for q in start_archive(source, f"{folder}/{name}", f"{folder}/c", hourly=True, trigger={"availableNow": True}, console=False):
        q.awaitTermination()


def rows_of(lines, hour):
    at = dt.datetime(2026, 3, 1, hour, 59, 59, 999999, tzinfo=dt.timezone.utc)
    return [("app_logs", 0, i, at, 0, None, line.encode()) for i, line in enumerate(lines)]


def test_every_record_comes_back(spark, scratch):
    archived(spark, scratch, rows_of(RECORDS, 2) + [("alarms", 0, 9, dt.datetime(2026, 3, 1), 0, None, b"other topic"), ("app_logs", 0, 9, dt.datetime(2026, 3, 1), 0, None, None)], "out")
    archived(spark, scratch, rows_of(["later"], 3), "out")
    archived(spark, scratch, rows_of(["last"], 5), "out")
    got = Counter(tuple(r) for r in read_archive(spark, f"{scratch}/out").collect())
    assert got == Counter([("2026-03-01--02", x) for x in RECORDS] + [("2026-03-01--03", "later"), ("2026-03-01--05", "last")])
    some = read_archive(spark, f"{scratch}/out", "2026-03-01--03", "2026-03-01--04")
    assert [tuple(r) for r in some.collect()] == [("2026-03-01--03", "later")]


def test_files_are_text_with_a_record_per_line(spark, scratch):
    archived(spark, scratch, rows_of(["first", "second  "], 7), "out")
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in glob.glob(f"{scratch}/out/bucket=2026-03-01--07/*.txt"))
    assert text == "first\nsecond  \n"


def test_unfinished_writes_are_not_read(spark, scratch):
    archived(spark, scratch, rows_of(["whole"], 7), "out")
    with open(f"{scratch}/out/bucket=2026-03-01--07/part-left-over.txt", "w") as f:
        f.write("from a task that died\n")
    assert [r.line for r in read_archive(spark, f"{scratch}/out").collect()] == ["whole"]


def test_archives_hold_the_topic(spark, sf001):
    records = read_table(spark, sf001, "topic_records")
    for hourly, job in ((False, streams.stream_archive_daily), (True, streams.stream_archive_hourly)):
        got, want = job(spark, sf001), topics.archive_lines(records, hourly=hourly)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < want.count()
    restored = streams.restore_log_archive(spark, sf001)
    assert restored.agg(F.sum("copies")).first()[0] == want.count() and restored.exceptAll(want.groupBy("bucket", "line").count()).count() == 0

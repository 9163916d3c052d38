"""Raw day folders, payload schema inference and stream source layouts."""

from __future__ import annotations

import datetime as dt
import os
from clicklake.sources import streams


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_kafka_layout(spark):
    kafka = spark.createDataFrame(
        [(b"k", b"v", "app_logs", 0, 5, dt.datetime(2026, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = streams.normalize_kafka(kafka)
    assert out.columns == ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def test_sharded_layout(spark):
    raw = spark.createDataFrame(
        [("1", "shardId-0", "pk", dt.datetime(2026, 3, 1), b"{}")],
        "sequenceNumber string, shardId string, partitionKey string, approximateArrivalTimestamp timestamp, data binary",
    )
    out = streams.normalize_sharded(raw)
    assert out.columns == ["sequence_number", "shard_id", "partition_key", "approximate_arrival_ts", "data"]

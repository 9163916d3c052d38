"""Alarm replication: parsed alarm records appended to a relational table.

Each micro-batch is written with the JDBC writer in batches of
``batch_size`` rows, triggered every ``interval``; a replayed micro-batch is
written again, so delivery is at-least-once.  Without a JDBC URL the same
rows go to a Parquet table folder (exactly-once file sink) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicklake.operators import topics
from clicklake.streaming.runner import checkpointed, start_foreach_batch, with_trigger


def alarm_rows(records: DataFrame) -> DataFrame:
    return topics.parse_alarms(records)


def start_replication(
    records: DataFrame,
    checkpoint_root: str,
    jdbc_url: str | None = None,
    table: str = "alarms",
    properties: dict | None = None,
    out_root: str | None = None,
    batch_size: int = 1000,
    interval: str = "2 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    rows = alarm_rows(records)
    trigger = trigger or {"processingTime": interval}
    if jdbc_url:
        props = dict(properties or {})
        props.setdefault("batchsize", str(batch_size))

        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.jdbc(jdbc_url, table, mode="append", properties=props)

        return start_foreach_batch(rows, write, checkpoint_root, "replicate", "append", trigger)
    if out_root is None:
        raise ValueError("give a jdbc_url or an out_root")
    writer = checkpointed(rows.writeStream.format("parquet"), checkpoint_root, "replicate")
    return with_trigger(writer, trigger).start(out_root)

"""Starting and draining streaming queries."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def checkpointed(writer: DataStreamWriter, checkpoint_root: str, name: str) -> DataStreamWriter:
    """One checkpoint folder per query, under a shared root."""
    return writer.option("checkpointLocation", posixpath.join(checkpoint_root, name))


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments of ``DataStreamWriter.trigger``
    (``{"availableNow": True}``, ``{"processingTime": "60 seconds"}``…)."""
    return writer.trigger(**trigger) if trigger else writer


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger, however much
    there is to read; a failed one raises its error."""
    for q in queries:
        q.awaitTermination()


def start_foreach_batch(
    df: DataFrame, fn, checkpoint_root: str, name: str, output_mode: str, trigger: dict | None
) -> StreamingQuery:
    writer = checkpointed(df.writeStream.outputMode(output_mode), checkpoint_root, name)
    return with_trigger(writer.foreachBatch(fn), trigger).start()

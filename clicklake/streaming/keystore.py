"""Exact distinct counts over a stream, with no late row ever dropped.

Spark rejects exact distinct aggregates on streams, and its chained
stateful aggregations only emit a window after the watermark passes it, so
a late row is lost and the newest windows are held back.  Here each
micro-batch writes its distinct (window, key, id) rows to its own folder of a
key store (``batch_id=N``, overwritten on replay, so a retried batch is
idempotent); the current counts are a batch aggregate over the store, which
removes ids repeated across micro-batches.  State lives in files, not in
executor memory, and grows with distinct keys, not rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklake.streaming.runner import start_foreach_batch


def start_key_store(
    keys: DataFrame,
    store_root: str,
    checkpoint_root: str,
    name: str,
    trigger: dict | None = None,
    reduce=None,
) -> StreamingQuery:
    """Store each micro-batch's keys, reduced by ``reduce`` (default:
    ``distinct``; a row count per key where repeats matter)."""
    reduce = reduce or (lambda batch: batch.distinct())

    def emit(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(posixpath.join(store_root, f"batch_id={batch_id}"))

    return start_foreach_batch(keys, emit, checkpoint_root, name, "append", trigger)


def read_keys(spark: SparkSession, store_root: str, schema: str) -> DataFrame:
    """Distinct keys over every micro-batch written so far."""
    return spark.read.schema(schema + ", batch_id bigint").parquet(store_root).drop("batch_id").distinct()

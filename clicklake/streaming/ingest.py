"""Stream ingest: raw stream records -> typed message rows and error folders.

One query parses each record once and writes one file sink partitioned by
``result`` and ``event_date``.  Good records lie under ``result=ok`` in the full
message layout, on the day they arrived, so a late event is never dropped;
failed ones lie under their failure kind, byte for byte.  After a crash or
cancel a restart resumes from the one checkpoint, and each micro-batch's files,
good and failed, are committed together and once through the sink's log.  Files
close at each trigger and at ``max_records_per_file`` rows, which bounds their
size and age.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklake import schemas
from clicklake.operators import quality
from clicklake.streaming.runner import checkpointed, with_trigger

GOOD = "ok"
ERROR_COLUMNS = ["shard_id", "sequence_number", "data"]
_WRITTEN = T.StructType(schemas.MESSAGE_SCHEMA.fields + [
    T.StructField("shard_id", T.StringType()), T.StructField("sequence_number", T.StringType()),
    T.StructField("data", T.BinaryType()), T.StructField("result", T.StringType()),
    T.StructField(schemas.PARTITION_COLUMN, T.StringType()),
])


def ingested_rows(records: DataFrame) -> DataFrame:
    """Every record once: typed fields where it is good, else the record itself and why it failed."""
    failure = F.col("result")
    rows = quality.classify_stream(records).select(
        F.when(failure.isNull(), F.col("message")).alias("message"),
        *[F.when(failure.isNotNull(), F.col(c)).alias(c) for c in ERROR_COLUMNS],
        F.coalesce(failure, F.lit(GOOD)).alias("result"),
        schemas.PARTITION_COLUMN,
    )
    return rows.select("message.*", *ERROR_COLUMNS, "result", schemas.PARTITION_COLUMN)


def start_stream_ingest(
    records: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    max_records_per_file: int = 1_000_000,
    transform=None,
) -> StreamingQuery:
    """Start ingest of a record stream into ``out_root``.

    ``transform`` is an optional DataFrame -> DataFrame step applied to the
    records in flight before unwrapping (the hook for custom processing)."""
    if transform is not None:
        records = transform(records)
    writer = (
        ingested_rows(records).writeStream.format("parquet")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy("result", schemas.PARTITION_COLUMN)
    )
    return with_trigger(checkpointed(writer, checkpoint_root, "ingest"), trigger).start(posixpath.join(out_root, "records"))


def _committed(spark: SparkSession, out_root: str) -> DataFrame:
    """What the sink's log has committed; it hides other files."""
    return spark.read.schema(_WRITTEN).parquet(posixpath.join(out_root, "records"))


def read_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """Committed message rows."""
    return _committed(spark, out_root).where(F.col("result") == GOOD).select(*schemas.MESSAGE_TABLE_SCHEMA.fieldNames())


def read_errors(spark: SparkSession, out_root: str) -> DataFrame:
    """Committed failed records with their failure kind and arrival day."""
    return _committed(spark, out_root).where(F.col("result") != GOOD).select("result", schemas.PARTITION_COLUMN, *ERROR_COLUMNS)

"""Stream ingest into a message table that stays free of small files.

Each micro-batch adds its good records; the store merges them in tiers while ingest
goes on, and a fold leaves every day in files of a proper size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake import schemas
from clicklake.operators import ingest, quality
from clicklake.streaming.runner import start_foreach_batch
from clicklake.streaming.tiers import TieredStore

DAY = schemas.PARTITION_COLUMN
FILE_BYTES = 128 << 20


def message_store(root: str) -> TieredStore:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.MESSAGE_TABLE_SCHEMA.fields)
    return TieredStore(root, columns, partition_by=(DAY,))


def start_compacted_ingest(records: DataFrame, store: TieredStore, checkpoint_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the good records of every micro-batch to the store under the day of their arrival."""
    columns = schemas.MESSAGE_TABLE_SCHEMA.fieldNames()

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(ingest.typed_messages(quality.classify_stream(batch), F.col(DAY)).select(*columns), batch_id)

    return start_foreach_batch(records, add, checkpoint_root, "compacted-ingest", "append", trigger)


def fold_days(spark: SparkSession, store: TieredStore, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the store with one file per day, and one more for each ``file_bytes`` above the first."""
    files = store.read_with_files(spark).select(DAY, "file_path", "file_size").distinct()
    parts = files.groupBy(DAY).agg(F.greatest(F.lit(1), F.floor(F.sum("file_size") / F.lit(file_bytes))).alias("parts"))

    def arrange(rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("logger", "event_common"), F.col("parts"))
        return rows.join(parts, DAY).withColumn("part", part).repartition(DAY, "part").select(*rows.columns)

    store.fold(spark, arrange)


def day_report(spark: SparkSession, store: TieredStore) -> DataFrame:
    """Rows, distinct requests and files of every day."""
    rows = store.read_with_files(spark).select(DAY, F.col("logger.request_id").alias("request_id"), "file_path")
    return rows.groupBy(DAY).agg(
        F.count("*").alias("message_rows"), F.count_distinct("request_id").alias("requests"), F.count_distinct("file_path").alias("files")
    )

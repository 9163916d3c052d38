"""Reading document tables and storing intermediate ones."""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir

#: Words as runs of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back, so
    that later passes neither repeat its work nor depend on live executors."""
    spark = df.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), "tables", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(df: DataFrame) -> Column:
    """The text column, a missing text being an empty one."""
    return F.coalesce(df["text"].cast("string"), F.lit(""))


def local(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Rows that the driver holds, as a table whose size the planner knows."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema))

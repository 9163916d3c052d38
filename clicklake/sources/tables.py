"""Lake tables stored as Parquet, one folder (or file) per table under a root.

Readers always pass the declared schema when one exists, so no job pays for
inference and a partition column such as ``event_date`` stays a string.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklake import schemas

DECLARED: dict[str, T.StructType] = {
    "event_messages": schemas.MESSAGE_TABLE_SCHEMA,
    "ctr_facts": schemas.FACT_TABLE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of a tables folder, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same table as a streaming source: every file added to the table
    becomes input of the next micro-batch.  A table stored as one file is
    watched through its folder with a file-name filter."""
    path = table_path(root, name)
    schema = DECLARED.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)

"""Topic archive: log lines in day or hour folders by broker time, with the
first lines of each micro-batch on the console.

The files are plain UTF-8 text with one record per line.  Only a line end inside
a record is written as an escape, so that every record comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.operators import topics
from clicklake.streaming.runner import checkpointed, start_foreach_batch, with_trigger

SHOWN_LINES = 20
# The ASCII record separator starts an escape; one that a record itself holds is escaped too.
_ESCAPE, _LINE_END, _ITSELF = "\x1e", "\x1en", "\x1e0"


def one_line(record: Column) -> Column:
    return F.replace(F.replace(record, F.lit(_ESCAPE), F.lit(_ITSELF)), F.lit("\n"), F.lit(_LINE_END))


def as_recorded(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit(_LINE_END), F.lit("\n")), F.lit(_ITSELF), F.lit(_ESCAPE))


def _show(batch: DataFrame, _batch_id: int) -> None:
    batch.show(SHOWN_LINES, truncate=False)


def start_archive(
    records: DataFrame,
    out_root: str,
    checkpoint_root: str,
    hourly: bool = False,
    trigger: dict | None = None,
    max_records_per_file: int = 1_000_000,
    console: bool = True,
) -> list[StreamingQuery]:
    """Write ``bucket=<day or hour>/part-….txt`` UTF-8 text files; files
    close per trigger or at ``max_records_per_file`` lines, and the file
    sink's log makes a restart add no line twice."""
    lines = topics.archive_lines(records, hourly=hourly)
    writer = (
        lines.select("bucket", one_line(F.col("line")).alias("value")).writeStream.format("text")
        .option("maxRecordsPerFile", str(max_records_per_file)).option("lineSep", "\n")
        .partitionBy("bucket")
    )
    name = "archive-hourly" if hourly else "archive-daily"
    queries = [with_trigger(checkpointed(writer, checkpoint_root, name), trigger).start(out_root)]
    if console:
        queries.append(start_foreach_batch(lines, _show, checkpoint_root, name + "-console", "append", trigger))
    return queries


def read_archive(spark: SparkSession, out_root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """(bucket, line) of every archived record, of the buckets from ``first`` to ``last``.

    Only these folders are read, and of them only files that the sink's log has committed."""
    files = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(out_root)
    if first is not None:
        files = files.where(F.col("bucket") >= first)
    if last is not None:
        files = files.where(F.col("bucket") <= last)
    return files.select("bucket", as_recorded(F.col("value")).alias("line"))

"""Raw-input health: payload extraction, quarantine, outcome counts, the
field inventory of payloads, and batch-versus-stream reconciliation."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import json_checks as J
from clicklake.functions.dates import normalize_folder_date, timestamp_to_date_text
from clicklake.operators import ingest

RESULT_PROCESSING_FAILED = "processing-failed"
RESULT_CONVERSION_FAILED = "format-conversion-failed"
_COUNTED = pa.schema([("path", pa.string()), ("json_type", pa.string()), ("lines", pa.int64())])


def unwrap_envelope(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.select(*keys, ingest.envelope_payload_text(F.col("line")).alias("payload"))


def quarantine(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Bad rows with their reason; good plus quarantined rows make the input."""
    return classified.where(F.col("outcome") != ingest.OK).select(
        *keys, F.col("outcome").alias("reason"), "line"
    )


def outcome_report(classified: DataFrame) -> DataFrame:
    """Rows and distinct line texts per day folder and outcome; texts are told apart by their SHA-256, so none is shuffled."""
    return classified.groupBy(normalize_folder_date(F.col("folder")).alias("event_date"), "outcome").agg(
        F.count("*").alias("lines"), F.count_distinct(F.sha2("line", 256)).alias("distinct_lines")
    )


def stream_text(records: DataFrame) -> DataFrame:
    """Stream records with ``text``: the data decoded as UTF-8, NULL when the
    bytes are not valid UTF-8 (such records cannot be processed)."""
    raw = F.col("data").cast("string")
    return records.withColumn("text", F.when(F.is_valid_utf8(raw), raw))


def classify_stream(records: DataFrame) -> DataFrame:
    """Classify stream records like raw lines, with the failure kinds of the
    delivery layer: unreadable records ``processing-failed``, payloads that
    cannot be typed ``format-conversion-failed``."""
    decoded = stream_text(records)
    classified = ingest.classify(decoded, text_col="text")
    result = (
        F.when(F.col("text").isNull(), F.lit(RESULT_PROCESSING_FAILED))
        .when(F.col("outcome").isin("empty", "bad_envelope", "no_message"), F.lit(RESULT_PROCESSING_FAILED))
        .when(F.col("outcome").isin("bad_payload", "bad_type"), F.lit(RESULT_CONVERSION_FAILED))
    )
    return classified.withColumn("result", result).withColumn(
        "event_date", timestamp_to_date_text(F.col("approximate_arrival_ts"))
    )


_JSON_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _fields(payload: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value below a payload object."""
    found, open_values = set(), [(None, json.loads(payload))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _JSON_TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for payload in batch.column("payload").to_pylist():
            counts.update(_fields(payload))
        yield pa.RecordBatch.from_pylist([{"path": p, "json_type": t, "lines": n} for (p, t), n in counts.items()], _COUNTED)


def field_profile(lines: DataFrame) -> DataFrame:
    """(path, json_type, lines): how many input rows show each nested field
    path with each JSON type, over payloads that are JSON objects.

    Names are joined with ``.`` and array elements add ``[]``.  Built-in functions
    can't follow a nesting of unknown depth, so each payload is walked in Python,
    once and at any depth; tasks add up their counts before the shuffle.
    """
    payload = ingest.envelope_payload_text(F.col("line"))
    objects = lines.select(payload.alias("payload")).where(J.as_object(J.parse_exact(F.col("payload"))).isNotNull())
    counted = objects.mapInArrow(_count_fields, "path string, json_type string, lines bigint")
    return counted.groupBy("path", "json_type").agg(F.sum("lines").alias("lines"))


def reconcile(batch_ids: DataFrame, stream_ids: DataFrame) -> DataFrame:
    """Per day: distinct request ids seen by each layer and by both.

    One grouped pass over the union, no join: each (day, id) is flagged with
    the layers that saw it."""
    tagged = batch_ids.select("event_date", "request_id", F.lit(True).alias("b"), F.lit(False).alias("s")).unionByName(
        stream_ids.select("event_date", "request_id", F.lit(False).alias("b"), F.lit(True).alias("s"))
    ).where(F.col("request_id").isNotNull())
    per_id = tagged.groupBy("event_date", "request_id").agg(F.max("b").alias("b"), F.max("s").alias("s"))
    return per_id.groupBy("event_date").agg(
        F.count(F.when(F.col("b"), 1)).alias("batch_events"),
        F.count(F.when(F.col("s"), 1)).alias("stream_events"),
        F.count(F.when(F.col("b") & F.col("s"), 1)).alias("in_both"),
    )

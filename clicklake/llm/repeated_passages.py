"""Bytes covered by long strings that already stand earlier in the corpus.

This is prefix doubling on a sample of positions.  Ranks are names given by
Spark's grouping: equal strings share a name.  The first round names strings of
``SEED`` bytes; to sort every position would move many times the corpus, so it
takes the one position in each window of ``length`` bytes whose string hashes
lowest.  Equal windows agree on it.  Positions with a unique name drop out.
The second round names the longer strings around the remaining positions, which
cover all windows that agree on one; where these are equal, all is settled.  Else
the windows part by where the position lies in them, and each part goes on only
if the bytes that its windows have in common stand elsewhere too.  The last round
names the single windows that are left, at the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import stored, text_of

SEED = 32
_PLACE = np.uint64((1 << 24) - 1)
#: Parts of the windows that agree on a position.
PARTS = 4
#: Runs as they are shuffled: ``place`` packs start, number and position of the seed, ``cores`` 16 bits of each part's name.
RUN = ["doc_id", "place", "seed", "span", "cores"]
#: Stands for a missing id, so that all joins read one and the same shuffle of the texts.
NO_ID = -(1 << 63)
CUT = T.StructType([
    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
    T.StructField("kept", T.BinaryType()), T.StructField("kept_sha256", T.StringType()),
])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _pieces(texts: ta.Texts, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes, text offsets, number of the first text and its first byte; a long text comes in overlapping pieces."""
    if len(texts.data) <= 2 * ta.CHUNK_BYTES:
        yield texts.data, texts.offsets, 0, 0
        return
    for t, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
        for low in range(a, max(a + 1, b - length + 1), ta.CHUNK_BYTES):
            data = texts.data[low : min(b, low + ta.CHUNK_BYTES + length - 1)]
            yield data, np.array([0, len(data)]), t, low - a


def _parts(length: int) -> list[tuple[int, int]]:
    """For each part: the least and, exclusive, the greatest distance of a seed from the start of its window."""
    edges = [(length - SEED + 1) * k // PARTS for k in range(PARTS + 1)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Windows that agree on a position, run by run: first start, number, text, place of the seed, hashes of it, of all bytes and of the parts."""
    prefix = ta.prefix_hashes(data)
    at = np.arange(max(0, len(data) - SEED + 1))
    seeds = ta.span_hashes(prefix, at, at + SEED)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 7
    chosen = (_lowest(seeds & ~_PLACE | at.astype(np.uint64), length - SEED + 1) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    starts = np.flatnonzero(at[: len(chosen)] + length <= offsets[1:][text])
    chosen, text = chosen[starts], text[starts]
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    n = np.diff(first, append=len(starts))
    begin, place = starts[first], chosen[first]
    spans = ta.span_hashes(prefix, begin, begin + n + length - 1)
    shape = ((place - begin) * 4096 + n).astype(np.uint64)
    own, cores = text[first], np.zeros(len(first), np.uint64)
    for least, most in _parts(length):
        low, high = np.maximum(place - least, offsets[own]), np.minimum(place + length + 1 - most, offsets[own + 1])
        cores = cores << np.uint64(16) | ta.span_hashes(prefix, low, high) >> np.uint64(48)
    return begin, n, own, place - begin, seeds[place].view(np.int64), ta.mixed(spans + shape).view(np.int64), cores.view(np.int64)


def _find_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch):
                for data, offsets, t, low in _pieces(texts, length):
                    begin, n, text, at, seed, span, cores = _runs(data, offsets, length)
                    ids = texts.rows["doc_id"].take(pa.array(text + t))
                    place = (begin - offsets[text] + low) << 24 | n << 12 | at
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (place, seed, span, cores))], RUN)

    return find


def _name_windows(length: int):
    """Hashes of the single windows in each document's ``runs``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch):
                prefix, runs = ta.prefix_hashes(texts.data), texts.rows["runs"]
                text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                begin, n = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
                own = np.repeat(np.arange(len(n)), n)
                start = begin[own] + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
                place = start + texts.offsets[text[own]]
                names = ta.span_hashes(prefix, place, place + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([texts.rows["doc_id"].take(pa.array(text[own])), pa.array(start.astype(np.int32)), pa.array(names)], ["doc_id", "start", "name"])

    return name


@arrow_udf(CUT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    removed, runs, kept = [], [], []
    for t, own in zip(text, spans, strict=True):
        data, out, last, n = t.as_py().encode(), [], 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or []):
            if start > last or not n:
                out.append(data[last:start])
                n += 1
            last = max(last, end)
        out.append(data[last:])
        kept.append(b"".join(out))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    sums = [hashlib.sha256(k).hexdigest() for k in kept]
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array(sums, pa.string())], ["n_removed", "n_spans", "kept", "kept_sha256"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_of(documents).alias("text"))


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end byte) covered by strings of ``length`` bytes that start earlier."""
    texts = _texts(documents)
    runs = texts.where(F.col("doc_id") != NO_ID).mapInArrow(_find_runs(length), "doc_id long, place long, seed long, span long, cores long")
    shared = runs.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed")
    start, n, at = (F.shiftright("place", 24), F.shiftright("place", 12).bitwiseAND(F.lit(4095)), F.col("place").bitwiseAND(F.lit(4095)))
    again = stored(
        runs.join(shared, "seed").select(
            "doc_id", "seed", "span", start.cast("int").alias("start"), n.cast("int").alias("n"), at.cast("int").alias("at"), "cores"
        ),
        "repeated-seeds",
    )
    place = F.struct("doc_id", "start")
    first = stored(
        again.groupBy("seed", "span").agg(F.min(F.struct("doc_id", "start", "n", "at", "cores")).alias("first"), F.count("*").alias("times")),
        "distinct-runs",
    )
    copied = first.where("times > 1").select("seed", "span", F.struct("first.doc_id", "first.start").alias("first"))
    settled = again.join(copied, ["seed", "span"]).where(place != F.col("first")).select(
        "doc_id", F.struct("start", (F.col("start") + F.col("n") + (length - 1)).alias("end")).alias("span")
    )

    def part(k: int, least: int, most: int) -> Column:
        skip, end = F.greatest(F.lit(0), F.col("first.at") - (most - 1)), F.least("first.n", F.col("first.at") - (least - 1))
        core = F.shiftright("first.cores", 16 * (PARTS - 1 - k)).bitwiseAND(F.lit(0xFFFF)) + (k << 16)
        return F.struct(core.alias("core"), (F.col("first.start") + skip).alias("start"), (end - skip).alias("n"))

    parts = first.select("seed", "first.doc_id", F.explode(F.array(*[part(k, *p) for k, p in enumerate(_parts(length))])).alias("part"))
    parts = parts.where("part.n > 0").select("seed", "doc_id", "part.*")
    common = parts.groupBy("seed", "core").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    open_ = stored(
        parts.join(common, ["seed", "core"]).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")),
        "open-runs",
    )
    windows = texts.join(open_, "doc_id").mapInArrow(_name_windows(length), "doc_id long, start int, name long")
    earliest = windows.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    single = windows.join(earliest, "name").where(place != F.col("first")).select(
        "doc_id", F.struct("start", (F.col("start") + length).alias("end")).alias("span")
    )
    return settled.union(single).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def cut_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Each document's bytes without those that repeated strings cover.

    A string repeats if the same ``length`` bytes start in a document with a
    smaller id (a long) or further up in its own; all is judged on the input,
    overlaps count.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept`` and its ``kept_sha256``.  Missing texts are empty.
    Documents without an id keep all and make no others lose any; rows that
    share an id have to be equal, and are then cut alike.
    """
    return (
        _texts(documents).join(repeated_spans(documents, length), "doc_id", "left")
        .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), _cut("text", "spans").alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )

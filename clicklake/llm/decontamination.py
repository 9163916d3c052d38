"""Benchmark items inside documents, by containment of their word shingles.

Items are partitioned by size.  Of each, the shingles smallest under a hash are
looked up in the documents.  A document that contains most of an item holds any
given shingle of it with that chance, however long the document is, so short
items are found in long documents.  In the partitions of small items so many are
looked up that one is always met; in those of large items ``n_minima`` suffice
for a negligible miss.  Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import stored, text_of

SHINGLE = 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bits of the filter that spares documents' other shingles the shuffle: 4 MB, whatever the benchmark holds.
FILTER_BITS = 25
_PAGE = 15


def _shingle_lists(text: pa.Array, keep=None, shorter: tuple[int, ...] = ()) -> pa.Array:
    """The shingles of every text and its runs of ``shorter`` numbers of words, those that ``keep`` lets through."""
    out = []
    for texts in ta.chunks(pa.RecordBatch.from_arrays([text], ["text"])):
        words = ta.words(texts, ta.ALNUM, fold_case=True)
        found, of = (np.concatenate(x) for x in zip(ta.shingles(words, SHINGLE), *(ta.short_runs(words, n) for n in shorter), strict=True))
        if keep is not None:
            hit = keep(found)
            found, of = found[hit], of[hit]
        out.append(ta.lists(*ta.distinct_in_text(found.view(np.int64), of), len(texts.offsets) - 1))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_containment: float = 0.8, n_minima: int = 12) -> DataFrame:
    """Pairs of documents and benchmark items they contain, with the ``containment``.

    Words are runs of letters and digits without case, shingles five of them.  An
    item of fewer words is in every document that has them one after the other.
    Items without words, also missing ones, are in no document.  Rows repeated in either table give one pair.  An item
    is missed with a chance of ``(1 - containment) ** n_minima`` at most.
    """
    spark = documents.sparkSession

    @arrow_udf(T.ArrayType(T.LongType()))
    def all_shingles(text: pa.Array) -> pa.Array:
        return _shingle_lists(text)

    items = stored(
        benchmark.select("item_id", all_shingles(text_of(benchmark)).alias("shingles")).where(F.size("shingles") > 0)
        .withColumn("partition", F.floor(F.log2(F.size("shingles"))).cast("int")),
        "benchmark-shingles",
    )
    n_words = F.regexp_count(text_of(benchmark), F.lit(WORD))
    shorter = tuple(r[0] for r in benchmark.select(n_words.alias("n")).where(F.col("n").between(1, SHINGLE - 1)).distinct().collect())
    page = F.pmod("s", F.lit(1 << FILTER_BITS))
    pages = (
        items.select(F.explode("shingles").alias("s")).select(page.alias("bit"))
        .groupBy(F.shiftright("bit", _PAGE).alias("page")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << _PAGE) - 1))).alias("bits"))
    )
    bits = np.zeros((1 << (FILTER_BITS - _PAGE), 1 << (_PAGE - 3)), np.uint8)
    for r in pages.collect():
        bits[r["page"]] = np.frombuffer(r["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits.ravel())

    def listed(found: np.ndarray) -> np.ndarray:
        bit = found & np.uint64((1 << FILTER_BITS) - 1)
        return shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

    @arrow_udf(T.ArrayType(T.LongType()))
    def held_shingles(text: pa.Array) -> pa.Array:
        return _shingle_lists(text, listed, shorter)

    held = stored(
        documents.select("doc_id", held_shingles(text_of(documents)).alias("held")).where(F.size("held") > 0), "held-shingles"
    )
    largest = F.pow(F.lit(2), F.col("partition") + 1) - 1
    n_kept = F.least(F.lit(n_minima), F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    by_hash = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("h"), s.alias("s"))))
    sketches = items.select("item_id", "shingles", F.explode(F.slice(by_hash, F.lit(1), n_kept)).alias("m")).withColumn("s", F.col("m.s"))
    candidates = held.select("doc_id", "held", F.explode("held").alias("s")).join(sketches, "s")
    contained = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return (
        candidates.withColumn("containment", contained).where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )

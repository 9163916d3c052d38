"""Documents that share most of their word shingles, by a chosen-path join.

A run splits the shingle sets by the shingles that fresh hashes rank first in
each: similar sets mostly choose the same ones and end in the same bucket.  In a
bucket of moderate size all sets are compared with one another, by sketches.  In a large
one, sets like its leader are linked to it and the others split on, each in
several ways, so that a similar pair keeps its chance to stay together however
deep the splitting goes.  Runs repeat until the chance to miss a pair at the
threshold is below ``1 - recall``.  The sets that the runs link, directly or by
others, are then compared with one another by brute force on their exact
shingles.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import stored, text_of
from clicklake.operators.graphs import connected_components

SHINGLE = 5
#: Shingles that sets must choose alike to meet at all in a run.
DEPTH = 3
#: Buckets of up to this many sets are compared by brute force; larger ones split.
MODERATE = 1024
#: Up to this many, their pairs are rows of a join; else one task compares them as a matrix.
SMALL = 64
#: Sets of one linked group that a task compares with as many others.
BLOCK = 256


def _shingles(text: pa.Array):
    for texts in ta.chunks(pa.RecordBatch.from_arrays([text], ["text"])):
        yield *ta.shingles(ta.words(texts, ta.ALNUM, fold_case=True), SHINGLE), len(texts.offsets) - 1


@arrow_udf(T.ArrayType(T.LongType()))
def _shingle_set(text: pa.Array) -> pa.Array:
    out = [ta.lists(*ta.distinct_in_text(found.view(np.int64), of), n) for found, of, n in _shingles(text)]
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _chosen(runs: int):
    """The shingles that each set chooses, run by run and level by level; none for a text without words."""

    @arrow_udf(T.ArrayType(T.IntegerType()))
    def chosen(text: pa.Array) -> pa.Array:
        out = []
        salts = np.random.default_rng(5).integers(1, 1 << 63, runs * DEPTH).astype(np.uint64)
        for found, of, n in _shingles(text):
            firsts = np.flatnonzero(np.diff(of, prepend=-1))
            least = np.zeros((len(firsts), len(salts)), np.int32)
            for k, salt in enumerate(salts):
                h = (found ^ salt) * np.uint64(0xD6E8FEB86659FD93)
                h ^= h >> np.uint64(32)
                h *= salt | np.uint64(1)
                if len(firsts):
                    least[:, k] = (np.minimum.reduceat(h, firsts) >> np.uint64(16)).astype(np.uint32).view(np.int32)
            ends = np.searchsorted(of[firsts], np.arange(n + 1)) * len(salts)
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(least.ravel())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return chosen


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the first one that links connect it to."""
    n = len(near)
    label, last = np.arange(n), None
    while last is None or (label != last).any():
        last = label
        label = np.minimum(label, np.where(near, label, n).min(1, initial=n))
    return label


def _compare(min_similarity: float):
    """Brute force within a group, or between its two blocks."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set")
        sets, n = rows["shingles"].combine_chunks(), len(rows)
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(n), sizes)
        tokens, token = np.unique(sets.values.to_numpy()[sets.offsets[0].as_py() : sets.offsets[-1].as_py()], return_inverse=True)
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, len(tokens), 4096):
            a, b = np.searchsorted(token, (low, low + 4096))
            holds = np.zeros((n, min(4096, len(tokens) - low)), np.float32)
            holds[owner[a:b], token[a:b] - low] = 1
            common += holds @ holds.T
        near = common * (1 + min_similarity) >= min_similarity * (sizes[:, None] + sizes) - 1e-3
        block = rows["block"].to_numpy()
        if rows["i"][0].as_py() != rows["j"][0].as_py():
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        return pa.table({"set": rows["set"], "root": rows["set"].take(pa.array(_roots(near))), "n_links": near @ rows["n"].to_numpy()})

    return compare


def _compare_sketches(least_equal: float):
    """Brute force on the chosen shingles of a bucket; every set is paired with the first that it is linked to."""

    def compare(rows: pa.Table) -> pa.Table:
        chosen = rows["chosen"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        equal = np.zeros((len(rows), len(rows)), np.int16)
        for column in chosen.T:
            equal += column[:, None] == column
        return pa.table({"set": rows["set"], "other": rows["set"].take(pa.array(_roots(equal >= least_equal)))})

    return compare


def _repeats(min_similarity: float, recall: float) -> tuple[int, int]:
    """Ways in which a large bucket splits, and runs, for the wanted recall."""
    branches, stays = math.ceil(1.5 / min_similarity), 1.0
    for _ in range(200):
        stays = 1 - (1 - min_similarity * stays) ** branches
    return branches, math.ceil(math.log(1 - recall) / math.log(1 - min_similarity**DEPTH * stays))


def _linked(texts: DataFrame, runs: int, branches: int, least_equal: float) -> DataFrame:
    """Pairs ``set``, ``other`` that met in a bucket and chose a share of ``least_equal`` shingles alike."""
    sketch = texts.select("set", "chosen")
    equal = F.aggregate(F.zip_with("chosen", "others", lambda a, b: (a == b).cast("int")), F.lit(0), lambda s, x: s + x)
    placed = texts.select("set", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.xxhash64(r, F.slice("chosen", r * DEPTH + 1, DEPTH))
    )).alias("bucket"))
    # The chosen shingle that a bucket splits by is picked by a hash of the bucket and the branch.
    ways = F.array(*[
        F.xxhash64("bucket", F.lit(b), F.get("chosen", F.pmod(F.xxhash64("bucket", F.lit(b)), F.lit(runs * DEPTH)).cast("int"))) for b in range(branches)
    ])
    least_equal *= runs * DEPTH
    moderate, links = [], []
    while True:
        sizes = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("bucket", "set"), "set"))["set"].alias("leader"))
        shared = stored(placed.join(sizes.where("size > 1"), "bucket"), "shared-buckets")
        moderate.append(shared.where(F.col("size") <= MODERATE))
        led = shared.where((F.col("size") > MODERATE) & (F.col("set") != F.col("leader"))).select("bucket", "set", F.col("leader").alias("other"))
        if led.isEmpty():
            break
        compared = stored(
            led.join(sketch, "set").join(sketch.toDF("other", "others"), "other").withColumn("near", equal >= least_equal)
            .select("set", "other", "near", F.when(~F.col("near"), ways).alias("ways")),
            "compared-with-leaders",
        )
        links.append(compared.where("near").select("set", "other"))
        placed = compared.where("NOT near").select("set", F.explode("ways").alias("bucket"))
    buckets = reduce(DataFrame.union, moderate)
    pairs = (
        buckets.where(F.col("size") <= SMALL).groupBy("bucket").agg(F.array_sort(F.collect_list("set")).alias("sets"))
        .select("sets", F.posexplode("sets").alias("i", "set"))
        .select("set", F.explode(F.slice("sets", F.col("i") + 2, SMALL)).alias("other")).distinct()
    )
    links.append(pairs.join(sketch, "set").join(sketch.toDF("other", "others"), "other").where(equal >= least_equal).select("set", "other"))
    larger = buckets.where(F.col("size") > SMALL).select("bucket", "set").join(sketch, "set")
    links.append(larger.groupBy("bucket").applyInArrow(_compare_sketches(least_equal), "set long, other long").where("set <> other"))
    return stored(reduce(DataFrame.union, links).distinct(), "linked-pairs")


def near_duplicates(documents: DataFrame, min_similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``n_links`` of every document.

    A link joins documents whose sets of five-word shingles have a Jaccard
    similarity of ``min_similarity`` or more; a class is what links connect.
    ``n_links`` counts the documents that a document has links to.  Words are
    runs of letters and digits without case; a text of fewer than five words is
    one shingle, and one without words has no links.  Rows that share an id are
    one document if their texts are equal, and are linked if they are near.
    """
    branches, runs = _repeats(min_similarity, recall)
    text = text_of(documents)
    chosen = stored(documents.select("doc_id", _chosen(runs)(text).alias("chosen"), F.xxhash64(text).alias("text_hash")), "chosen-shingles")
    # Sets that choose alike throughout are equal but for chance; one stands for all with the same text.
    texts = stored(
        chosen.where(F.size("chosen") > 0).groupBy("text_hash")
        .agg(F.min("doc_id").alias("set"), F.count("*").alias("n"), F.first("chosen").alias("chosen")),
        "distinct-texts",
    )
    edges = _linked(texts, runs, branches, min_similarity - 0.25)
    groups = stored(connected_components(edges).toDF("set", "group"), "linked-sets")
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "group").join(texts.select("set", "n", "text_hash"), "set")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    placed = members.withColumn("block", block)
    sets = (
        documents.select("doc_id", text.alias("text")).join(placed, F.col("doc_id") == F.col("set"))
        .where(F.xxhash64("text") == F.col("text_hash"))
        .select("set", "group", "n", "block", "blocks", _shingle_set("text").alias("shingles"))
    )
    compared = stored(
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set", "group", "n", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "shingles")
        .groupBy("group", "i", "j").applyInArrow(_compare(min_similarity), "set long, root long, n_links long"),
        "compared-sets",
    )
    classes = connected_components(compared.select("set", "root")).toDF("set", "class_id")
    links = compared.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    found = texts.select("text_hash", "set", "n").join(links, "set", "left").join(classes, "set", "left").select(
        "text_hash", F.coalesce("class_id", "set").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    return chosen.select("doc_id", "text_hash").join(found, "text_hash", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )

"""Mixing sources to target weights with a splitting tree.

Every source is cut into blocks along a random order of its documents.  A
source's target decides how often its blocks are drawn: whole passes first, then
the blocks at the start of the order until the rest is met, the last one cut
between two documents.  The drawn blocks are shared among output shards by a
binary tree whose nodes halve the exact block counts of all sources with a
multivariate hypergeometric draw, so each shard is a fair sample of the mix.
Shards take disjoint runs of each source's blocks and shuffle locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import SPACED_WORD, local, stored, text_of

ORDER_BITS = 62


def word_count(documents: DataFrame) -> Column:
    return F.regexp_count(text_of(documents), F.lit(SPACED_WORD)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float) -> list[float]:
    """``total`` shared by weight; what exceeds ``max_passes`` times a source's size goes to the others."""
    out, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        rest = total - sum(out[i] for i in range(len(sizes)) if i not in set(open_))
        share = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > max_passes * sizes[i]]
        for i in full or open_:
            out[i] = max_passes * sizes[i] if full else share * weights[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def split(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source in each shard; the shards' totals differ by one per tree level at most."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([split(drawn, left, rng), split(blocks - drawn, shards - left, rng)])


def plan(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
    shard_words: int = 20_000_000, seed: int = 17,
) -> DataFrame:
    """Each document with ``size``, ``source_size``, ``target``, ``copies`` and ``shards`` (one per copy).

    Sources in code point order, a missing one last, take ``weights`` in turn and
    share ``share`` times the words of all documents.  No document is drawn more
    than ``max_passes`` times.  Reruns agree.  Rows that are equal in id and text
    are drawn alike.  Documents without words, and sources of only such, have no
    part in the targets.  Columns of these names in the input are replaced.
    """
    spark = documents.sparkSession
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - ORDER_BITS)
    sized = documents.withColumns({"size": word_count(documents), "_order": order})
    slim = stored(sized.select(F.col("source").cast("string").alias("source"), "size", "_order"), "sized-documents")
    # One row per source: a catalogue, not data.
    sources = slim.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("words")).collect()
    sources.sort(key=lambda r: (r["source"] is None, str(r["source"])))
    words = [r["words"] for r in sources]
    aims = targets(words, [weights[i % len(weights)] for i in range(len(words))], share * sum(words), max_passes)
    passes = [min(max_passes, int(t // w)) if w else 0 for t, w in zip(aims, words, strict=True)]
    rests = [float(t - p * w) for t, p, w in zip(aims, passes, words, strict=True)]
    # As many blocks as documents in a block.
    bits = max(1, math.ceil(math.log2(max([1, *(r["n"] for r in sources)])) / 2))
    names = [r["source"] for r in sources]
    name, long, double = ("_source", pa.string()), pa.int64(), pa.float64()
    rest = local(spark, list(zip(names, rests, strict=True)), pa.schema([name, ("rest", double)]))

    def last_before(rows: DataFrame, unit: Column) -> DataFrame:
        """Per source: the last unit of the order that starts before the rest is met, and the words before it."""
        summed = rows.groupBy("source", unit.alias("unit")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("unit")) - F.col("words")
        return (
            summed.withColumn("before", so_far).join(rest, F.col("source").eqNullSafe(F.col("_source")))
            .where(F.col("before") < F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("unit", "before", "words", "rest")).alias("last"))
            .select("source", "last.*")
        )

    block = F.shiftrightunsigned("_order", ORDER_BITS - bits)
    cut_blocks = {r["source"]: r for r in last_before(slim, block).collect()}
    within = local(
        spark, [(s, r["unit"], r["rest"] - r["before"]) for s, r in cut_blocks.items()],
        pa.schema([name, ("_block", long), ("rest", double)]),
    )
    rest = within.select("_source", "rest")
    edge = slim.join(within.drop("rest"), F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block"))).drop("_source")
    # The last document is drawn if that comes nearer to the target than leaving it out.
    cuts = {
        r["source"]: r["unit"] + (r["rest"] - r["before"] >= r["words"] / 2)
        for r in last_before(edge, F.col("_order")).collect()
    }
    drawn = [p * (1 << bits) + (cut_blocks[s]["unit"] + 1 if s in cut_blocks else 0) for s, p in zip(names, passes, strict=True)]
    shards = max(1, math.ceil(sum(aims) / shard_words))
    quotas = split(np.array(drawn or [0], np.int64), shards, np.random.default_rng(seed))
    ends = np.cumsum(quotas, axis=0)[:-1].T.tolist()
    mix = local(
        spark, [(s, words[i], float(aims[i]), passes[i], int(cuts.get(s, 0)), ends[i]) for i, s in enumerate(names)],
        pa.schema([name, ("source_size", long), ("target", double), ("_passes", pa.int32()), ("_cut", long), ("_ends", pa.list_(long))]),
    )
    copies = F.col("_passes") + F.when((F.col("_order") < F.col("_cut")) & (F.col("_passes") < max_passes), 1).otherwise(0)

    def shard(copy: Column) -> Column:
        place = copy.cast("long") * (1 << bits) + block
        return F.size(F.filter("_ends", lambda end: end <= place))

    none = F.array().cast("array<int>")
    return (
        sized.drop("source_size", "target").join(mix, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .withColumn("shards", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(none))
        .drop("_source", "_passes", "_cut", "_ends", "_order")
    )


def mix(documents: DataFrame, seed: int = 17, **how) -> DataFrame:
    """The mixed documents with the input's columns, a row for each copy, laid out by shard and shuffled in each."""
    planned = plan(documents, seed=seed, **how).select(*documents.columns, F.posexplode("shards").alias("_copy", "_shard"))
    return (
        planned.repartition("_shard", F.pmod(F.xxhash64("doc_id", "_copy"), F.lit(8)))
        .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy"))
        .drop("_copy", "_shard")
    )

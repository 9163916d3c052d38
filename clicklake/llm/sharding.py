"""Shards of near equal bytes by Karmarkar-Karp differencing.

Documents of equal text form a group that is not divided.  A partial partition
is a way to deal some groups into all shards, known by its shards' bytes.  Over
and over, the two partial partitions with the largest spread become one, the
largest shard of one joined to the smallest of the other.  Spark runs this in
many small buckets at once; each leaves one partial partition, and these are
again differenced, until one is left.

A bucket comes out flat, so what is heavy beside a whole bucket must be offset
before.  Such groups are dealt first, and many buckets start from an equal part
of the shards that they leave uneven.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import stored, text_of

MERGED = "item long, parent long, sums array<long>, slots array<int>"


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of shard sizes) into one.

    Returns its shard sizes and, for each row, the shard that each of its shards went to.
    """
    n, k = sums.shape
    first = np.argsort(-sums, axis=1, kind="stable")
    nodes = list(np.take_along_axis(sums, first, 1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(nodes)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = nodes[a] + nodes[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        joined.append((a, b, order))
        heapq.heappush(heap, (int(both[-1] - both[0]), len(nodes)))
        nodes.append(both)
    went = [np.arange(k)] * len(nodes)
    for node in range(len(nodes) - 1, n - 1, -1):
        a, b, order = joined[node - n]
        own = np.empty(k, np.int64)
        own[order] = went[node]
        went[a], went[b] = own, own[::-1]
    slots = np.empty((n, k), np.int32)
    np.put_along_axis(slots, first, np.array(went[:n], np.int32), 1)
    return nodes[-1], slots


def _merge_all(items: DataFrame, shards: int, bucket: int) -> DataFrame:
    """``slots`` of every ``item``: the shards that its ``sums`` went to.  One item may have no number."""

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("item")
        sums = np.zeros((len(rows), shards), np.int64)
        for row, given in zip(sums, rows["sums"].to_numpy(zero_copy_only=False), strict=True):
            row[: len(given)] = given
        total, slots = difference(sums)
        parent = rows["parent"][0].as_py()
        return pa.table({
            "item": pa.concat_arrays([rows["item"].combine_chunks(), pa.array([parent], pa.int64())]),
            "parent": pa.array([parent] * len(rows) + [None], pa.int64()),
            "sums": pa.array([None] * len(rows) + [total], pa.list_(pa.int64())),
            "slots": pa.array([*slots, None], pa.list_(pa.int32())),
        })

    levels: list[DataFrame] = []
    n = items.count()
    while not levels or n > 1:
        n = max(1, math.ceil(n / bucket))
        parent = F.pmod(F.xxhash64(F.lit(len(levels)), "item"), F.lit(n))
        level = stored(items.withColumn("parent", parent).groupBy("parent").applyInArrow(merge, MERGED), "differenced")
        levels.append(level.where("slots IS NOT NULL").select("item", "parent", "slots"))
        items = level.where("slots IS NULL").select("item", "sums")
    placed = levels.pop().select("item", "slots")
    while levels:
        above = placed.select(F.col("item").alias("parent"), F.col("slots").alias("final"))
        placed = levels.pop().join(above, "parent").select("item", F.transform("slots", lambda s: F.col("final")[s]).alias("slots"))
    return placed


def _filled(placed: DataFrame, shards: int) -> list[int]:
    sums = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}
    return [sums.get(k, 0) for k in range(shards)]


def balance(groups: DataFrame, shards: int, bucket: int = 20_000) -> DataFrame:
    """Shard of every group.  ``groups`` has distinct ``item`` longs and their ``bytes``."""
    sums = F.array("bytes").alias("sums")
    n, total = groups.agg(F.count("*"), F.sum("bytes")).first()
    bucket = max(bucket, 4 * shards)  # so that heavy groups are always fewer than all
    buckets = math.ceil(n / bucket)
    # Above half of a bucket's mean shard, as buckets can be half full; fewer than 2 x shards x buckets groups are.
    is_heavy = F.col("bytes") * 2 * shards * buckets > F.lit(total)
    heavy = groups.where(is_heavy)
    if buckets < 2 or heavy.isEmpty():
        return _merge_all(groups.select("item", sums), shards, bucket).select("item", F.col("slots")[0].alias("shard"))

    dealt = stored(groups.join(balance(heavy, shards, bucket), "item").select("item", "bytes", "shard"), "heavy-groups")
    uneven = _filled(dealt, shards)
    lacking = (max(uneven) * shards - sum(uneven)) / max(1, total - sum(uneven))
    # Half of the buckets that the uneven shards don't need stay free to even out what remains.
    fillers = buckets - max(1, int(buckets * (1 - lacking) / 2))
    start = np.array(uneven) // fillers

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("item")
        sums = np.zeros((len(rows) + 1, shards), np.int64)
        sums[0], sums[1:, 0] = start, rows["bytes"].to_numpy()
        slots = difference(sums)[1]
        return rows.select(["item", "bytes"]).append_column("shard", pa.array(np.argsort(slots[0])[slots[1:, 0]], pa.int32()))

    light = groups.where(~is_heavy).withColumn("bucket", F.pmod(F.xxhash64(F.lit(-1), "item"), F.lit(buckets)))
    filling = light.where(F.col("bucket") < fillers).groupBy("bucket").applyInArrow(fill, "item long, bytes long, shard int")
    dealt = stored(dealt.unionByName(filling), "filled-shards")
    whole = groups.sparkSession.range(1).select(F.lit(None).cast("long").alias("item"), F.lit(_filled(dealt, shards)).cast("array<long>").alias("sums"))
    merged = stored(_merge_all(light.where(F.col("bucket") >= fillers).select("item", sums).unionByName(whole), shards, bucket), "merged-groups")
    final = merged.where("item IS NULL").select("slots")
    return (
        dealt.crossJoin(F.broadcast(final)).select("item", F.col("slots")[F.col("shard")].alias("shard"))
        .unionByName(merged.where("item IS NOT NULL").select("item", F.col("slots")[0].alias("shard")))
    )


def shard(documents: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with ``size`` (bytes of the text and 8 for its length) and ``shard``, 0 to ``shards - 1``.

    Equal texts share a shard; a missing text counts as an empty one.  Columns
    of these names in the input are replaced.
    """
    text = text_of(documents)
    sized = documents.withColumns({"size": F.octet_length(text).cast("long") + 8, "_group": F.xxhash64(text)}).drop("shard")
    groups = stored(sized.groupBy(F.col("_group").alias("item")).agg(F.sum("size").alias("bytes")), "text-groups")
    placed = balance(groups, shards).withColumnRenamed("item", "_group")
    return sized.join(placed, "_group").drop("_group")


def numbered(sharded: DataFrame, run: int = 50_000) -> DataFrame:
    """``slot``: gapless numbers from 0 within each shard, counted in runs of about ``run`` rows."""
    rows = stored(sharded, "sharded")
    runs = max(1, math.ceil(rows.count() / run))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    counts = rows.groupBy("shard", "_run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id")) - 1
    return (
        rows.withColumn("_number", number)
        .join(counts.select("shard", "_run", before.alias("_before")), ["shard", "_run"])
        .withColumn("slot", F.col("_before") + F.col("_number")).drop("_run", "_number", "_before")
    )

"""A stored table that takes micro-batches and merges them while it is in use.

Every batch is written as a block.  Four blocks of a tier are merged into one of
the next, so after ``n`` batches a reader opens no more than about three blocks for
each power of four up to ``n``, and a row is rewritten once per tier.  Which
blocks are in force follows from one small record: how many batches are applied,
and how many of them are folded into the base.  It is kept twice and written in turn,
so that a write that stops part-way leaves the other one valid.  Until the record
changes, readers see the old blocks; their folders are taken again only later.

One writer at a time may change a store.  A batch that a restarted stream delivers
again is recognised by its number.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIER = 4
_RECORD = "base long, since long, applied long"


def blocks_in_force(n: int) -> list[tuple[int, int]]:
    """(tier, number) of the fewest blocks that hold the first ``n`` batches."""
    found, done, tier = [], 0, 0
    while TIER ** (tier + 1) <= n:
        tier += 1
    while tier >= 0:
        size = TIER**tier
        while done + size <= n:
            found.append((tier, done // size))
            done += size
        tier -= 1
    return found


@dataclass(frozen=True)
class TieredStore:
    """``merge`` combines the rows of several blocks; ``partition_by`` names the columns that folders are made of."""

    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: tuple[str, ...] = ()

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def _base(self, base: int) -> str:
        return self._path(f"base={base}", "rows")

    def _block(self, base: int, tier: int, number: int) -> str:
        # A block's folder is taken again when twice as many newer ones exist as a merge needs.
        return self._path(f"base={base}", f"tier={tier}", f"place={number % (2 * TIER)}")

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(folder)

    def _read(self, spark: SparkSession, folders: list[str], *more_columns: Column) -> DataFrame:
        found = [spark.read.schema(self.schema).parquet(f).select("*", *more_columns) for f in folders]
        rows = found[0]
        for more in found[1:]:
            rows = rows.union(more)
        return rows

    def _record(self, spark: SparkSession) -> tuple[int, int, int, int]:
        """The base in force, the batches folded into it, those applied in all, and which copy of the record says so."""
        records = spark.read.schema(f"{_RECORD}, copy int").option("ignoreMissingFiles", "true").parquet(self._path("record"))
        return tuple(records.agg(F.max(F.struct("base", "since", "applied", "copy"))).first()[0])

    def _set_record(self, spark: SparkSession, base: int, since: int, applied: int, copy: int) -> None:
        spark.createDataFrame([(base, since, applied)], _RECORD).coalesce(1).write.mode("overwrite").parquet(self._path("record", f"copy={copy}"))

    def create(self, rows: DataFrame) -> None:
        """Start the store with ``rows``."""
        self._write(rows, self._base(0))
        self._set_record(rows.sparkSession, 0, 0, 0, 0)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch, numbered from 0, and merge the tiers that it fills."""
        spark = rows.sparkSession
        base, since, applied, copy = self._record(spark)
        if batch_id < applied:
            return
        count, tier = batch_id - since + 1, 0
        self._write(rows, self._block(base, 0, count - 1))
        while count % TIER == 0:
            full = [self._block(base, tier, k) for k in range(count - TIER, count)]
            count, tier = count // TIER, tier + 1
            self._write(self.merge(self._read(spark, full)), self._block(base, tier, count - 1))
        self._set_record(spark, base, since, batch_id + 1, 1 - copy)

    def folders(self, spark: SparkSession) -> list[str]:
        """The folders that a reader opens now."""
        base, since, applied, _ = self._record(spark)
        return [self._base(base), *(self._block(base, *block) for block in blocks_in_force(applied - since))]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merge(self._read(spark, self.folders(spark)))

    def read_with_files(self, spark: SparkSession) -> DataFrame:
        """The rows as stored, with the path and size of their file as ``file_path`` and ``file_size``."""
        return self._read(spark, self.folders(spark), *(F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_size")))

    def fold(self, spark: SparkSession, arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Merge everything into a new base, its rows dealt to files by ``arrange``.  Folders of
        earlier bases are left to the storage's expiry rules."""
        base, _, applied, copy = self._record(spark)
        arrange(self.read(spark)).write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._base(base + 1))
        self._set_record(spark, base + 1, applied, applied, 1 - copy)

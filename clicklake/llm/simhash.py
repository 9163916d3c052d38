"""Fingerprints that stay alike when a text changes little, and their search.

Each distinct word of a text has a hash of 128 bits and votes on every bit of the
fingerprint with its length as weight, as long words tell more about a text than
short ones.  A search finds all fingerprints that differ in few bits, from tables
that each put other blocks of the bits first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.tables import text_of

BITS = 128
#: Parts that the holders of one block are dealt into, so that no task has all near copies of one text.
PARTS = 8
_LANES = (1 << 32) | 1


def _majority(votes: list[Column], total: Column) -> Column:
    """64 bits, each set where more than half of the weight votes for it.  ``votes`` count two bits each, 32 apart."""

    def add(bits: Column, vote: Column) -> Column:
        first = F.when(2 * vote.bitwiseAND(F.lit((1 << 32) - 1)) > total, 1).otherwise(0)
        second = F.when(2 * F.shiftrightunsigned(vote, 32) > total, 1 << 32).otherwise(0)
        return F.shiftleft(bits, 1).bitwiseOR(first).bitwiseOR(second)

    return F.aggregate(F.array(*reversed(votes)), F.lit(0).cast("long"), add)


def fingerprints(documents: DataFrame, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``by`` columns of every document and the two halves of its fingerprint, ``high`` and ``low``.

    Words are set off by white space, their case aside.  Texts of equal words have
    equal fingerprints; without words, as in missing texts, all bits are 0.  Rows
    that agree in all ``by`` columns are one text.
    """
    words = F.array_distinct(F.split(F.lower(text_of(documents)), r"[\x20\x09-\x0D]+"))
    voters = documents.select(*by, F.explode(words).alias("_word")).select(
        *by, F.length("_word").cast("long").alias("_weight"), F.xxhash64("_word").alias("_high"), F.xxhash64("_word", F.lit(1)).alias("_low")
    )
    votes = {
        f"{half}{j}": F.sum(F.shiftrightunsigned(half, j).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"{half}{j}")
        for half in ("_high", "_low") for j in range(32)
    }
    counted = voters.groupBy(*by).agg(F.sum("_weight").alias("_total"), *votes.values())
    return counted.select(*by, *(_majority([F.col(f"_{half}{j}") for j in range(32)], F.col("_total")).alias(half) for half in ("high", "low")))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of equal bits: about 0.5 for unrelated texts, 1 for equal ones."""
    return 1 - (F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))) / F.lit(BITS)


def as_text(high: Column, low: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low)))


def _with_keys(df: DataFrame, radius: int, leading: int) -> DataFrame:
    """A key for every choice of ``leading`` blocks out of ``radius + leading``."""
    n = radius + leading
    cuts = [BITS * i // n for i in range(n + 1)]
    bits = F.concat(*(F.lpad(F.bin(half), 64, "0") for half in ("high", "low")))
    blocks = [F.substring("_bits", a + 1, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    keys = [F.xxhash64(*chosen) for chosen in combinations(blocks, leading)]
    return df.withColumn("_bits", bits).withColumn("keys", F.array(*keys)).drop("_bits")


def within(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, leading: int = 1) -> DataFrame:
    """All pairs of distinct fingerprints of both tables that differ in ``radius`` bits or fewer.

    Returns ``query_high``, ``query_low``, ``high``, ``low`` and the number of rows ``n`` of
    ``fingerprints`` that have the latter.  Of ``radius + leading`` blocks of bits at
    least ``leading`` are equal in such a pair, so one of the tables that put these
    first has both at one place.  More ``leading`` blocks make more tables with
    fewer fingerprints at a place.
    """
    asked = _with_keys(queries.select("high", "low").distinct(), radius, leading).select(
        F.col("high").alias("query_high"), F.col("low").alias("query_low"), F.col("keys").alias("query_keys"), F.posexplode("keys").alias("table", "key")
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    held = _with_keys(fingerprints.groupBy("high", "low").agg(F.count("*").alias("n")), radius, leading).select(
        "high", "low", "n", "keys", F.posexplode("keys").alias("table", "key"), F.pmod(F.xxhash64("high", "low"), F.lit(PARTS)).cast("int").alias("part")
    )
    first_common = F.array_position(F.zip_with("keys", "query_keys", lambda a, b: a == b), True) - 1
    differing = F.bit_count(F.col("high").bitwiseXOR(F.col("query_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("query_low")))
    return asked.join(held, ["table", "key", "part"]).where((differing <= radius) & (first_common == F.col("table"))).select("query_high", "query_low", "high", "low", "n")

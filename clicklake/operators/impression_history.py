"""What was known about a device and a module when a module was shown.

Every showing and every first action is an event at the time from which it is known.
An impression's history is a running total over the events strictly before it.  Totals
run over short slices of time first and then inside each slice, so a module or a device
that holds a third of all rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a slice in microseconds.
SLICE = 60_000_000


def _totals_before(events: DataFrame, name: str) -> DataFrame:
    """``<name>_shown`` and ``<name>_acted`` before each time ``ts`` at which ``key`` has an event."""
    sums = [F.sum(c).alias(c) for c in ("shown", "acted")]
    times = events.groupBy("key", (F.col("ts") - F.pmod("ts", F.lit(SLICE))).alias("slice"), "ts").agg(*sums)

    def before(c: str, *keys: str, order: str):
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    slices = times.groupBy("key", "slice").agg(*sums).select(
        "key", "slice", *(before(c, "key", order="slice").alias(f"{c}_earlier") for c in ("shown", "acted")))
    inside = times.select("key", "slice", "ts", *(before(c, "key", "slice", order="ts").alias(c) for c in ("shown", "acted")))
    return inside.join(slices, ["key", "slice"]).select(
        "key", "ts", *((F.col(c) + F.col(f"{c}_earlier")).alias(f"{name}_{c}") for c in ("shown", "acted")))


def with_history(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per impression: earlier showings of its device and of its page and module,
    how many of them had been acted on by then, and whether it was acted on itself.

    An action without a time makes an impression acted on, but never counts as
    history.  Without a device the device's counts are NULL; a missing page or module
    is a value like any other.
    """
    first = actions.groupBy("impression_id").agg(F.min("ts").alias("first_action"), F.lit(True).alias("acted"))
    shown = impressions.select("impression_id", "ts", "device_id", F.struct("page", "module").alias("place")).join(first, "impression_id", "left")
    found = shown.select("impression_id", "ts", "device_id", "place", F.coalesce("acted", F.lit(False)).alias("acted"))
    known = F.array(
        F.struct("ts", F.lit(1).alias("shown"), F.lit(0).alias("acted")),
        F.when(F.col("first_action").isNotNull(), F.struct(F.greatest("ts", "first_action").alias("ts"), F.lit(0).alias("shown"), F.lit(1).alias("acted"))),
    )
    for name, key in (("device", "device_id"), ("module", "place")):
        events = shown.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.inline(F.array_compact(known)))
        found = found.join(_totals_before(events, name).withColumnRenamed("key", key), [key, "ts"], "left")
    return found.select("impression_id", "device_shown", "device_acted", "module_shown", "module_acted", "acted")

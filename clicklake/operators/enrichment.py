"""Category lookup joins, booking value and per-user category profiles.

The activity -> category lookup grows with the activity catalog, not with
event volume.  Joins against it are plain equi-joins: the planner broadcasts
the lookup when its measured size is under Spark's broadcast threshold and
falls back to a shuffled join beyond it, and adaptive execution re-decides on
the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_matches(lookup: DataFrame) -> DataFrame:
    """Distinct (object_id, category_id) pairs with a category.  Ids compare
    exactly (no trimming or case folding); an id with conflicting categories
    keeps each of them; repeated lookup rows collapse."""
    return (
        lookup.where(F.col("object_id").isNotNull() & F.col("category_id").isNotNull())
        .select("object_id", "category_id")
        .distinct()
    )


def enrich_category(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per event and matching category, or one with a NULL category."""
    events = messages.select(
        F.col("logger.request_id").alias("request_id"),
        F.col("logger.uid").alias("uid"),
        F.col("module.object_id").alias("object_id"),
        F.col("event_common.timestamp").alias("ts"),
    )
    return events.join(category_matches(lookup), "object_id", "left").select(
        "request_id", "uid", "object_id", "ts", "category_id"
    )


def gmv_by_category(messages: DataFrame, lookup: DataFrame, action_type: str = "pay") -> DataFrame:
    """Orders and booking value per product category.

    Rows sharing a request id are one order worth their largest GMV; rows
    without a request id are orders of their own.  An order counts once under
    each distinct category of its activities, or under a NULL category when
    none matches.
    """
    gmv = F.col("completion.page_attr.GMV")
    pay = messages.where((F.col("action_type") == action_type) & gmv.isNotNull()).select(
        F.col("logger.request_id").alias("request_id"),
        F.col("completion.page_attr.ActivityID").alias("activity_id"),
        gmv.cast("bigint").alias("gmv"),
    )
    cats = category_matches(lookup).withColumnRenamed("object_id", "activity_id")

    keyed = pay.where(F.col("request_id").isNotNull())
    orders = keyed.groupBy("request_id").agg(F.max("gmv").alias("gmv"))
    order_cats = (
        keyed.select("request_id", "activity_id").distinct()
        .join(cats, "activity_id")
        .select("request_id", "category_id")
        .distinct()
    )
    keyed_rows = orders.join(order_cats, "request_id", "left").select("category_id", "gmv")

    # Each row without a request id is its own order; the lookup is already
    # distinct, so the join cannot multiply such a row beyond its categories.
    loose_rows = pay.where(F.col("request_id").isNull()).join(cats, "activity_id", "left").select(
        "category_id", "gmv"
    )
    return keyed_rows.unionByName(loose_rows).groupBy("category_id").agg(
        F.count("*").alias("orders"), F.sum("gmv").cast("bigint").alias("gmv")
    )


def profile_counts(messages: DataFrame, lookup: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Event count and last event time per (uid, category) of matched events, and per the columns ``by``.

    Works on a static or a streaming ``messages``; repeated event rows count."""
    by = by or []
    events = messages.where(F.col("logger.uid").isNotNull()).select(
        *by,
        F.col("logger.uid").alias("uid"),
        F.col("module.object_id").alias("object_id"),
        F.col("event_common.timestamp").alias("ts"),
    )
    matched = events.join(category_matches(lookup), "object_id")
    return matched.groupBy(*by, "uid", "category_id").agg(
        F.count("*").alias("event_count"), F.max("ts").alias("last_ts")
    )


def merge_profiles(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new counts to stored profiles, one row per key of either side.

    ``event_count`` adds (NULL counts as 0); ``last_ts`` is the larger time,
    ignoring NULLs.  Keys only in the store keep their values."""
    s = stored.select("uid", "category_id", F.col("event_count").alias("s_count"), F.col("last_ts").alias("s_ts"))
    n = new_counts.select("uid", "category_id", F.col("event_count").alias("n_count"), F.col("last_ts").alias("n_ts"))
    merged = s.join(n, ["uid", "category_id"], "full_outer")
    return merged.select(
        "uid",
        "category_id",
        (F.coalesce(F.col("s_count"), F.lit(0)) + F.coalesce(F.col("n_count"), F.lit(0))).cast("bigint").alias("event_count"),
        F.greatest(F.col("s_ts"), F.col("n_ts")).alias("last_ts"),
    )

"""Graph jobs as iterated DataFrame joins and aggregates.

The graph stays in edge and vertex DataFrames; each round is a few joins and
grouped aggregates.  A round reads the previous round's table
twice, so the plan would double every round; each round's result is
therefore written with ``checkpoint()`` into the session's shared checkpoint
folder, which also means a lost executor recomputes at most one round.  Only
one or two numbers per round (how much changed) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.events import page_transition_edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, from the edges in the first two columns.

    Alternates two contractions.  The first links every node's larger neighbours
    to the smallest node it sees, the second its smaller ones; the graph ends as
    a star around each component's smallest node.  Rounds grow with the
    logarithm of the longest chain, not with its length.  A node whose only edge
    leads to itself is its own component; edges with a missing end are ignored.
    """
    a, b = edges.columns[:2]
    start = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    links = start.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    alone = links.where("u = v")
    links, before = links.where("u <> v"), None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(least).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.union(links.select("v", "v").distinct())
    return stars.union(alone.join(stars, "u", "left_anti")).distinct().toDF("node", "component")


def device_user_components(messages: DataFrame) -> DataFrame:
    """Identity clusters of devices linked through shared users.

    Every device of a user is linked to the user's smallest device, so a user or
    device repeated across a third of the table still gives one edge per pair.
    A cluster is named after its smallest device id.
    """
    seen = messages.where("logger.device_id IS NOT NULL").select(
        F.col("logger.device_id").alias("device_id"), F.col("logger.uid").alias("uid")
    ).distinct().checkpoint()
    logins = seen.where("uid IS NOT NULL")
    first = logins.groupBy("uid").agg(F.min("device_id").alias("first"))
    labels = connected_components(
        logins.join(first, "uid").select("device_id", "first").union(seen.select("device_id", "device_id"))
    ).select(F.col("node").alias("device_id"), F.col("component").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("devices"))
    users = first.join(labels, F.col("first") == F.col("device_id")).groupBy("cluster").agg(F.count("*").alias("users"))
    return (
        labels.join(sizes, "cluster")
        .join(users, "cluster", "left")
        .select("device_id", "cluster", "devices", F.coalesce("users", F.lit(0)).alias("users"))
    )


def page_rank(
    messages: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank over weighted page-to-page transitions.

    Weights are row counts, normalised per source page; self-loops stay; a
    page without out-edges spreads its rank uniformly; teleport is uniform
    over all pages in an edge.  Rounds run until the L1 change drops below
    ``tolerance``; ranks sum to 1.
    """
    counts = page_transition_edges(messages).groupBy("from_page", "to_page").agg(
        F.count("*").cast("double").alias("w")
    )
    out_w = counts.groupBy("from_page").agg(F.sum("w").alias("out_w"))
    edges = counts.join(out_w, "from_page").select(
        "from_page", "to_page", (F.col("w") / F.col("out_w")).alias("p")
    ).checkpoint()
    nodes = (
        edges.select(F.col("from_page").alias("page"))
        .union(edges.select(F.col("to_page").alias("page")))
        .distinct()
        .join(out_w.select(F.col("from_page").alias("page"), F.lit(True).alias("has_out")), "page", "left")
        .select("page", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("page", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            edges.join(ranks.select(F.col("page").alias("from_page"), "rank"), "from_page")
            .groupBy("to_page")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        )
        nxt = ranks.join(contrib.withColumnRenamed("to_page", "page"), "page", "left").select(
            "page",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_prev"),
        )
        nxt = nxt.checkpoint()
        # One action per round yields both the change and the next dangling mass.
        stats = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks = nxt.drop("_prev")
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tolerance:
            break
    return ranks.select("page", "rank")

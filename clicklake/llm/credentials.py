"""Secrets in texts, and credentials whose parts are only telling together.

Three kinds are secrets by their form alone: assignments to names such as
``password``, cloud access key ids and long runs of hex digits.  Weaker
candidates (account names, mixed tokens, service addresses) are everywhere in
harmless text, so they are reported only when a part that completes them stands
within the same scope, a stretch of ``scope`` characters to either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import stored, text_of

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
_SERVICE = r"(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?|jdbc:[a-z]{2,20})://"
_ACCOUNT = rf"(?i:\b(?:user(?:_?name)?|login|account|client_?id)){_GIVEN}[A-Za-z0-9_.@-]{{3,}}"
#: Upper and lower case letters and digits mixed, whatever the length.
_MIXED = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{16,}+"
)
#: Kind, pattern (Java syntax), role within a credential, and whether it needs company.
KINDS = [
    ("assign", rf"(?i:(password|passwd|secret|token|api_?key)){_GIVEN}([A-Za-z0-9+/_.=-]+)", "secret", False),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier", False),
    ("hex", r"[0-9a-f]{24,}", "secret", False),
    ("identifier", _ACCOUNT, "identifier", True),
    # Whole addresses and account names are matched too, and then passed over: their parts are no secrets.
    ("mixed", rf"{_SERVICE}[^\x20\x09-\x0D\"'<>]*+|{_ACCOUNT}|{_MIXED}", "secret", True),
    ("endpoint", rf"{_SERVICE}[A-Za-z0-9._-]+(?::[0-9]+)?", "endpoint", True),
]
#: An assigned value shorter than this is no secret.
MIN_VALUE = 6
#: The roles that complete a part of each role.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Lengths of all matches of a kind and of the text before each since the last one."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    counts = {
        "assign": lambda m: F.length(F.regexp_extract(m, pattern, 2)) >= MIN_VALUE,
        "mixed": lambda m: ~m.rlike(f"^(?:{_SERVICE}|{_ACCOUNT})"),
    }.get(kind, lambda m: F.lit(True))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.struct(F.length(m).alias("n"), counts(m).alias("ok")))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m["n"].alias("n"), m["ok"].alias("ok")))
    return F.when(text.rlike(pattern), pairs)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """Counts and places of secrets for every document.

    Places are ``kind:start:end`` in code points, end exclusive, by start and
    then in the order of ``KINDS``.  ``base_spans`` has the three kinds that
    stand alone, ``spans`` also the linked ones.  Missing and empty texts have
    none.  Each row is a document of its own, also when an id repeats.  Only
    doc_id is carried on.
    """
    text = text_of(documents)
    found = stored(
        documents.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), *[_matches(text, kind, p).alias(kind) for kind, p, _, _ in KINDS]
        ),
        "secret-matches",
    )
    each = reduce(DataFrame.unionByName, [
        found.where(F.size(kind) > 0).select(
            "row", F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(weak).alias("weak"), F.posexplode(kind).alias("i", "m")
        )
        for i, (kind, _, role, weak) in enumerate(KINDS)
    ])
    past = F.sum(F.col("m.gap") + F.col("m.n")).over(Window.partitionBy("row", "kind").orderBy("i"))
    parts = (
        each.withColumn("end", past).where("m.ok").withColumn("start", F.col("end") - F.col("m.n"))
        .withColumn("cell", F.floor(F.col("start") / scope)).drop("i", "m")
    )

    # Interval join on cells as long as a scope: of each role, the outermost
    # starts in the own and the neighbouring cells tell if one is near enough.
    ends = [f(F.when(F.col("role") == r, F.col("start"))).alias(f"{r}_{n}") for r in COMPLETED_BY for n, f in (("first", F.min), ("last", F.max))]
    cells = parts.groupBy("row", "cell").agg(*ends)
    weak = parts.where("weak").withColumn("at", F.col("cell")).withColumn("cell", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])))

    def near(role: str) -> Column:
        first, last = F.col(f"{role}_first"), F.col(f"{role}_last")
        beside = F.when(F.col("cell") < F.col("at"), last >= F.col("start") - scope).when(F.col("cell") > F.col("at"), first <= F.col("start") + scope)
        return F.coalesce(beside.otherwise(first.isNotNull()), F.lit(False))

    complete = reduce(lambda a, b: a | b, [(F.col("role") == r) & reduce(lambda a, b: a | b, map(near, others)) for r, others in COMPLETED_BY.items()])
    linked = weak.join(cells, ["row", "cell"]).where(complete).select("row", "rank", "kind", "start", "end").distinct()
    spans = (
        parts.where("NOT weak").select("row", "rank", "kind", "start", "end").unionByName(linked)
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("all"))
    )
    out = found.select("doc_id", "row").join(spans, "row", "left").withColumn("all", F.coalesce("all", F.array().cast(spans.schema["all"].dataType)))
    base = F.filter("all", lambda s: s["rank"] < 3)

    def of_kind(k: int) -> Column:
        return F.size(F.filter("all", lambda s: s["rank"] == k)).cast("long")

    return out.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{KINDS[k][0]}") for k in range(3)],
        _joined(base).alias("base_spans"),
        _joined(F.col("all")).alias("spans"),
        (F.size("all") - F.size(base)).cast("long").alias("n_linked"),
    )

"""Graph jobs against brute-force computations on the collected test graph."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklake.operators import events, graphs
from clicklake.sources.tables import read_table


def test_pagerank_matches_power_iteration(spark, sf001):
    msgs = read_table(spark, sf001, "event_messages")
    got = {r.page: r.rank for r in graphs.page_rank(msgs).collect()}
    edges = [(r.from_page, r.to_page, r.transitions) for r in events.page_transitions(msgs).collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = [0.0] * n
    for a, _, w in edges:
        out[idx[a]] += w
    rank = [1.0 / n] * n
    for _ in range(2000):
        dangling = sum(rank[i] for i in range(n) if out[i] == 0)
        nxt = [(0.15 + 0.85 * dangling) / n] * n
        for a, b, w in edges:
            nxt[idx[b]] += 0.85 * rank[idx[a]] * w / out[idx[a]]
        rank = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for p in nodes:
        assert abs(got[p] - rank[idx[p]]) < 1e-8


def test_components_match_union_find(spark, sf0001):
    msgs = read_table(spark, sf0001, "event_messages")
    got = {r.device_id: (r.cluster, r.devices, r.users) for r in graphs.device_user_components(msgs).collect()}
    rows = msgs.select(F.col("logger.device_id").alias("d"), F.col("logger.uid").alias("u")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.d is not None:
            find(("d", r.d))
            if r.u is not None:
                a, b = find(("d", r.d)), find(("u", r.u))
                if a != b:
                    parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        devs = sorted(m[1] for m in members if m[0] == "d")
        users = [m for m in members if m[0] == "u"]
        for d in devs:
            want[d] = (devs[0], len(devs), len(users))
    assert got == want

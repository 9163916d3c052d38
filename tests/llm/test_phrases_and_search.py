"""Collocations, fingerprints and ranked search against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklake.llm import collocations, simhash
from clicklake.llm.count_automata import CountAutomaton
from clicklake.llm.ranked_search import rank

SCHEMA = "doc_id long, text string, lang string, term string, n string, phrase string, key int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PIECE, SPACED = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Invented prose from few words, some with control characters, with copies, empty, missing and very long texts."""
    rng = random.Random(8)
    vocabulary = ["New", "york", "the", "a", "of", "Zürich", "日本", "b\0b", "b", "\1", "x\x1f", "es", "en", "it's", "7"]

    def prose(n):
        return "".join(rng.choices(vocabulary, [9, 9, 9, 5, 5, 3, 3, 2, 2, 2, 1, 3, 3, 1, 1])[0] + rng.choice([" "] * 12 + [", ", ".\n", "\t", "  ", "!"]) for _ in range(n))

    texts = [prose(rng.randint(1, 60)) for _ in range(60)] + [prose(20)] * 15 + [prose(4000), "z" * 30_000, "of " * 500, "", None, " \n.\t", "new"]
    return [(i, t, rng.choice(["en", "es", "", None]), "clash", "clash", "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("min_count", "covered"), [(3, 100), (12, 100), (5, 60)])
def test_collocations(documents, rows, min_count, covered):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in PIECE.split((text or "").translate(LOWER)):
            w = SPACED.findall(piece)
            counts["und" if lang is None else lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    expected = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        within = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * c >= covered * f[p[i:j]]}
        scored = []
        for p in frequent.keys() - within:
            score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        expected += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:40])]
    found = collocations.collocations(documents, min_count, top=40, covered_percent=covered).collect()
    assert sorted(map(tuple, found)) == sorted(expected) != []


def test_windows_end_between_words_that_seldom_meet():
    """Invented prose of frequent words; only ``red sea`` and ``sea shore`` are frequent pairs."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join([*rng.choices(vocabulary, k=30), "red sea shore", *rng.choices(vocabulary, k=30)]) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 60, "text": texts})
    size = 1 << collocations.FILTER_BITS - 3
    (pairs,) = collocations._count_pairs([batch], SimpleNamespace(value=np.full(size, 255, np.uint8)))
    assert sum(pairs["n"].to_pylist()) == 60 * 62
    bits = np.zeros(size, np.uint8)
    for key, n in zip(pairs["key"].to_pylist(), pairs["n"].to_pylist(), strict=True):
        bit = key % (1 << collocations.FILTER_BITS)
        bits[bit >> 3] |= (n >= 60) << (bit & 7)
    (windows,) = collocations._count_windows([batch], SimpleNamespace(value=bits))
    assert dict(zip(windows["phrase"].to_pylist(), windows["n"].to_pylist(), strict=True)) == {"red\tsea\tshore": 60, "sea\tshore": 60}


def test_automaton_shares_equal_states():
    """Phrases with other first words but the same continuations lead to one state."""
    labels = np.array([[a, b, 0] for a in range(1, 51) for b in (0, 7, 8, 9)], np.uint64)
    counts = np.tile([5, 1, 2, 3], 50)
    automaton = CountAutomaton(labels, counts)
    assert (automaton.counts(labels) == counts).all() and len(automaton.arcs) == 53
    assert not automaton.counts(np.array([[60, 0, 0], [1, 6, 0], [1, 7, 7]], np.uint64)).any()


def test_ranked_search(spark, documents, rows):
    queries = [(1, "New York, the Zürich"), (2, "b B b 7"), (2, "b B b 7"), (3, None), (4, "never-seen"), (5, "NEW"), (None, "it's 日本")]
    tf = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t, *_ in rows}
    tf = {i: c for i, c in tf.items() if c}
    n, df = len(tf), Counter(w for c in tf.values() for w in c)
    length = sum(sum(c.values()) for c in tf.values())
    expected = set()
    for item, text in queries:
        scores = Counter()
        for i, c in tf.items():
            m = 25 + 75 * sum(c.values()) * n // length
            for w in TERM.findall((text or "").translate(LOWER)):
                scores[i] += math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    found = rank(documents, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert len(found) == len(expected) > 30 and {tuple(r) for r in found} == expected


def test_more_queries_than_one_pass_takes(spark, documents, monkeypatch):
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["new york", "zürich", "日本 of", "es en", "7"])], "item_id long, text string")
    whole = sorted(map(tuple, rank(documents, queries).collect()))
    monkeypatch.setattr("clicklake.llm.ranked_search.QUERIES", 2)
    assert sorted(map(tuple, rank(documents, queries).collect())) == whole != []


def test_fingerprints(spark, documents, rows):
    found = {r.doc_id: (r.high, r.low) for r in simhash.fingerprints(documents).collect()}
    assert len(found) == len(rows)
    by_words = defaultdict(set)
    for i, text, *_ in rows:
        by_words[frozenset(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))].add(found[i])
    assert all(len(prints) == 1 for prints in by_words.values()) and by_words[frozenset()] == {(0, 0)}


def test_similar_texts_have_similar_fingerprints(spark):
    rng = random.Random(5)
    text = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(200)]
    other = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(200)]
    prints = simhash.fingerprints(spark.createDataFrame([(0, " ".join(text)), (1, " ".join(text[:190] + other[:10])), (2, " ".join(other))], "doc_id long, text string"))
    (_, *a), (_, *b), (_, *c) = sorted(map(tuple, prints.collect()))
    alike = spark.createDataFrame([(*a, *b), (*a, *c)], "a long, b long, c long, d long").select(simhash.likeness(*map(F.col, "abcd")))
    near, far = (r[0] for r in alike.collect())
    assert near > 0.85 and 0.3 < far < 0.7


@pytest.mark.parametrize(("radius", "leading"), [(3, 1), (3, 2), (6, 1), (0, 1)])
def test_all_fingerprints_within_the_radius_are_found(spark, radius, leading):
    rng = random.Random(radius)
    prints = [rng.getrandbits(128) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 8))) for p in prints * 6] + [0, 0, (1 << 128) - 1]

    def halves(x):
        return tuple(h - (1 << 64) if h >> 63 else h for h in (x >> 64, x & ((1 << 64) - 1)))

    table = spark.createDataFrame([halves(p) for p in prints], "high long, low long")
    asked = prints[:60]
    found = simhash.within(spark.createDataFrame([halves(p) for p in asked], "high long, low long"), table, radius, leading).collect()
    count = Counter(prints)
    expected = {(*halves(a), *halves(b), count[b]) for a in asked for b in prints if (a ^ b).bit_count() <= radius}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_tables(spark, empty, documents):
    queries = spark.createDataFrame([(1, "new york")], "item_id long, text string")
    assert collocations.collocations(empty).count() == simhash.fingerprints(empty).count() == rank(empty, queries).count() == 0
    assert rank(documents, queries.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "new york"), (1, "new york"), (None, "new york"), (4, "old")], "doc_id long, text string")
    found = rank(docs, spark.createDataFrame([(1, "york")], "item_id long, text string")).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 1, None]
    assert sorted(str(r.doc_id) for r in simhash.fingerprints(docs).collect()) == ["1", "4", "None"]

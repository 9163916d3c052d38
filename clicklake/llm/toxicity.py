"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short vector for each; the
product of two vectors is the weight of the pair.  So an insult can count more
next to a group's name than alone, which additive weights cannot say.  Terms
are words and their first four bytes, so that unseen forms of a known stem
still count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import stored, text_of

STEM_BYTES = 4


class FactorizationMachine(NamedTuple):
    """``terms`` are sorted hashes; ``weights`` and the rows of ``factors`` are theirs."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    prefix = ta.prefix_hashes(texts.data, fold_case=True)
    w = ta.words(texts, ta.ALNUM, prefix=prefix)
    stems = ta.span_hashes(prefix, w.starts, np.minimum(w.starts + STEM_BYTES, w.ends)) ^ np.uint64(1)
    return np.concatenate([w.hashes, stems]).view(np.int64), np.concatenate([w.text, w.text])


def _known(texts: ta.Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which listed terms each text holds: term numbers and texts, each pair once."""
    found, text = _terms(texts)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = terms[at] == found
    pairs = np.unique(text[hit] * len(terms) + at[hit])
    return pairs % len(terms), pairs // len(terms)


def _each(column: pa.Array):
    return ta.chunks(pa.RecordBatch.from_arrays([column], ["text"]))


@arrow_udf(T.ArrayType(T.LongType()))
def _distinct_terms(text: pa.Array) -> pa.Array:
    parts = [ta.lists(*ta.distinct_in_text(*_terms(t)), len(t.offsets) - 1) for t in _each(text)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _train(x: list[np.ndarray], y: np.ndarray, n_terms: int, n_factors: int, epochs: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss with weight decay, by Adam over small batches."""
    rng = np.random.default_rng(11)
    theta = np.zeros((n_terms + 1, 1 + n_factors))
    theta[:, 1:] = rng.normal(0, 0.02, (n_terms + 1, n_factors))
    theta[0, 0] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            held = np.zeros((len(rows), n_terms + 1))
            held[:, 0] = 1
            for i, r in enumerate(rows):
                held[i, x[r] + 1] = 1
            v = theta[:, 1:] * (np.arange(n_terms + 1) > 0)[:, None]
            sums = held @ v
            score = held @ theta[:, 0] + 0.5 * ((sums**2).sum(1) - held @ (v**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) / len(rows)
            slope = 1e-5 * theta
            slope[:, 0] += held.T @ error
            slope[1:, 1:] += (held.T @ (error[:, None] * sums) - (held.T @ error)[:, None] * v)[1:]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            theta = theta - 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(theta[0, 0]), theta[1:, 0], theta[1:, 1:]


def _places(terms: np.ndarray):
    """The numbers of the listed terms among a text's distinct ones, ascending."""

    @arrow_udf(T.ArrayType(T.ShortType()))
    def places(found: pa.Array) -> pa.Array:
        values, text = found.flatten().to_numpy(), np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
        hit = terms[at] == values
        pairs = np.sort(text[hit] * len(terms) + at[hit])
        return ta.lists((pairs % len(terms)).astype(np.int16), pairs // len(terms), len(found))

    return places


def _pair_effects(x: list[np.ndarray], y: np.ndarray, n_terms: int, least: int = 20) -> np.ndarray:
    """How strongly the effect of each term turns round with the presence of some other term.

    That is the lesser of its two deviations, in texts with and without the other, if they are opposite.
    A term without an effect alone has just such two, if it has any.  At least ``least`` texts of either label must be on both sides.
    """
    own = [np.flatnonzero(y == label) for label in (0, 1)]
    size = [len(rows) for rows in own]
    count = [np.bincount(np.concatenate([x[r] for r in rows]), minlength=n_terms).astype(np.float32) for rows in own]
    strongest = np.zeros(n_terms)
    # The counts of all pairs together would take much of the driver's memory.
    for low in range(0, n_terms, 256):
        given = np.arange(low, min(low + 256, n_terms))
        both = [np.zeros((len(given), n_terms), np.float32) for _ in own]
        for together, rows in zip(both, own, strict=True):
            for part in np.array_split(rows, len(rows) // 1024 + 1):
                held = np.zeros((len(part), n_terms), np.float32)
                held[np.repeat(np.arange(len(part)), [len(x[r]) for r in part]), np.concatenate([x[r] for r in part])] = 1
                together += held[:, given].T @ held
        sides, enough = [], np.ones(len(given), bool)
        for present in (True, False):
            n = [c[given] if present else s - c[given] for c, s in zip(count, size, strict=True)]
            k = [b if present else c - b for b, c in zip(both, count, strict=True)]
            enough &= (n[0] >= least) & (n[1] >= least)
            n = [np.maximum(v, 1)[:, None] for v in n]
            share = (k[0] + k[1] + 1) / (n[0] + n[1] + 2)
            sides.append((k[1] / n[1] - k[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1])))
        effect = np.where(sides[0] * sides[1] < 0, np.minimum(*np.abs(sides)), 0) * enough[:, None]
        effect[np.arange(len(given)), given] = 0
        strongest[given] = np.maximum(strongest[given], effect.max(1))
        strongest = np.maximum(strongest, effect.max(0))
    return strongest


def fit(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_terms: int = 1024, max_paired: int = 2048,
    min_deviation: float = 5.0, n_factors: int = 4, epochs: int = 30,
) -> FactorizationMachine:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the documents' texts.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id.  The ``max_terms`` terms that differ most between toxic and other
    documents, by ``min_deviation`` standard deviations at least, are listed.
    So are terms that tell nothing alone but beside another, as strongly: all
    pairs of these terms and the ``max_paired`` most frequent ones are tried.
    Labels without an id or a value, or without a document, are left out.
    Without any usable label every score is one half.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    )
    sample = stored(
        # Bounded by max_labelled rows of two numbers.
        documents.select("doc_id", text_of(documents).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", _distinct_terms("text").alias("terms")),
        "labelled-terms",
    )
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n, toxic = sum(sizes.values()), sizes.get(1, 0)
    if not 0 < toxic < n:
        bias = 0.0 if not n else 4.0 if toxic else -4.0
        return FactorizationMachine(np.zeros(1, np.int64), bias, np.zeros(1), np.zeros((1, n_factors)))
    all_, of_toxic = F.count("*"), F.sum("toxic")
    share = all_ / F.lit(n)
    deviation = F.abs(of_toxic / F.lit(toxic) - (all_ - of_toxic) / F.lit(n - toxic)) / F.sqrt(
        share * (1 - share + 1 / n) * F.lit(1 / toxic + 1 / (n - toxic))
    )
    counted = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(deviation.alias("deviation"), all_.alias("n")).where("n > 2")
    alone = counted.where(F.col("deviation") >= min_deviation).orderBy(F.desc("deviation"), "term").limit(max_terms)
    frequent = counted.orderBy(F.desc("n"), "term").limit(max_paired)
    effects = {r["term"]: r["deviation"] if r["deviation"] >= min_deviation else 0.0 for r in alone.union(frequent).collect()} or {0: 0.0}
    terms = np.array(sorted(effects), np.int64)
    rows = sample.select("doc_id", "toxic", _places(terms)("terms").alias("terms")).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    y = rows["toxic"].to_numpy().astype(float)
    held = rows["terms"].combine_chunks()
    x = np.split(held.flatten().to_numpy(), np.cumsum(held.value_lengths().to_numpy())[:-1])
    paired = _pair_effects(x, y, len(terms))
    effect = np.maximum([effects[t] for t in terms.tolist()], np.where(paired >= min_deviation, paired, 0))
    listed = np.sort(np.argsort(-effect, kind="stable")[: min(max_terms, max(1, np.count_nonzero(effect)))])
    place = np.full(len(terms), -1, np.int16)
    place[listed] = np.arange(len(listed))
    x, terms = [place[t][place[t] >= 0] for t in x], terms[listed]
    return FactorizationMachine(terms, *_train(x, y, len(terms), n_factors, epochs))


def score(documents: DataFrame, machine: FactorizationMachine) -> Column:
    """Column with the toxicity of each whole text, 0 to 1.  A missing text
    scores as an empty one: the rate among documents without listed terms."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    @arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        m, out = shared.value, []
        for texts in _each(text):
            n = len(texts.offsets) - 1
            term, at = _known(texts, m.terms)
            total = m.bias + np.bincount(at, m.weights[term], n)
            for v in m.factors.T:
                total += 0.5 * (np.bincount(at, v[term], n) ** 2 - np.bincount(at, v[term] ** 2, n))
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return toxicity(text_of(documents))

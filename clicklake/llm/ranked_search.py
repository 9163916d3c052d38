"""Best documents for each query text, by an index stratified by length.

A term's share of a document's score depends on how often it occurs there and on
the document's length normaliser.  Documents of equal normaliser form a stratum,
so within one a share is worked out once per term frequency, and the highest
frequency of every term bounds all scores.  Strata are visited from the highest
bound down and left out once their bound is below the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import local, stored, text_of

#: Query texts that one pass over the documents answers, and about how many characters they have together.
QUERIES, QUERY_CHARS = 256, 200_000
#: Cells of the term by document matrix that a task holds at a time.
CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max
FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _term_counts(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """Number of terms of every text, and how often it has each of the ``known`` ones."""
    for batch in batches:
        for texts in ta.chunks(batch):
            words, n = ta.words(texts, ta.ALNUM, fold_case=True), len(texts.offsets) - 1
            term = np.minimum(np.searchsorted(known.value, words.hashes), len(known.value) - 1)
            asked = known.value[term] == words.hashes
            place, tf = np.unique(words.text[asked] * len(known.value) + term[asked], return_counts=True)
            of, term = np.divmod(place, len(known.value))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(np.bincount(words.text, minlength=n)), ta.lists(term.astype(np.int32), of, n), ta.lists(tf.astype(np.int32), of, n)],
                ["doc_id", "n", "terms", "tfs"],
            )


class _Best:
    """The ``k`` highest scores of every query so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries)
        self.query, self.doc, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = np.append(self.query, query), np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (x[rank < self.k] for x in (query, doc, score))
        full = rank == self.k - 1
        self.least[query[full]] = score[full]


def _search(batches: Iterator[pa.RecordBatch], asked, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a part of the index that is ordered by ``m``."""
    weights = asked.value
    best, width = _Best(len(weights), k), max(64, CELLS // max(1, weights.shape[1]))
    for batch in batches:
        m = batch.column("m").to_numpy()
        cuts = np.flatnonzero(np.diff(m, prepend=-1, append=-1))
        strata = [(a, min(a + width, end)) for start, end in zip(cuts[:-1], cuts[1:], strict=True) for a in range(start, end, width)]
        doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        terms, tfs = batch.column("terms"), batch.column("tfs")
        starts = terms.offsets.to_numpy()
        term, tf = terms.values.to_numpy(), tfs.values.to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(m)), np.diff(starts))
        term, tf = term[starts[0] : starts[-1]], tf[starts[0] : starts[-1]]
        starts = starts - starts[0]
        postings, bounds = [], np.zeros((len(strata), len(weights)))
        for s, (first, end) in enumerate(strata):
            own = slice(starts[first], starts[end])
            levels, level = np.unique(tf[own], return_inverse=True)
            impact = (1_000_000_000 * levels // (1000 * levels + 8 * m[first])).astype(weights.dtype)
            held, row = np.unique(term[own], return_inverse=True)
            top = np.zeros(len(held), weights.dtype)
            np.maximum.at(top, row, impact[level])
            bounds[s] = weights[:, held] @ top
            postings.append((held, row, doc[own] - first, impact[level]))
        for s in np.argsort(-bounds.max(1, initial=0)):
            queries = np.flatnonzero(bounds[s] >= best.least)
            if not len(queries):
                continue
            (first, end), (held, row, column, impact) = strata[s], postings[s]
            impacts = np.zeros((len(held), end - first), weights.dtype)
            impacts[row, column] = impact
            scores = weights[np.ix_(queries, held)] @ impacts
            query, column = np.nonzero(scores >= best.least[queries, None])
            best.add(queries[query], doc_ids[first + column], scores[query, column])
    ids = pa.array(best.doc, mask=best.doc == NO_ID)
    yield pa.RecordBatch.from_arrays([pa.array(best.query.astype(np.int32)), ids, pa.array(best.score.astype(np.int64))], schema=FOUND)


def _answer(documents: DataFrame, queries: list[str], k: int, length_percent: int) -> DataFrame:
    """The best documents that each task finds for the texts, by the place of these."""
    spark = documents.sparkSession
    texts = pa.RecordBatch.from_arrays([pa.array(queries, pa.string())], ["text"])
    asked = [(words.hashes, words.text + done) for words, done in _query_words(texts)]
    hashes, of = (np.concatenate(x) for x in zip(*asked, strict=True))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return local(spark, [], FOUND)
    known = spark.sparkContext.broadcast(vocabulary)
    text = documents.select("doc_id", text_of(documents).alias("text"))
    index = stored(text.mapInArrow(lambda b: _term_counts(b, known), "doc_id long, n long, terms array<int>, tfs array<int>").where("n > 0"), "term-counts")
    size = index.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    weights = np.zeros((len(queries), len(vocabulary)), np.int64)
    np.add.at(weights, (of, term), weight[term])
    # Products of floats are exact up to 2**53 and much faster.
    if weights.sum(1).max() * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)
    shared = spark.sparkContext.broadcast(weights)
    m = F.expr(f"{100 - length_percent} + ({length_percent} * n * {size['documents']}L) div {size['terms'] or 1}L")
    strata = index.where(F.size("terms") > 0).withColumn("m", m).repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    return strata.select("doc_id", "m", "terms", "tfs").mapInArrow(lambda b: _search(b, shared, k), "query int, doc_id long, score long")


def _query_words(texts: pa.RecordBatch) -> Iterator[tuple[ta.Words, int]]:
    done = 0
    for part in ta.chunks(texts):
        yield ta.words(part, ta.ALNUM, fold_case=True), done
        done += len(part.offsets) - 1


def rank(documents: DataFrame, queries: DataFrame, k: int = 10, length_percent: int = 75) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each text of ``queries``.

    Terms are runs of letters and digits, the case of A to Z aside.  A document
    scores by the rarity of the terms that it shares with the query, by how often
    it has them, and by its length; ``length_percent`` says how much length counts.
    Only documents with a score above 0 are returned, equal scores by ascending
    id, a missing id last.  Missing texts have no terms.  Repeated rows of
    ``queries`` are one query, repeated documents rank apart.

    About ``QUERIES`` texts are answered at a time, each time in a pass over all documents.
    """
    spark = documents.sparkSession
    asked = queries.select("item_id", text_of(queries).alias("text")).distinct()
    size = asked.agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).first()
    parts = math.ceil(max(size["n"] / QUERIES, (size["chars"] or 0) / QUERY_CHARS))
    numbered = stored(asked.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts)))), "queries")
    ids = numbered.schema["item_id"].dataType
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = spark.createDataFrame([], f"item_id {ids.simpleString()}, rank int, doc_id long, score long")
    for part in range(parts):
        rows = [(r["item_id"], r["text"]) for r in numbered.where(F.col("part") == part).collect()]
        if rows:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], f"query int, item_id {ids.simpleString()}")
            ranked = _answer(documents, [text for _, text in rows], k, length_percent).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            found = found.union(ranked.join(names, "query").select(found.columns))
    return found

"""Character n-gram perplexity per language, and documents outside its usual band.

Spark counts the 5-grams of characters of every document, and gives each of them
its probability in interpolated modified Kneser-Ney models of its language.
There are two models a language, each learned from one half of the texts; a text
is scored by the one that hasn't read it, so rare n-grams can count in full.
All tasks hold the most frequent n-grams; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm import text_arrays as ta
from clicklake.llm.tables import local, stored

ORDER = 5
BITS = 12
WINDOW = 8
MERGE_AT = 4_000_000
_CLASSES = 1 << BITS
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _grams(texts: ta.Texts, prefix: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams within a text, and their texts."""
    at = np.flatnonzero(~_CONTINUES[texts.data])
    chars = texts.data[at].astype(np.int64)
    wide = np.flatnonzero(chars >= 0x80)
    ends = np.append(at[1:], len(texts.data))
    chars[wide] = 128 + (ta.span_hashes(prefix, at[wide], ends[wide]) % np.uint64(_CLASSES - 128)).astype(np.int64)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(np.searchsorted(at, texts.offsets)))
    n = max(0, len(chars) - order + 1)
    key = np.zeros(n, np.int64)
    for k in range(order):
        key = key << BITS | chars[k : k + n]
    whole = text[:n] == text[order - 1 :][:n]
    return key[whole], text[:n][whole]


def _by_model(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    model = batch.column("model")
    for value in model.unique().to_pylist():
        yield value, batch.filter(pc.equal(model, value))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams, apart for each value of ``learner``, which takes the bits above the n-gram."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(model: int) -> pa.RecordBatch:
        keys, counts = _merge(held.pop(model))
        columns = [np.full(len(keys), model), keys >> BITS * ORDER, keys & ((1 << BITS * ORDER) - 1), counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["model", "learner", "gram", "n"])

    for batch in batches:
        for model, own in _by_model(batch):
            for texts in ta.chunks(own):
                grams, text = _grams(texts, ta.prefix_hashes(texts.data))
                keys, counts = np.unique(grams | texts.rows["learner"].to_numpy()[text] << BITS * ORDER, return_counts=True)
                parts = held.setdefault(model, [])
                parts.append((keys, counts.astype(np.int64)))
                if sum(len(k) for k, _ in parts) > MERGE_AT:
                    parts[:] = [_merge(parts)]
                    if len(parts[0][0]) > MERGE_AT // 2:
                        yield rows(model)
    for model in list(held):
        yield rows(model)


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and above, from how many n-grams occur 1 to 4 times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    own = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else 0.5 for k in range(3)]
    return np.clip([0, *own], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9]).tolist()


#: Logarithms are whole multiples of this, so that their sums don't depend on the order of adding.
LOG_UNIT = 1e-6
#: A language with fewer good documents than this learns from all of its documents.
LEAST_GOOD = 100
HALVES = (0, 1)
#: Up to so many ids of good documents are held by every task, 8 bytes each; more are joined, which shuffles the texts.
HELD_IDS = 20_000_000


def _marked(texts: DataFrame, good: DataFrame) -> DataFrame:
    """The texts with ``good`` set for those whose ids are among the good ones."""
    if good.count() > HELD_IDS:
        return texts.join(good, "doc_id", "left")
    ids = texts.sparkSession.sparkContext.broadcast(np.sort(good.select(F.xxhash64(F.col("doc_id").cast(texts.schema["doc_id"].dataType)).alias("id")).toArrow()["id"].to_numpy()))

    @F.arrow_udf("boolean")
    def held(wanted: pa.Array) -> pa.Array:
        wanted, known = wanted.to_numpy(zero_copy_only=False), ids.value
        return pa.array(known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted if len(known) else np.zeros(len(wanted), bool))

    return texts.withColumn("good", F.when(held(F.xxhash64("doc_id")) & F.col("doc_id").isNotNull(), 1))


def _learners(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``learner``: the half whose model learns from the text, or 2 if none does."""
    if labels is None:
        return texts.withColumn("learner", F.col("half"))
    good = stored(labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good")).where("good = 1"), "good-documents")
    guided = texts.select("doc_id", "model").join(good, "doc_id").groupBy("model").agg((F.count("*") >= LEAST_GOOD).alias("guided"))
    learns = F.col("good").isNotNull() | ~F.coalesce("guided", F.lit(False))
    return _marked(texts, good).join(F.broadcast(guided), "model", "left").withColumn("learner", F.when(learns, F.col("half")).otherwise(2))


def fit(texts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Every n-gram of the texts with its count ``n`` and its logarithmic probability in the models of both halves.

    ``texts`` have a ``model`` (one a language) and a ``half``.  An n-gram that a half lacks takes
    its probability from shorter ones.
    """
    counts = stored(
        _learners(texts, labels).select("model", F.col("learner").cast("long").alias("learner"), "text")
        .mapInArrow(_count, "model long, learner long, gram long, n long")
        .groupBy("model", "gram")
        .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col("learner") == h, F.col("n")).otherwise(0)).alias(f"n{h}") for h in HALVES]),
        "gram-counts",
    )
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each character that precedes it.
        suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
        seen = [F.count_if(F.col(f"n{h}") > 0).alias(f"n{h}") for h in HALVES]
        levels[order] = stored(levels[order + 1].groupBy("model", suffix.alias("gram")).agg(*seen), "gram-counts")

    below = None
    for order in range(1, ORDER + 1):
        level = levels[order]
        times = level.groupBy("model").agg(*[F.count_if(F.col(f"n{h}") == k) for h in HALVES for k in range(1, 5)]).collect()
        cuts = local(
            texts.sparkSession, [(r[0], _discounts(r[1:5]), _discounts(r[5:9])) for r in times],
            pa.schema([("model", pa.int64()), *((f"cuts{h}", pa.list_(pa.float64())) for h in HALVES)]),
        )
        level = level.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1)))
        if below is None:
            level = level.withColumns({f"below{h}": F.lit(1 / _CLASSES) for h in HALVES})
        else:
            level = level.join(below.select("model", F.col("gram").alias("suffix"), *[F.col(f"p{h}").alias(f"below{h}") for h in HALVES]), ["model", "suffix"])
        level = level.withColumn("context", F.shiftrightunsigned("gram", BITS)).repartition("model", "context").join(F.broadcast(cuts), "model")
        context = Window.partitionBy("model", "context")
        found = {}
        for h in HALVES:
            n, lower = F.col(f"n{h}"), F.col(f"below{h}")
            off = F.get(f"cuts{h}", F.least(n, F.lit(3)).cast("int"))
            total = F.sum(n).over(context)
            found[f"p{h}"] = F.when(total > 0, (n - off + F.sum(off).over(context) * lower) / total).otherwise(lower)
        below = level.withColumns(found).select("model", "gram", *(["n"] if order == ORDER else []), *found)
    return stored(below.select("model", "gram", "n", *[F.round(F.log(f"p{h}") / LOG_UNIT).cast("int").alias(f"log{h}") for h in HALVES]), "gram-logs")


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def _repeated_lines(texts: ta.Texts, prefix: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    cuts = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], cuts + 1]))
    starts = starts[starts < len(texts.data)]
    stops = np.append(starts[1:], len(texts.data))
    filled = np.add.reduceat(in_word, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    ends = stops - (texts.data[np.maximum(stops - 1, 0)] == 0x0A)
    text = ta.text_numbers(texts.offsets, starts)[filled]
    lines = ta.span_hashes(prefix, starts[filled], ends[filled])
    n = len(texts.offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(ta.distinct_in_text(lines, text)[1], minlength=n)


def _repeated_words(w: ta.Words, n_texts: int) -> np.ndarray:
    """Words in runs of eight words that their text holds twice or more."""
    n = len(w.hashes) - WINDOW + 1
    if n < 2:
        return np.zeros(n_texts, np.int64)
    weights = ta.powers(WINDOW)[0]
    runs = w.text[:n].astype(np.uint64)
    for k in range(WINDOW):
        runs = runs + w.hashes[k : k + n] * weights[k + 1]
    at = np.flatnonzero(w.text[:n] == w.text[WINDOW - 1 :])
    runs = ta.mixed(runs[at])
    order = np.argsort(runs)
    equal = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    change = np.zeros(len(w.hashes) + 1, np.int64)
    change[at[twice]] += 1
    change[at[twice] + WINDOW] -= 1
    return np.bincount(w.text[np.cumsum(change[:-1]) > 0], minlength=n_texts)


#: Least distance of the quartiles of log perplexity.
LEAST_STEP = 0.01
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_grams long, logs long, rare array<long>"
#: N-grams with this share of all are held by every task; there are ``1 / HELD_SHARE`` of them at most.
HELD_SHARE = 1e-7

#: Sorted n-grams and their logarithms in the models of both halves.
Held = tuple[np.ndarray, np.ndarray]


def _measure(texts: ta.Texts, held: Held) -> list[np.ndarray | pa.Array]:
    """Measures of each text, the sum of the logarithms held, and the n-grams that aren't."""
    n = len(texts.offsets) - 1
    prefix = ta.prefix_hashes(texts.data)
    w = ta.words(texts, ta.SPACED, prefix=prefix)
    in_word = ta.SPACED[texts.data]
    grams, text = _grams(texts, prefix)
    keys, logs = held
    distinct, places = np.unique(grams, return_inverse=True)
    at = np.searchsorted(keys[:-1], distinct)
    known = (keys[at] == distinct)[places]
    other = 1 - texts.rows["half"].to_numpy()[text]
    sums = np.bincount(text[known], logs[other[known], at[places[known]]], n)
    return [
        np.bincount(w.text, minlength=n),
        _sums(in_word & ~_CONTINUES[texts.data], texts.offsets),
        _sums(_SYMBOL[texts.data], texts.offsets),
        _repeated_lines(texts, prefix, in_word),
        _repeated_words(w, n),
        np.bincount(text, minlength=n),
        sums.astype(np.int64),
        ta.lists(grams[~known], text[~known], n),
    ]


def _widths(passed: DataFrame, usual: DataFrame, labels: DataFrame, width: float) -> DataFrame:
    """``below`` and ``above`` of each language: the quartile distances, 1 to ``width``, at which the labelled
    low-quality documents outside exceed the good ones by most."""
    judged = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
        .join(passed.select("doc_id", "model", "half", F.log("perplexity").alias("x")), "doc_id")
        .join(F.broadcast(usual), ["model", "half"])
    )

    def best(beyond: Column) -> Column:
        tried = [float(w) for w in np.append(np.arange(1, width, 0.5), width)]
        gains = [F.sum(F.when(beyond > w * F.col("step"), 1 - 2 * F.col("quality")).otherwise(0)) for w in tried]
        return F.array_max(F.array(*[F.struct(gain.alias("gain"), F.lit(w).alias("width")) for gain, w in zip(gains, tried, strict=True)]))["width"]

    return judged.groupBy("model").agg(best(F.col("q")[0] - F.col("x")).alias("below"), best(F.col("x") - F.col("q")[1]).alias("above"))


def _perplexities(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Measures and perplexity of every text."""
    logs = fit(texts, labels)
    least = HELD_SHARE * (logs.agg(F.sum("n")).first()[0] or 0)
    frequent = logs.where(F.col("n") >= least).drop("n").toArrow().sort_by([("model", "ascending"), ("gram", "ascending")])
    models, first = np.unique(frequent["model"].to_numpy(), return_index=True)
    columns = [frequent[c].to_numpy() for c in ("gram", "log0", "log1")]
    held = texts.sparkSession.sparkContext.broadcast({
        int(m): (columns[0][i:j], np.stack([c[i:j] for c in columns[1:]])) for m, (i, j) in zip(models, pairwise([*first, len(frequent)]), strict=True)
    })
    names = ["doc_id", "lang", "model", "half", "text_hash"]
    kept = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model, own in _by_model(batch):
                for part in ta.chunks(own):
                    found = _measure(part, held.value.get(model, _NONE))
                    yield pa.RecordBatch.from_arrays(
                        [*(part.rows[c] for c in names), *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)],
                        [*names, *(x.split()[0] for x in MEASURES.split(", "))],
                    )

    measured = stored(texts.mapInArrow(measure, f"{kept}, {MEASURES}").withColumn("row", F.monotonically_increasing_id()), "measured-texts")
    rare = (
        measured.select("row", "model", "half", F.explode("rare").alias("gram"))
        .join(logs.where(F.col("n") < least), ["model", "gram"])
        .groupBy("row").agg(F.sum(F.when(F.col("half") == 0, F.col("log1")).otherwise(F.col("log0"))).alias("rare_logs"))
    )
    mean = (F.col("logs") + F.coalesce("rare_logs", F.lit(0))) * LOG_UNIT / F.col("n_grams")
    return (
        measured.drop("rare").join(rare, "row", "left")
        .withColumn("perplexity", F.when(F.col("n_grams") > 0, F.exp(-mean))).drop("row", "n_grams", "logs", "rare_logs")
    )


def quality_rules(
    documents: DataFrame, min_words: int = 20, max_repeat_pct: int = 30, width: float = 6.0, labels: DataFrame | None = None
) -> DataFrame:
    """Measures of every document and whether it is kept.

    A document fails the base rules with fewer than ``min_words`` words or with
    over ``max_repeat_pct`` percent of them in repeated runs of eight words.
    Of the others, those go whose perplexity lies more than ``width`` quartile
    distances of its logarithm below the lower or above the upper quartile of
    the documents of their language that the same model scores.  Copies count once for the quartiles, and their distance is
    taken as ``LEAST_STEP`` at least, so that texts much alike don't bar others.

    With ``labels`` (doc_id, quality 1 or 0) the models of a language learn from its good documents, if it has
    ``LEAST_GOOD``, so that what only low quality holds is unusual.  Labels also narrow each of the
    two limits, per language, to where they tell low quality from good best.

    Missing, empty and very short texts have no perplexity and fail by their
    word count; a missing language is a language of its own.  Repeated rows are
    measured each.  Only doc_id is carried on from the input's columns.
    """
    texts = documents.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), "text", F.xxhash64(F.col("lang").cast("string")).alias("model"), F.xxhash64("text").alias("text_hash")
    ).withColumn("half", F.pmod("text_hash", F.lit(2)))
    measured = stored(
        _perplexities(texts, labels)
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))),
        "measured-documents",
    )
    passed = measured.where(~F.col("base_failed"))
    usual = (
        passed.dropDuplicates(["model", "text_hash"])
        .groupBy("model", "half").agg(F.percentile_approx(F.log("perplexity"), [0.25, 0.75], 10_000).alias("q"))
        .withColumn("step", F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_STEP)))
    )
    below = above = F.lit(width)
    if labels is not None:
        usual = stored(usual, "usual-perplexity")
        usual = usual.join(_widths(passed, usual, labels, width), "model", "left")
        below, above = F.coalesce("below", below), F.coalesce("above", above)
    usual = usual.select(
        "model", "half",
        F.exp(F.col("q")[0] - below * F.col("step")).alias("lowest_usual"),
        F.exp(F.col("q")[1] + above * F.col("step")).alias("highest_usual"),
    )
    odd = (F.col("perplexity") < F.col("lowest_usual") * (1 - 1e-9)) | (F.col("perplexity") > F.col("highest_usual") * (1 + 1e-9))
    return (
        measured.join(F.broadcast(usual), ["model", "half"], "left").drop("model", "half", "text_hash")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
    )


_NONE: Held = (np.full(1, -1), np.zeros((2, 1)))

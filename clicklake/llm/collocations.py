"""Phrases whose words stand together more often than chance would have it.

Every task turns its texts into windows of up to five words and adds up equal
ones.  Sorted by prefix and added up again over all tasks, the windows that begin
with a phrase lie in one range, and its count is the sum over that range.  The
frequent phrases then form automata in which the parts of each are looked up.
Two words that seldom meet in their language are in no frequent phrase together,
so windows end between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm import text_arrays as ta
from clicklake.llm.count_automata import CountAutomaton, paths, prefix_ranges
from clicklake.llm.tables import stored, text_of

LONGEST = 5
#: Bits of the filters of frequent words and pairs that every task holds: 16 MB, however many there are.
FILTER_BITS = 27
#: Pairs of words that a task collects before it adds up equal ones.
PAIRS_AT_ONCE = 1 << 23
_PAGE = 15
#: Phrases looked up in the automaton that all tasks share, at most; the others are dealt into groups of about this size.
SHARED = 50_000

# Inside a phrase, words are set off by a tab.  So that phrases sort by their words, a tab has to come before all bytes
# of words: those below it stand as capital letters, which texts in small letters don't have.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[:9] = np.frombuffer(b"ABCDEFGHI", np.uint8)
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_LETTERS = ~_ENDS_PIECE
_LETTERS[[0x20, 0x09]] = False
_NOT_TAB = np.arange(256) != 0x09


def readable(phrase):
    """The words as they are in the texts, with spaces between them."""
    return F.replace(F.translate(phrase, "\tBCDEFGHI", " \1\2\3\4\5\6\7\10"), F.lit("A"), F.lit("\0"))


def _languages(rows: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The language of every row, and a hash of it that differs from that of a word."""
    lang = rows.column("lang").dictionary_encode()
    names = ta.Texts(rows, *_bytes_of(lang.dictionary))
    prefix = ta.prefix_hashes(names.data)
    return lang, ta.mixed(ta.span_hashes(prefix, names.offsets[:-1], names.offsets[1:]) + np.uint64(1))[lang.indices.to_numpy()]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    data = np.frombuffer(b"".join(t.as_py().encode() for t in texts), np.uint8)
    return data, np.cumsum([0, *(len(t.as_py().encode()) for t in texts)])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an array of strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of equal hashes."""
    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
    return first, n


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ta.Texts, ta.Words, pa.Array, np.ndarray]]:
    """Words of the texts, with the language of each and a hash of both."""
    for batch in batches:
        for texts in ta.chunks(batch):
            texts = texts._replace(data=_FOLD[texts.data])
            words = ta.words(texts, _LETTERS)
            lang, hashes = _languages(texts.rows)
            yield texts, words, lang, ta.mixed(words.hashes + hashes[words.text])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, words, lang, keys in _words(batches):
        first, n = _counted(keys)
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(words.text[first])).cast(pa.string()), _strings(texts.data, words.starts[first], words.ends[first]), pa.array(ta.signed(keys[first])), pa.array(n)],
            ["lang", "phrase", "key", "n"],
        )


def _listed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter holds; a few others pass too."""
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def _pairs(texts: ta.Texts, words: ta.Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next are in one piece, and a hash of both."""
    pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[texts.data])])
    together = (pieces[words.ends[:-1]] == pieces[words.starts[1:]]) & (words.text[:-1] == words.text[1:])
    return together, ta.mixed(keys[:-1] * np.uint64(3) + keys[1:])


def _count_pairs(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Counts of pairs of frequent words by 32 bits of their hash: pairs that share them have no less than their own count."""
    held: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int32)), pa.array(n.astype(np.int32))], ["key", "n"])

    for texts, words, _, keys in _words(batches):
        together, pairs = _pairs(texts, words, keys)
        known = _listed(frequent.value, keys)
        held.append(pairs[together & known[:-1] & known[1:]].astype(np.uint32))
        if sum(map(len, held)) > PAIRS_AT_ONCE:
            yield rows()
    if held:
        yield rows()


def _filter(counts: DataFrame, min_count: int) -> Broadcast:
    """Bits of the keys that occur ``min_count`` times."""
    bit = F.pmod(F.col("key").cast("long"), F.lit(1 << FILTER_BITS))
    pages = (
        counts.where(F.col("n") >= min_count).select(bit.alias("bit")).groupBy(F.shiftright("bit", _PAGE).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << _PAGE) - 1))).alias("bits"))
    )
    bits = np.zeros((1 << (FILTER_BITS - _PAGE), 1 << (_PAGE - 3)), np.uint8)
    for r in pages.collect():
        bits[r["page"]] = np.frombuffer(r["bits"], np.uint8)
    return counts.sparkSession.sparkContext.broadcast(bits.ravel())


def _count_windows(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Windows of two words or more, each as long as every two neighbours are a frequent pair in one piece."""
    for texts, words, lang, keys in _words(batches):
        together, pairs = _pairs(texts, words, keys)
        joined = np.zeros(len(keys), bool)
        joined[:-1] = together & _listed(frequent.value, pairs)
        last, going = np.arange(len(keys)), joined
        for k in range(1, LONGEST):
            last += going
            going = going & np.append(joined[k:], np.zeros(min(k, len(joined)), bool))
        starts = np.flatnonzero(joined)
        # The words again, with one tab between any two.
        sizes = words.ends - words.starts + 1
        new_ends = np.cumsum(sizes)
        at = np.arange(new_ends[-1] if len(sizes) else 0) + np.repeat(words.starts - new_ends + sizes, sizes)
        data = texts.data[np.minimum(at, len(texts.data) - 1)]
        data[new_ends - 1] = 0x09
        begin, end = (new_ends - sizes)[starts], new_ends[last[starts]] - 1
        _, hashes = _languages(texts.rows)
        first, n = _counted(ta.mixed(ta.span_hashes(ta.prefix_hashes(data), begin, end) + hashes[words.text[starts]]))
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(words.text[starts[first]])).cast(pa.string()), _strings(data, begin[first], end[first]), pa.array(n)], ["lang", "phrase", "n"]
        )


def _add_prefixes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Phrases that begin the sorted windows, with the sum over their range.

    Ranges that reach an end of the rows at hand may go on elsewhere; they are
    given whatever their sum."""
    for batch in batches:
        for windows in ta.chunks(batch, "phrase"):
            lang, hashes = _languages(windows.rows)
            labels, ends = paths(windows, _NOT_TAB, LONGEST)
            total = np.concatenate([[0], np.cumsum(windows.rows.column("n").to_numpy())])
            rows, until, sums = [], [], []
            for k, first in enumerate(prefix_ranges(np.column_stack([hashes, labels]))):
                if k < 2:
                    continue
                n = total[np.append(first[1:], len(labels))] - total[first]
                given = n >= min_count
                given[[0, -1]] = True
                given &= labels[first, k - 1] != 0
                rows.append(first[given])
                until.append(ends[first[given], k - 1])
                sums.append(n[given])
            rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(rows)).cast(pa.string()), _strings(windows.data, windows.offsets[rows], np.concatenate(until)), pa.array(np.concatenate(sums))],
                ["lang", "phrase", "n"],
            )


def _labels(rows: pa.RecordBatch, column: str) -> np.ndarray:
    """Path of every phrase, its language first."""
    parts = [(paths(texts, _NOT_TAB, LONGEST)[0], _languages(texts.rows)[1]) for texts in ta.chunks(rows, column)]
    return np.concatenate([np.column_stack([hashes, labels]) for labels, hashes in parts]) if parts else np.zeros((0, LONGEST + 1), np.uint64)


def _automaton(phrases: pa.Table) -> CountAutomaton:
    rows = phrases.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks().to_batches()
    return CountAutomaton(_labels(rows[0], "phrase"), rows[0]["n"].to_numpy()) if rows else CountAutomaton(np.zeros((0, LONGEST + 1), np.uint64), np.zeros(0))


def _look_up(phrases: pa.Table, asked: pa.Table) -> pa.Table:
    """Parts of phrases with their counts."""
    automaton = _automaton(phrases)
    counts = [automaton.counts(_labels(b, "part")) for b in asked.to_batches()]
    return asked.set_column(asked.schema.get_field_index("n"), "n", pa.chunked_array([pa.array(c) for c in counts], pa.int64()))


def _part_counts(frequent: DataFrame, n_words: int) -> DataFrame:
    """``left`` and ``right``: counts of both parts of every frequent phrase, for each place ``k`` to cut it at."""
    spark = frequent.sparkSession
    words = F.split("phrase", "\t")
    cuts = frequent.withColumn("words", words).where(F.size("words") > 1).select(
        "lang", "phrase", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    )
    asked = stored(cuts.select("lang", "phrase", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("first"), F.array_join(F.slice("words", F.lit(1), F.col("k")), "\t").alias("part")),
        F.struct(F.lit(False).alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), "\t").alias("part")),
    ))).withColumn("n", F.lit(0).cast("long")), "phrase-parts")
    # A part can be asked for as often as it occurs.  Those that occur this often are few enough to be held by all tasks.
    common = LONGEST * n_words // SHARED
    shared = spark.sparkContext.broadcast(_automaton(frequent.where(F.col("n") > common).select("lang", "phrase", "n").toArrow()))

    def look_up_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.set_column(b.schema.get_field_index("n"), "n", pa.array(shared.value.counts(_labels(b, "part"))))

    schema = "lang string, phrase string, k int, first boolean, part string, n long"
    known = stored(asked.mapInArrow(look_up_common, schema), "common-parts")
    group = F.pmod(F.xxhash64("lang", F.col("part")), F.lit(1 + frequent.count() // SHARED))
    rest = (
        frequent.where(F.col("n") <= common).select("lang", "phrase", "n").groupBy(F.pmod(F.xxhash64("lang", "phrase"), F.lit(1 + frequent.count() // SHARED)))
        .cogroup(known.where("n = 0").groupBy(group)).applyInArrow(_look_up, schema)
    )
    return known.where("n > 0").union(rest).groupBy("lang", "phrase", "k").agg(
        F.max(F.when(F.col("first"), F.col("n"))).alias("left"), F.max(F.when(~F.col("first"), F.col("n"))).alias("right")
    )


def collocations(documents: DataFrame, min_count: int = 100, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words for every language, by how much more often their parts meet than by chance.

    A text is cut into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs, A to Z in small letters.  A phrase that stands ``a`` times
    (overlaps included) among the ``n`` words of its language, and whose parts
    stand ``l`` and ``r`` times, scores ``1000 * a * n / (l * r)``, rounded down; the
    place to cut it at is that with the lowest score, the first of equal ones.  A
    phrase is left out if it stands within a longer one in ``covered_percent`` of
    its places or more.  Ranks go by score, then ``a``, then the phrase by its bytes.
    Missing texts are empty; rows without a language count for ``und``.
    """
    texts = documents.select(F.coalesce(documents["lang"].cast("string"), F.lit("und")).alias("lang"), text_of(documents).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    listed = _filter(words, min_count)
    pairs = _filter(texts.mapInArrow(lambda b: _count_pairs(b, listed), "key int, n int").groupBy("key").agg(F.sum("n").alias("n")), min_count)
    counted = "lang string, phrase string, n long"
    phrases = (
        texts.mapInArrow(lambda b: _count_windows(b, pairs), counted)
        .repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
        .mapInArrow(lambda b: _add_prefixes(b, min_count), counted)
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )
    frequent = stored(words.where(F.col("n") >= min_count).select("lang", "phrase", "n").union(phrases), "frequent-phrases")
    parts = _part_counts(frequent, words.agg(F.sum("n")).first()[0] or 0)
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) div (cast(left as decimal(19,0)) * cast(right as decimal(19,0)))")
    candidates = frequent.withColumnRenamed("n", "a")
    cut = (
        candidates.join(parts, ["lang", "phrase"]).join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "left", "right")).alias("cut"))
    )
    words_of = F.split("phrase", "\t")
    within = candidates.withColumn("words", words_of).where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), F.size("words") - 1), "\t"), F.array_join(F.slice("words", F.lit(2), F.size("words")), "\t")
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = cut.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        own.select("lang", readable(F.col("phrase")).alias("phrase"), "a", F.col("cut.left").alias("l"), F.col("cut.right").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )

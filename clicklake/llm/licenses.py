"""Licence notices, found through rare words at matching positions.

Each notice template is indexed by its rarest words and their places.  A file's
rarest licence words are looked up there; words that stand as far apart in the
file as in a template vote for the same starting place.  A place with enough
votes gets the template's label if a mandatory phrase of it stands in the file.
"""

from __future__ import annotations

import string
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.tables import local, stored, text_of

#: Words of ASCII letters and digits and of all other scripts, in lower-cased text.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]++"
#: Phrases that are a licence's name, and its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, opening words of the notice, and the phrase that must stand in the file.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Words too common to tell a notice; they only count inside phrases.
COMMON = set("a an and any are by for free in is of on or the this to under use with without work 0 2 3 4".split())


def _holds_one_of(listed: list[str]) -> str:
    """Pattern for one of the words, grouped by first letter so that most places fail at once."""
    letters = r"0-9A-Za-z\x{80}-\x{10FFFF}"
    groups = [f"{a}(?:{'|'.join(w[1:] for w in listed if w[0] == a)})" for a in sorted({w[0] for w in listed})]
    return f"(?i)(?<![{letters}])(?:{'|'.join(groups)})(?![{letters}])"


def _starts(word: str, before: int = 0) -> Column:
    """Places of a word in the column ``places``, less ``before``."""
    return F.transform(F.filter("places", lambda p: p["word"] == word), lambda p: p["at"] - before)


def _stands(phrase: str) -> Column:
    """Places where the words of a phrase follow one another."""
    return reduce(F.array_intersect, [_starts(w, i) for i, w in enumerate(phrase.split())])


def _named(name: str, label: str) -> Column:
    return F.transform(_stands(name), lambda at: F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))


def find_licenses(documents: DataFrame, rare_words: int = 4, min_votes: int = 2, file_words: int = 64) -> DataFrame:
    """Licence labels of every document.

    ``n_names`` counts the places where one of ``NAMES`` stands, ``first_word``
    and ``last_word`` are the outermost of them.  ``score`` is 1 for a named
    licence, else the best share of a template's rare words that agree on a
    place, 0 without a label.  A missing or empty text has no words and no
    label; each row is a document of its own.  Only doc_id is carried on.
    """
    spark = documents.sparkSession
    listed = sorted({w for _, notice, phrase in TEMPLATES for w in f"{notice} {phrase}".split()} | {w for n in NAMES for w in n.split()})
    telling = [w for w in listed if w not in COMMON]
    text = text_of(documents)
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.when(text.rlike(_holds_one_of(telling)), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))
    at = F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    places = F.coalesce(F.filter(at, lambda p: p["word"].isin(listed)), F.array().cast("array<struct<at:int,word:string>>"))
    n_words = F.regexp_count(text, F.lit(WORD.replace("a-z", "A-Za-z"))).cast("long")
    held = stored(
        documents.select("doc_id", F.monotonically_increasing_id().alias("row"), n_words.alias("n_words"), places.alias("places")), "licence-words"
    )
    distinct = F.array_distinct(F.transform("places", lambda p: p["word"]))
    # One count for each word of the templates.  Every document with a telling word is held, so theirs are exact.
    found_in = dict.fromkeys(listed, 0) | {r["word"]: r["n"] for r in held.select(F.explode(distinct).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(listed, key=lambda w: (found_in[w], w)))}
    postings = []
    for t, (label, notice, _) in enumerate(TEMPLATES):
        own = notice.split()
        rarest = sorted(set(own) - COMMON, key=rank.get)[:rare_words]
        postings += [(w, t, label, i) for i, w in enumerate(own) if w in rarest]
    index = local(spark, postings, pa.schema([("word", pa.string()), ("template", pa.int32()), ("label", pa.string()), ("place", pa.int32())]))
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])

    phrase = F.array(*[F.size(_stands(p)) > 0 for _, _, p in TEMPLATES])
    candidates = held.where(F.size("places") >= min_votes).withColumn("phrases", phrase).where(F.exists("phrases", lambda p: p))
    rarest = F.transform(F.slice(F.array_sort(F.transform(distinct, lambda w: F.struct(ranks[w].alias("rank"), w.alias("word")))), 1, file_words), lambda r: r["word"])
    votes = (
        candidates.select("row", "phrases", F.explode(F.filter("places", lambda p: F.array_contains(rarest, p["word"]) & p["word"].isin(telling))).alias("p"))
        .select("row", "phrases", F.col("p.at").alias("at"), F.col("p.word").alias("word"))
        .join(F.broadcast(index), "word").where(F.col("phrases")[F.col("template")])
        .groupBy("row", "template", "label", (F.col("at") - F.col("place")).alias("start")).agg(F.count("*").alias("votes"))
        .where(F.col("votes") >= min_votes)
    )
    by_votes = votes.groupBy("row").agg(F.collect_set("label").alias("voted"), F.max(F.least(F.lit(1.0), F.col("votes") / rare_words)).alias("votes"))
    named = F.concat(*[_named(*n) for n in NAMES.items()])
    n = F.size("named")
    base = F.array_sort(F.array_distinct(F.transform("named", lambda x: x["label"])))
    every = F.array_sort(F.array_union(base, F.coalesce("voted", F.array().cast("array<string>"))))
    return (
        held.withColumn("named", named).drop("places").join(by_votes, "row", "left")
        .select(
            "doc_id", "n_words", n.cast("long").alias("n_names"),
            F.array_min(F.transform("named", lambda x: x["at"])).alias("first_word"), F.array_max(F.transform("named", lambda x: x["at"])).alias("last_word"),
            F.array_join(base, ",").alias("named_labels"), F.array_join(every, ",").alias("labels"),
            F.when(n > 0, 1.0).otherwise(F.coalesce("votes", F.lit(0.0))).alias("score"),
        )
    )

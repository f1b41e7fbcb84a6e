"""Licence notices in files, found by their rarest words and the places of those words.

Notices that the library knows are templates, kept as postings: for each word, the
templates and places that hold it. One pass over the corpus counts in how many
files each of those words stands. Every template is anchored at the word of highest
inverse document frequency in its mandatory phrase, without which it can't match. A
file looks up the anchors that it has; each posting of one proposes a template and the
place where it would begin. A proposal counts if enough of the template's words stand
where they should and its mandatory phrase stands there word by word. No word is too
common to be an anchor, and no file has too many. Exact phrases given by the caller
are searched for besides.

Built-in expressions do all the work in rows, without a shuffle of texts. The
templates are part of the program, so that the literals made from them are small.
Null texts have no words, repeated rows get equal results, and extra columns pass
through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.expressions import let, or_empty, temp

#: Characters between words: ASCII other than letters and digits.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

#: Exact phrases, with the licence that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence, notice in lower case without punctuation, phrase that must stand in it.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
     "either version 2 of the license", "free software foundation either version 2 of the license"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
     "either version 3 of the license", "free software foundation either version 3 of the license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "copy modify and or distribute this software for any purpose"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)

KELVIN = "K"  # the one character outside ASCII whose small form is a letter of ASCII


def lower_words(text: Column) -> Column:
    """Words in lower case, where only A-Z turn into ASCII letters."""
    small = F.lower(F.replace(or_empty(text), F.lit(KELVIN), F.lit("�")))
    return F.array_remove(F.split(small, BETWEEN), "")


def literal(words: str) -> Column:
    return F.array(*[F.lit(w) for w in words.split()])


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places (from 0) where the words of ``phrase`` stand one after the other."""
    parts = phrase.split()
    rarest = max(parts, key=len)
    first = F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
    there = F.filter(first, lambda i: F.slice(words, i + 1, len(parts)) == literal(phrase))
    return F.when(F.array_contains(words, rarest), there).otherwise(F.expr("cast(array() as array<int>)"))


def document_frequencies(words: DataFrame, column: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` stands; bounded by that vocabulary."""
    held = F.array_intersect(F.col(column), F.array(*[F.lit(w) for w in vocabulary]))
    return dict(words.select(F.explode(held).alias("w")).groupBy("w").count().collect())


def template_matches(words: Column, weights: Mapping[str, float], templates, min_share: float) -> Column:
    """(template, start, share) of each notice that the words hold."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for t, (_, notice, phrase) in enumerate(templates):
        anchor = max(phrase.split(), key=lambda w: (weights[w], len(w), w))
        place = notice[:notice.index(phrase)].count(" ") + phrase.split().index(anchor)
        postings.setdefault(anchor, []).append((t, place))
    rare = F.array(*[F.lit(w) for w in postings])
    index = F.create_map(*[x for w, places in postings.items() for x in (F.lit(w), F.array(*[
        F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t, p in places]))])
    notices = F.array(*[literal(n) for _, n, _ in templates])
    phrases = F.array(*[literal(k) for _, _, k in templates])
    phrase_at = F.array(*[F.lit(n[:n.index(k)].count(" ")) for _, n, k in templates])

    def check(proposal: Column) -> Column:
        t, start = proposal["t"], proposal["start"]
        notice = notices[t]
        here = F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(notice) + F.least(start, F.lit(0)))
        skipped = F.slice(notice, 1 - F.least(start, F.lit(0)), F.size(notice))
        same = F.size(F.filter(F.zip_with(here, skipped, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x))
        key = F.slice(words, F.greatest(start + phrase_at[t], F.lit(0)) + 1, F.size(phrases[t]))
        share = F.when(key == phrases[t], same / F.size(notice)).otherwise(0.0)
        return F.struct(t.alias("template"), start.alias("start"), share.alias("share"))

    def propose(anchors: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(
            F.array_contains(anchors, w), F.struct(w.alias("w"), i.alias("i")))), lambda x: x.isNotNull())
        return F.array_distinct(F.flatten(F.transform(places, lambda x: F.transform(
            F.element_at(index, x["w"]), lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["p"]).alias("start"))))))

    nothing = F.expr("cast(array() as array<struct<template:int,start:int,share:double>>)")
    found = let(F.array_intersect(rare, words), lambda anchors: F.when(
        F.size(anchors) > 0, F.filter(F.transform(propose(anchors), check), lambda m: m["share"] >= min_share)))
    return F.coalesce(found, nothing)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates=TEMPLATES, min_share: float = 0.6) -> DataFrame:
    """Adds the licences that each file names.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number
    of places of the exact phrases, smallest and largest of them, or null);
    ``base_labels`` (array) from those phrases; ``notices``, an array of (template,
    start, share of its words in place); ``labels`` (array) from both; ``score``,
    1 for an exact phrase, else the largest share, or 0.
    """
    column = temp("words")
    out = docs.withColumn(column, lower_words(F.col(text)))
    vocabulary = sorted({w for _, notice, _ in templates for w in notice.split()})
    found = document_frequencies(docs.select(lower_words(F.col(text)).alias("w")), "w", vocabulary)
    total = max(1, docs.count())
    weights = {w: 1 - found.get(w, 0) / total for w in vocabulary}
    words = F.col(column)
    base = [phrase_starts(words, p) for p in phrases]
    out = out.withColumns({temp(f"base{i}"): b for i, b in enumerate(base)} | {
        "notices": template_matches(words, weights, templates, min_share),
        "n_words": F.size(words).cast("long")})
    starts = F.concat(*[F.col(temp(f"base{i}")) for i in range(len(phrases))])
    names = F.array(*[F.when(F.size(temp(f"base{i}")) > 0, F.lit(label)) for i, label in enumerate(phrases.values())])
    labels = F.array(*[F.lit(label) for label, _, _ in templates])
    out = out.withColumns({
        "n_base": F.size(starts).cast("long"),
        "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"),
        "base_labels": F.sort_array(F.array_distinct(F.filter(names, lambda x: x.isNotNull()))),
    })
    out = out.withColumns({
        "labels": F.sort_array(F.array_distinct(F.concat("base_labels", F.transform(
            "notices", lambda m: labels[m["template"]])))),
        "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0))),
    })
    return out.drop(*[c for c in out.columns if c.startswith(temp(""))])

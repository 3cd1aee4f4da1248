"""Licences named or quoted in texts.

Two kinds of evidence are looked for in every whole text:

* the phrases of ``PHRASES``: their words stand one after another;
* the notices of ``NOTICES``, found by a positional index of rare words. The
  documents that hold each notice word are counted over the corpus. The index
  keeps, for every notice, its rarest words with their positions. A text looks up
  the indexed words it holds; postings of one notice that agree on where the notice
  would start (within ``SLACK`` words, so small edits pass) make a candidate, which
  stands if all key phrases of the notice occur there.

Words are runs of letters, digits and characters beyond ASCII; only A-Z are
lower-cased. Each text is searched inside its own row with built-in functions, so
nothing but the counts of notice words is shuffled. The index holds at most
``ANCHORS`` words a notice, whatever the corpus.

A null text has no words and no labels. Rows with null or repeated ids are judged
each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# phrase: label
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label: the words of the notice, and the key phrases that a copy must hold
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", ["apache license version 2"]),
    "apache-2.0-header": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at", ["except in compliance with the license"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ["source and binary forms", "conditions are met"]),
    "cc-by-4.0": ("this work is licensed under a creative commons attribution 4 0 international license",
                  ["creative commons attribution 4"]),
    "cc-by-nc": ("licensed under cc by nc 4 0", ["cc by nc"]),
    "cc-by-sa": ("licensed under cc by sa 4 0", ["cc by sa"]),
    "gpl-3.0": ("licensed under the gnu general public license version 3", ["public license version 3"]),
    "gpl-notice": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation", ["redistribute it and or modify it"]),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee"]),
    "mit-notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction", ["granted free of charge"]),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                ["mozilla public license"]),
}

ANCHORS, SLACK = 8, 6
PHRASE_SCORE = 0.5
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text in order. Of all characters beyond ASCII, only the Kelvin sign
    would become an ASCII letter when lower-cased, so it is put out of the way."""
    low = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(low, _GAP), "")


def word_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Documents that hold each word of ``vocabulary``, from a column ``words``."""
    held = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    return dict(words.select(F.explode(held).alias("word")).groupBy("word").count().collect())


def rare_word_index(notices: dict, frequency: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Postings (notice, position) of every notice's ``ANCHORS`` rarest words."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (notice, _) in enumerate(notices.values()):
        places = list(enumerate(notice.split()))
        for at, word in sorted(places, key=lambda p: (frequency.get(p[1], 0), p[0]))[:ANCHORS]:
            index.setdefault(word, []).append((number, at))
    return index


def _starting(phrase: str, at: Column) -> Column:
    """Do the words of the phrase stand at this place of ``words``?"""
    found = F.lit(True)
    for step, word in enumerate(phrase.split()):
        found = found & (F.get("words", at + step) == word)
    return F.coalesce(found, F.lit(False))


def _places(vocabulary: list[str]) -> Column:
    return F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), i)))


def _notice_hits(notices: dict, index: dict[str, list[tuple[int, int]]]) -> Column:
    """``(notice, start, at)`` of every indexed word in the text, sorted: the notice it
    belongs to, where that notice would start, and the word's position in it."""
    postings = F.create_map(*[part for word, found in index.items() for part in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in found]))])
    return F.array_sort(F.flatten(F.transform("rare", lambda i: F.transform(
        F.element_at(postings, F.get("words", i)),
        lambda p: F.struct(p.notice.alias("notice"), (i - p.at).alias("start"), p.at.alias("at"))))))


def _candidates(notices: dict) -> Column:
    """Notice, start and share of its indexed words, where at least half of them agree on the start."""
    sizes = [min(ANCHORS, len(notice.split())) for notice, _ in notices.values()]
    size = F.array(*map(F.lit, sizes))
    most = ANCHORS * (SLACK + 1)  # hits of one notice whose starts lie this close together

    def agreeing(hit: Column, i: Column) -> Column:
        near = F.filter(F.slice("hits", i + 1, most), lambda h: (h.notice == hit.notice) & (h.start <= hit.start + SLACK))
        share = F.size(F.array_distinct(F.transform(near, lambda h: h.at))) / F.get(size, hit.notice)
        return F.struct(hit.notice.alias("notice"), hit.start.alias("start"), share.alias("share"))

    return F.filter(F.transform("hits", agreeing), lambda c: c.share >= 0.5)


def _verified(notices: dict) -> Column:
    """Candidates whose stretch of the text holds all key phrases of their notice."""
    def holds(c: Column) -> Column:
        verdict = F.lit(False)
        for number, (notice, keys) in enumerate(notices.values()):
            first = F.greatest(c.start - SLACK, F.lit(0))
            end = c.start + len(notice.split()) + 2 * SLACK
            stretch = F.concat(F.lit(" "), F.array_join(F.slice("words", first + 1, F.greatest(end - first, F.lit(0))), " "), F.lit(" "))
            all_held = F.lit(True)
            for key in keys:
                all_held = all_held & F.contains(stretch, F.lit(f" {key} "))
            verdict = F.when(c.notice == number, all_held).otherwise(verdict)
        return verdict

    return F.filter("candidates", holds)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """For every row: ``doc_id``; ``n_words``; ``phrases``, the place (in words, from 0)
    and label of every phrase; ``notices``, the label, start and share of matched index
    words of every notice; ``score``, the largest share, at least ``PHRASE_SCORE`` where a
    phrase was found, 0 where nothing was."""
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    vocabulary = sorted({word for notice, _ in notices.values() for word in notice.split()})
    index = rare_word_index(notices, word_frequencies(texts, vocabulary))
    heads = sorted({phrase.split()[0] for phrase in phrases})
    label = F.lit(None).cast("string")

    def labelled(i: Column) -> Column:
        found = label
        for phrase, name in phrases.items():
            found = F.when(_starting(phrase, i), name).otherwise(found)
        return F.struct(i.alias("at"), found.alias("label"))

    names = F.array(*map(F.lit, notices))
    return (texts
            .withColumn("places", _places(sorted({*heads, *index})))
            .withColumn("phrases", F.filter(F.transform("places", labelled), lambda p: p.label.isNotNull()))
            .withColumn("rare", F.filter("places", lambda i: F.get("words", i).isin(list(index))))
            .withColumn("hits", _notice_hits(notices, index))
            .withColumn("candidates", _candidates(notices))
            .withColumn("found", _verified(notices))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "phrases",
                    F.transform("found", lambda c: F.struct(F.get(names, c.notice).alias("label"), c.start.alias("start"),
                                                            c.share.alias("share"))).alias("notices"),
                    F.greatest(F.when(F.size("phrases") > 0, PHRASE_SCORE).otherwise(0.0),
                               F.coalesce(F.array_max(F.transform("found", lambda c: c.share)), F.lit(0.0))).alias("score")))

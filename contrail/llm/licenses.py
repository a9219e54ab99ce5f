"""License notices in texts, by an exact set-similarity join with templates.

A text block is a window of as many words as the template has.  It matches if
it holds a large enough part of the template's words.  Words are ordered by how
rare they are in the whole corpus, so a matching block must hold one of the
first few words of the template in that order (the prefix filter), a text
shorter than the needed overlap has no match (the length filter), and only
windows around the place of such a word are compared (the positional filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import ascii_lower, whole_text, words_of
from contrail.sources.tables import read_table

#: Letters and digits, and any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words must stand in this order, without gaps.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices of which most words must stand together, in any order: the usual opening
#: words, and the standard notices that the licenses ask to be put into source files.
NOTICES = {
    "apache-header": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    "apache-notice": "licensed under the apache license version 2 0",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification",
    "bsd-terms": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met redistributions of source code must retain the above copyright notice "
        "this list of conditions and the following disclaimer"),
    "cc-notice": "licensed under a creative commons attribution license",
    "gpl-header": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation either version 3 of the license or at your "
        "option any later version"),
    "gpl-notice": "this work is licensed under the gnu general public license",
    "isc-terms": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"),
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-terms": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    "mpl-header": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
        "not distributed with this file you can obtain one at http mozilla org mpl 2 0"),
}


def _words(text: str | Column = "text") -> Column:
    return words_of(ascii_lower(whole_text(text)), WORD)


def _rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often the corpus has each word of the templates."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    rows = docs.select(_words().alias("_w")).where(F.arrays_overlap("_w", known))
    found = (rows.select(F.explode(F.filter("_w", lambda w: w.isin(vocabulary))).alias("word"))
             .groupBy("word").count().collect())
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in found}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, percent: int = 80) -> DataFrame:
    """``(doc_id, n_words, matches)`` of every document.

    ``matches`` holds ``(label, start, overlap, phrase)`` for each matching
    block: its first word from 0, the part of the template that it holds, and
    whether the template is a phrase.  A block of a notice needs ``percent`` of
    the notice's different words.  Words are lower-cased in A-Z.  A null or
    empty text has no words and no matches.  Other columns are ignored.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = [(label, text.split(), 100) for label, text in phrases.items()]
    templates += [(label, text.split(), percent) for label, text in notices.items()]
    counts = _rarity(docs, sorted({w for _, words, _ in templates for w in words}))
    index = []
    for label, words, share in templates:
        rare = sorted(set(words), key=lambda w: (counts[w], w))
        need = -(-len(rare) * share // 100)
        index += [(word, label, words, need, share == 100 and label in phrases)
                  for word in rare[:len(rare) - need + 1]]
    prefixes = sorted({row[0] for row in index})
    # The longest template that each of these words can announce, and the fewest words that can match it.
    widths = {word: max(len(row[2]) for row in index if row[0] == word) for word in prefixes}
    width_of = F.create_map(*[F.lit(x) for item in widths.items() for x in item])
    shortest = min(row[3] for row in index)
    table = docs.sparkSession.createDataFrame(
        index, "word string, label string, template array<string>, need int, phrase boolean")

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), _words().alias("_w"))
    rows = rows.withColumn("_hit", (F.size("_w") >= shortest)
                           & F.arrays_overlap("_w", F.array(*[F.lit(p) for p in prefixes])))
    places = F.filter(F.sequence(F.lit(0), F.size("_w") - 1), lambda i: F.get("_w", i).isin(prefixes))

    def around(i: Column) -> Column:
        width = F.element_at(width_of, F.get("_w", i))
        first = F.greatest(i - width + 1, F.lit(0))
        return F.struct(F.get("_w", i).alias("word"), i.alias("at"), first.alias("first"),
                        F.slice("_w", first + 1, i - first + width).alias("near"))

    rows = rows.select("doc_id", "_row", F.size("_w").cast("long").alias("n_words"),
                       F.explode_outer(F.when(F.col("_hit"), F.transform(places, around))).alias("_c"))
    rows = rows.join(F.broadcast(table), (F.col("_c.word") == F.col("word")) & (F.col("n_words") >= F.col("need")), "left")
    length, at = F.size("template"), F.col("_c.at") - F.col("_c.first")
    starts = F.sequence(F.greatest(at - length + 1, F.lit(0)), at)

    def block(s: Column) -> Column:
        own = F.slice("_c.near", s + 1, F.size("template"))
        held = F.size(F.array_intersect(own, F.col("template")))
        fits = F.when(F.col("phrase"), own == F.col("template")).otherwise(held >= F.col("need"))
        return F.when(fits, F.struct(
            F.col("label"), (F.col("_c.first") + s).cast("long").alias("start"),
            (held / F.size(F.array_distinct("template"))).alias("overlap"), F.col("phrase")))

    found = F.when(F.col("word").isNotNull(), F.filter(F.transform(starts, block), lambda b: b.isNotNull()))
    return (rows.select("doc_id", "_row", "n_words", found.alias("_m"))
            .groupBy("_row", "doc_id", "n_words")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_m")))).alias("matches"))
            .drop("_row"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of all documents, with the places of the plain phrases."""
    found = scan_licenses(read_table(spark, tables, "documents"))
    base = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    rows = found.withColumn("_base", base)
    return rows.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.start").alias("first_word"), F.array_max("_base.start").alias("last_word"),
        labels(F.col("_base")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.overlap"), F.lit(0.0)).alias("score"))

"""Finding licence notices in documents by set similarity.

A text block is a line, or any run of words a quarter longer than a template,
as notices often wrap over several lines.  A notice is found where a block holds
at least four fifths of the distinct words of one of its templates.  The join is
exact: the templates' words are ordered from the rarest to the most frequent over
all blocks, and a block that holds enough of a template must hold one of its
first few, rare words; only such blocks are compared in full.  Runs of words are
looked at only in documents that hold enough of a template as a whole.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import broadcast_small, written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
"""Words that settle a licence wherever they stand one after another."""

TEMPLATES = [
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction", "granted"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "redistribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", "gnu general"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
     "creative commons noncommercial"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
]
"""Usual licence notices, as their publishers word them, and the words that no other licence's notice has."""


def _words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after another."""
    at = lambda i: [F.get(words, i + k) == w for k, w in enumerate(phrase)]

    def starts(i: Column) -> Column:
        first, *rest = at(i)
        for x in rest:
            first = first & x
        return F.coalesce(first, F.lit(False))

    found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), starts)
    return F.when(F.array_contains(words, phrase[-1]) & F.array_contains(words, phrase[0]), found).otherwise(
        F.array().cast("array<int>"))


def matching_templates(blocks: DataFrame, templates: list[tuple[str, str, str]], least_share: float) -> DataFrame:
    """Blocks joined with the templates they hold.

    ``blocks`` has ``id`` and ``found``, the template words in the block, each
    once.  Returns ``id``, ``label``, ``share``, and the template's distinct
    ``words``, those it ``must`` have, how many are ``needed``, and its ``length`` in words.
    """
    sets = [(label, list(dict.fromkeys(_words(text))), must.split(), len(_words(text))) for label, text, must in templates]
    counts = {w: n for w, n in blocks.select(F.explode("found").alias("w")).groupBy("w").count().collect()}
    by_count = lambda words: sorted(words, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for label, words, must, length in sets:
        words = by_count(words)
        needed = math.ceil(least_share * len(words) - 1e-9)
        prefixes += [F.struct(F.lit(w).alias("word"), F.lit(i).alias("place"), F.lit(needed).alias("needed"),
                              F.lit(label).alias("label"), F.lit(length).alias("length"),
                              F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, must)).alias("must"))
                     for i, w in enumerate(words[: len(words) - needed + 1])]
    rare = blocks.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    everything = F.array(*map(F.lit, by_count({w for _, words, _, _ in sets for w in words})))
    posted = blocks.select("id", F.array_intersect(everything, "found").alias("found")).select(
        "id", "found", F.posexplode("found").alias("at", "word"))
    # With this as the first word they share, no more can match than come from here on, on either side.
    most = F.least(F.size("words") - F.col("place"), F.size("found") - F.col("at"))
    overlap = F.size(F.array_intersect("found", "words"))
    return (posted.join(F.broadcast(rare), "word")
            .where((most >= F.col("needed")) & (overlap >= F.col("needed")))
            .where(F.size(F.array_intersect("must", "found")) == F.size("must"))
            .select("id", "label", (overlap / F.size("words")).alias("share"), "words", "must", "needed", "length"))


def _most_in_a_run(words: Column, wanted: Column, must: Column, length: Column) -> Column:
    """The most distinct ``wanted`` words in any run of ``length`` words that has all those it ``must`` have."""
    spots = F.filter(F.transform(words, lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
                     lambda x: F.array_contains(wanted, x["word"]))

    def in_run(all_spots: Column, first: Column, i: Column) -> Column:
        near = F.filter(F.slice(all_spots, i + 1, length), lambda x: x["at"] < first["at"] + length)
        near = F.array(F.array_distinct(F.transform(near, lambda x: x["word"])))
        return F.transform(near, lambda x: F.when(F.size(F.array_intersect(must, x)) == F.size(must), F.size(x)).otherwise(0))[0]

    # The outer array of one keeps the spots from being found again for each run.
    return F.transform(F.array(spots), lambda s: F.array_max(F.transform(s, lambda x, i: in_run(s, x, i))))[0]


def license_notices(docs: DataFrame, least_share: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Licences named in each document.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    the settled phrases), ``first_word`` and ``last_word`` (the first and last
    such place, counted in words from 0, else null), ``base_labels`` and
    ``labels`` (those of the phrases, and with those of the templates; distinct,
    sorted, joined by commas) and ``score``, the largest share of a template's
    words in one line or run of words, 1 where a phrase stands.

    Only A-Z are lower-cased.  A null or empty text has no words and no
    labels.  Ids must be unique: rows with equal ids share their template labels.
    An empty table gives an empty result.  Other columns are not returned, so
    their names cannot clash.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(docs[text_column], F.lit("")), upper, upper.lower())
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, t, _ in TEMPLATES for w in _words(t)})])
    texts = docs.select(docs[id_column].alias("id"), F.transform(
        F.split(lowered, "\n"), lambda x: F.array_remove(F.split(x, SEPARATORS), "")).alias("lines"))
    texts = texts.select("id", "lines", F.flatten("lines").alias("words"))
    rows = texts.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.transform("lines", lambda x: F.array_intersect(x, vocabulary)).alias("blocks"),
        *[_places(F.col("words"), phrase.split()).alias(f"at_{i}") for i, phrase in enumerate(PHRASES)])
    rows = written(rows, "license-words")

    blocks = rows.select("id", F.explode("blocks").alias("found")).where(F.size("found") > 0)
    in_lines = matching_templates(blocks, TEMPLATES, least_share).select("id", "label", "share")
    whole = rows.select("id", F.array_distinct(F.flatten("blocks")).alias("found")).where(F.size("found") > 0)
    likely = written(matching_templates(whole, TEMPLATES, least_share).drop("share").distinct(), "license-candidates")
    most = _most_in_a_run(F.col("words"), F.col("wanted"), F.col("must"), F.ceil(1.25 * F.col("length")).cast("int"))
    in_runs = (texts.select("id", "words").join(broadcast_small(likely.withColumnRenamed("words", "wanted"), likely.count()), "id")
               .select("id", "label", "needed", most.alias("most"), F.size("wanted").alias("size"))
               .where(F.col("most") >= F.col("needed")).select("id", "label", (F.col("most") / F.col("size")).alias("share")))
    matches = (in_lines.union(in_runs).groupBy("id")
               .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    places = F.sort_array(F.concat(*[F.col(f"at_{i}") for i in range(len(PHRASES))]))
    base = F.filter(F.array(*[F.when(F.size(f"at_{i}") > 0, label) for i, label in enumerate(PHRASES.values())]),
                    lambda x: x.isNotNull())
    labels = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    text = lambda x: F.array_join(F.sort_array(x), ",")
    return (rows.withColumn("places", places).withColumn("base", base).join(matches, "id", "left").select(
        F.col("id").alias(id_column), "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.get("places", F.size("places") - 1).cast("long").alias("last_word"),
        text(F.array_distinct("base")).alias("base_labels"), text(labels).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))

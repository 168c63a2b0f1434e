"""The text operators against direct computations on small invented tables.

``ODD`` holds null, empty and repeated texts, ties and unusual characters; all texts
here are made up.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from namewatch.llm import bpe, token_counts
from namewatch.llm.components import connected_components
from namewatch.llm.decontaminate import benchmark_leaks
from namewatch.llm.hilbert import hilbert_index, hilbert_shards
from namewatch.llm.licenses import license_notices
from namewatch.llm.near_duplicates import near_duplicate_groups
from namewatch.llm.quality_neighbours import score_quality
from namewatch.llm.quality_rules import filter_by_rules
from namewatch.llm.repeated_lines import drop_repeated_lines
from namewatch.llm.toxicity import score_toxicity

ODD = [None, "", " \n\t ", "one", "two words", "É é İ ß \x0b x", "a a a a a a a", "a\r\nb\r\n\r\nb", "Σ ΣΑΣ", "😀" * 50,
       "same text twice in the table", "same text twice in the table", "x" * 3000, "<|endoftext|> it's 12"]


def _texts(n: int = 120) -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(300)]
    out = list(ODD)
    for _ in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        out.append(" ".join(words))
        if rng.random() < 0.5:  # a near-copy
            for i in rng.sample(range(len(words)), len(words) // 40):
                words[i] = "changed"
            out.append(" ".join(words).replace(" ", "\n", 2))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), "other", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, id string, shard int").cache()


def _all(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def _empty(docs):
    return docs.limit(0)


def test_hilbert_neighbours_are_neighbours(spark):
    cells = spark.range(16 * 16).select((F.col("id") % 16).alias("x"), F.floor(F.col("id") / 16).alias("y"))
    path = cells.select("x", "y", hilbert_index([F.col("x"), F.col("y")], 4).alias("h")).orderBy("h").collect()
    assert [r.h for r in path] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs):
    rows = hilbert_shards(docs, 7, ["source", "lang", "n_chars"]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(x) for x in slots.values()]
    assert len(rows) == docs.count() and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert hilbert_shards(_empty(docs), 7, ["source", "n_chars"]).count() == 0


def test_rule_counts(docs):
    texts = _all(docs)
    for r in filter_by_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert filter_by_rules(_empty(docs)).count() == 0


def test_benchmark_items_inside_documents(spark, docs):
    texts = _all(docs)
    long = max(texts.values(), key=lambda t: len(t.split()))
    items = [(1, " ".join(long.split()[20:50])), (2, "not in any document of this table at all"), (3, "short"), (4, None)]
    shingles = lambda t: {tuple(t.lower().split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    want = {(d, i) for d, t in texts.items() for i, x in items if x and shingles(x)
            and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, table).collect()} == want and want
    assert benchmark_leaks(docs, table.limit(0)).count() == benchmark_leaks(_empty(docs), table).count() == 0


def test_benchmark_items_below_a_shingle(spark):
    docs = spark.createDataFrame([(1, "What is  it\nnow"), (2, "now what is it now and then"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "what is it now"), (8, "what")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks(docs, items).collect()] == [(1, 7, 1.0)]


def test_long_text_without_spaces(spark):
    """Runs too long to be kept are encoded alike each time; the letters are made up."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefghij", k=20_000)), "x" * 60]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    encoder = bpe._Encoder(bpe.read_automaton(path))
    assert encoder(texts[1]) == encoder(texts[1]) and not any(len(k) > bpe.MAX_CACHED_LENGTH for k in encoder.cache)
    rows = {r.doc_id: bytes(r.ids) for r in bpe.encode_texts(docs, bpe.read_automaton(path)).collect()}
    assert rows[0] == rows[2] and rows[1] == rows[3]


def test_very_short_benchmark_items(spark, docs):
    texts = {d: t.split() for d, t in _all(docs).items() if len(t.split()) >= 30}
    items = [(d * 10 + n, " ".join(words[n: n + n])) for d, words in texts.items() for n in (5, 6, 8)]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, table).collect()}
    assert {(i // 10, i) for i, _ in items} <= got


def test_near_duplicate_groups(docs):
    texts = _all(docs)
    sets = {}
    for d, t in texts.items():
        w = t.encode().lower().split()
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {d: (len(sets[d]), g) for d, g in group.items()}
    assert near_duplicate_groups(_empty(docs)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_lines(spark):
    notice = "This line stands in very many of the documents here"
    texts = [f"{i}\n {notice.upper() if i % 2 else notice}\t\nend\n{notice}" for i in range(6)] + [None, "", notice[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got[2] == ("2\nend", 4, 2) and got[5] == (texts[5], 4, 0)
    assert got[6] == got[7] == ("", 1, 0) and got[8] == (notice[:30], 1, 0)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_licences(spark):
    texts = ["x Under THE MIT\nlicense, under the mit license", "Licensed under the Apache License, Version 2.0.", None, "",
             "Redistribution and use in source and binary forms, with or without changes, are permitted provided that "
             "the following conditions are met", "the use of this and that"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[1:7] for r in license_notices(docs).orderBy("doc_id").collect()]
    assert got == [(9, 2, 1, 5, "mit", "mit"), (8, 1, 3, 3, "apache-2", "apache-2"), (0, 0, None, None, "", ""),
                   (0, 0, None, None, "", ""), (21, 0, None, None, "", "bsd"), (6, 0, None, None, "", "")]
    assert license_notices(docs.limit(0)).count() == 0


def test_licence_notices_that_wrap(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
               "associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
               "provided that the following conditions are met:",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
               "General Public License as published by\n# the Free Software Foundation, either version 3",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "apache-2": "Licensed under the Apache\nLicense, Version 2.0",
        "cc-by-nc": "This work is licensed under a Creative Commons\nAttribution NonCommercial 4.0 International License",
        "unlicense": "This is free and unencumbered software\nreleased into the public domain.",
    }
    texts = {label: "some words before\n" + text + "\nand after it" for label, text in notices.items()}
    # The same words far apart are no notice.
    texts[""] = ("\n" + "other " * 9).join(notices["mit"].split())
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_notices(docs).collect()} == {label: label for label in texts}


def test_short_gpl_notice(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "This work is licensed under the terms below"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.labels, r.score) for r in license_notices(docs).orderBy("doc_id").collect()][0] == ("gpl", 1.0)
    assert license_notices(docs).where("labels = ''").count() == 1


def test_other_licences_are_not_mistaken(spark):
    """Notices that share most words with one of another licence."""
    texts = {"Released under the Apache License, Version 2.0.": "apache-2", "Released under the BSD License": "",
             "The album was released under the same license": "", "Licensed under the MIT License, Version 2.0": "mit",
             "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0": "",
             "Released under the MIT License": "mit", "The same license, released far from it.\n" + "other " * 20 + "MIT": ""}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_notices(docs).collect()} == texts


def test_encoding_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, texts = Tokenizer.from_file(path), _all(docs)
    encoded = bpe.encode_texts(docs, bpe.read_automaton(path))
    for r in encoded.collect():
        ids = known.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert encoded.limit(0).count() == 0


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known, texts = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True)), _all(docs)
    for r in token_counts.count_tokens(docs, pieces).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == (len(known.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", 0.3), (score_toxicity, "toxic", 0.5)])
def test_held_out_accuracy(spark, mid_dir, docs, score, label, least):
    table, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    learnable = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    found = score(table, labels, learnable).join(labels.where(~learnable), "doc_id")
    right = found.select(((F.col("score") >= least).cast("int") == F.col(label)).cast("int").alias("r")).agg(F.avg("r"))
    assert right.first()[0] >= 0.95
    odd = score(docs, labels.limit(0), learnable).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score(docs.limit(0), labels, learnable).count() == 0


def test_toxic_texts_are_found_in_each_language(spark, mid_dir):
    """Few toxic texts beyond English have a word of their own; they use some words more often."""
    folder = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learnable = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    found = (score_toxicity(table, labels, learnable).join(labels.where(~learnable), "doc_id")
             .join(table.select("doc_id", "lang"), "doc_id").withColumn("hit", (F.col("score") >= 0.5).cast("int")))
    recall = dict(found.where("toxic = 1").groupBy("lang").agg(F.avg("hit")).collect())
    assert set(recall) == {"de", "en", "es", "fr"} and min(recall.values()) >= 0.8
    assert found.where("toxic = 0").agg(F.avg("hit")).first()[0] <= 0.02

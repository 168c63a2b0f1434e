"""Source mixing, the conversation trie and token alignment against direct
computations.  All texts here are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from namewatch.llm import conversation_trie as trie
from namewatch.llm import token_alignment as alignment
from namewatch.llm.source_mix import mix_sources


def _targets(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Share by weight, and the excess over the limits again, until none is above."""
    total, targets, full = sum(sizes), [0.0] * len(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        for i in range(len(sizes)):
            targets[i] = most * sizes[i] if i in full else left * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in free)
        above = {i for i in free if targets[i] > most * sizes[i] + 1e-9}
        if not above:
            return targets
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 50 == 0 else "word " * rng.randint(0, 40), rng.choice(["é", "a", "b", "b", "b", "tiny" if i < 9 else "c", None]), 1)
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mix_sources(docs, [5, 2, 1], seed=4).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(7), [5, 2, 1], seed=4).collect()) and len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = [sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in names]
    for s, size, target in zip(names, sizes, _targets(sizes, [5, 2, 1], 3)):
        mine = [r for r in got if source[r.doc_id] == s]
        assert {r.source_size for r in mine} == {size} and all(abs(r.target - target) < 1e-6 for r in mine)
        assert abs(sum(r["size"] * r.copies for r in mine) - target) <= 20 and max(r.copies for r in mine) <= 3
    assert mix_sources(docs.limit(0), [5, 2, 1]).count() == 0


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_of_conversations(spark, monkeypatch, shards):
    """Shared openings, conversations that continue or repeat others, one empty, one very long."""
    monkeypatch.setattr(trie, "MEMBERS", 5)
    rng = random.Random(2)
    talks = {c: [(rng.choice("ua"), rng.choice(["x", "y z", None])) for _ in range(rng.choice([1, 2, 2, 3, 9]))] for c in range(150)}
    talks |= {150: [("u", "x")] * 300, 151: [("u", "x")] * 299, 152: []}
    code = {t: spark.createDataFrame([t], "role string, text string").select(trie.turn_code(*map(spark_col, ("role", "text")))).first()[0]
            for t in {t for x in talks.values() for t in x}}
    rows = spark.createDataFrame([(c, bytes.fromhex("".join(code[t] for t in x))) for c, x in talks.items()], "conv_id long, path binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", shards == 1)
    try:
        got = sorted(tuple(-1 if x is None else x for x in r) for r in trie.prefix_trie(rows).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    members, children = defaultdict(list), defaultdict(set)
    for c, x in talks.items():
        path = tuple((r, t or "") for r, t in x)
        for d in range(len(path) + 1):
            members[path[:d]].append((c, len(path)))
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
    ends = lambda p: hashlib.sha256(",".join(str(c) for c, n in sorted(members[p]) if n == len(p)).encode()).hexdigest()
    smallest = lambda p: min(members[p])[0]
    want = sorted((smallest(p), len(p), smallest(p[:-1]) if p else -1, len(members[p]), len(children.get(p, ())), leaves[p], saved[p], ends(p))
                  for p in members)
    assert got == want
    assert trie.prefix_trie(rows.limit(0)).count() == 0


def spark_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_conversations_are_put_in_order(spark):
    turns = spark.createDataFrame([(20, 2, "a", "c", "x"), (20, None, None, "a", "x"), (20, 1, "u", "b", "x"), (21, 1, "u", None, "x")],
                                  "conv_id long, turn long, role string, text string, codes string")
    rows = {r.conv_id: r.codes for r in trie.with_shared_openings(trie.coded_turns(turns), 20, 4).collect()}
    assert len(rows[20]) == 3 and len(set(rows[20])) == 3 and rows[20][0].endswith("00000001")
    import zlib
    n = zlib.crc32(b"21") % 4
    assert rows[21] == (rows[20][:n] if n else rows[21])
    assert trie.coded_turns(turns.limit(0)).count() == 0


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
    return list(zip([0, *ends], ends))


def test_alignment_against_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_BYTES", 300)
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    texts = ["An overwhelming misalignment, unquestionably.", "An overwhelming\nthing 😀 é", None, "", " ", "a▁b", "<|endoftext|> it's",
             "same text", "same text", "x" * 500] + [f"number {i} of unquestionably many things" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, pair).collect()}

    linked, shape = {}, {}
    for i, text in enumerate(texts):
        whole, links, groups = (" " + (text or "")).encode(), [], []
        a, b = known.encode(" " + (text or ""), add_special_tokens=False).ids, pair.b.encode(text or "")
        bytes_a = [known.decode([t]).encode() if "�" not in known.decode([t]) else pair.bytes_a[t] for t in a]
        bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pair.b.id_to_piece, b)]
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            at_a, at_b = _spans(bytes_a), _spans(bytes_b)
            links = [(x, y) for x, (p, q) in zip(a, at_a) for y, (r, s) in zip(b, at_b) if p < s and r < q]
            start = 0
            for end in sorted({q for _, q in at_a} & {q for _, q in at_b}):
                inside = lambda ids, at: ",".join(str(x) for x, (p, q) in zip(ids, at) if start <= p and q <= end)
                groups.append(f"{inside(a, at_a)}|{inside(b, at_b)}")
                start = end
        linked[i] = links
        shape[i] = (len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()) if links else (0, 0, 0, 0, "")
    counts = Counter(p for links in linked.values() for p in set(links))
    top = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for i, (n_a, n_b, n_groups, n_links, digest) in shape.items():
        best, total = sum(counts[p] == top[p[0]] for p in linked[i]), sum(counts[p] for p in linked[i])
        assert got[i] == (n_a, n_b, n_groups, n_links, best, total, digest), texts[i]
    assert got[5][0] == 0 and alignment.align_tokens(docs.limit(0), pair).count() == 0

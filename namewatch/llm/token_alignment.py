"""Aligning the tokens of two tokenizers over a corpus.

Tokens of A and B are linked where they cover a byte in common, and an id pair counts
in how many documents it is linked.  A task's documents are one run: their linked pairs,
sorted by A and combined, are written with each document's share in them.  The pairs
are dealt out by their A id as compressed pieces.  For each group of A ids the pieces
of all runs are merged in order, which brings all pairs of an A id together: their
totals and the highest of these go back to the runs, and from there to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.llm.bpe import byte_letters
from namewatch.llm.tables import map_batches, written

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level vocabularies part a text before merging."""

RUN_BYTES = 16 << 20
"""Text of a run, unless a single document is longer."""

SLICE_BYTES = 1 << 20
MOST_GROUPS = 1024

RUN_SCHEMA = ("run long, ids array<{id}>, n_a binary, n_b binary, n_groups binary, digests array<string>, "
              "pairs binary, documents binary, owners binary, places binary, links binary")


def packed(x: np.ndarray) -> bytes:
    return zstandard.compress(x.astype(np.int64).tobytes())


def unpacked(x: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(x), np.int64)


class TokenizerPair:
    """A byte-level BPE tokenizer A and a piece tokenizer B, and the bytes that each of their tokens stands for.

    A is read from a ``tokenizers`` JSON file whose tokens are numbered in the order of their
    merges.  Only the vocabularies travel; a worker process builds the tokenizers once.
    """

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
            model, self.pieces = json.load(a)["model"], b.read()
        vocab = model["vocab"]
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if any(x >= y for x, y in zip(made, made[1:])):
            raise ValueError(f"the tokens of {path_a} are not numbered in the order of their merges")
        letters = {c: i for i, c in enumerate(byte_letters())}
        # Special tokens hold text that no merge makes; in a text they are plain text.
        known = {*made, *(vocab[c] for c in letters)}
        self.bytes_a = [b""] * (max(known) + 1)
        for token, i in vocab.items():
            if i in known:
                self.bytes_a[i] = bytes(letters[c] for c in token)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "bytes_a": self.bytes_a}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=WORDS, special_tokens={}, mergeable_ranks={x: i for i, x in enumerate(self.bytes_a) if x})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both sides' tokens; none unless both stand for the text, spelled out."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            text = " " + text
            a, whole = self.a.encode_ordinary(text), text.encode()
            same = len(text) > 1 and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((a, b) if same else ([], []))
        return out


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Join neighbouring strings up to each end."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values), separator)


def aligned(encoded: list[tuple[list[int], list[int]]], lengths_a: np.ndarray,
            lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The linked pairs of some documents, the document of each, and every document's
    number of groups and the digest of these.

    Both sides cover the same bytes.  Every stretch between two neighbouring ends, of
    whichever side, lies in one token of each, so it is one link.
    """
    n_a, n_b = (np.array([len(x[k]) for x in encoded], np.int64) for k in (0, 1))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(x[k] for x in encoded), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
    ends_a, ends_b = np.cumsum(lengths_a[ids_a]), np.cumsum(lengths_b[ids_b])
    ends_at = np.zeros((2, (ends_a[-1] if len(ends_a) else 0) + 1), bool)
    ends_at[0, ends_a] = ends_at[1, ends_b] = True
    ends = np.flatnonzero(ends_at.any(axis=0))
    # As many tokens as ended before a place stand before the one that covers it.
    at_a, at_b = (np.cumsum(x)[ends] - x[ends] for x in ends_at)
    owners = np.repeat(np.arange(len(encoded)), n_a)[at_a]
    both = ends_at.all(axis=0)[ends]
    n_groups = np.bincount(owners[both], minlength=len(encoded))
    sides = [_joined(pa.array(ids).cast(pa.string()), at[both] + 1, ",") for ids, at in ((ids_a, at_a), (ids_b, at_b))]
    groups = _joined(pc.binary_join_element_wise(*sides, "|"), np.cumsum(n_groups), ";")
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()]
    return ids_a[at_a] << 32 | ids_b[at_b], owners, n_groups, digests


def _runs(batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair) -> Iterator[dict]:
    """Documents gathered to runs: sorted pairs with their documents counted, and every document's links to them."""
    def run() -> dict:
        pairs, owners = (np.concatenate(x) for x in zip(*links))
        pairs, place = np.unique(pairs, return_inverse=True)
        keys, times = np.unique(owners * len(pairs) + place, return_counts=True)
        owners, places = np.divmod(keys, max(len(pairs), 1))
        return {"ids": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "digests": digests, "pairs": pairs,
                "documents": np.bincount(places, minlength=len(pairs)), "owners": owners, "places": places, "links": times}

    links, ids, n_a, n_b, n_groups, digests, size = [], [], [], [], [], [], 0
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        start = 0
        while start < len(texts):
            end, part = start, 0
            while end < len(texts) and (end == start or part + len(texts[end]) <= SLICE_BYTES):
                part += len(texts[end])
                end += 1
            encoded = tokenizers.encode(texts[start:end])
            pairs, owners, groups, found = aligned(encoded, *tokenizers.lengths)
            links.append((pairs, owners + len(ids)))
            ids += batch["id"].slice(start, end - start).to_pylist()
            n_a += [len(x[0]) for x in encoded]
            n_b += [len(x[1]) for x in encoded]
            n_groups += groups.tolist()
            digests += found
            start, size = end, size + part
            if size >= RUN_BYTES:
                yield run()
                links, ids, n_a, n_b, n_groups, digests, size = [], [], [], [], [], [], 0
    if ids:
        yield run()


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[list[int], list[bool]]]:
    """Merge sorted pairs of many runs; tell each run its pairs' totals, and whether no
    pair of the same A id has a higher one."""
    answers = [([], []) for _ in runs]
    records = heapq.merge(*(zip(pairs.tolist(), counts.tolist(), repeat(k)) for k, (pairs, counts) in enumerate(runs)))
    for _, of_a in groupby(records, lambda r: r[0] >> 32):
        totals, asked = [], []
        for _, same in groupby(of_a, itemgetter(0)):
            same = [(n, k) for _, n, k in same]
            totals.append(sum(n for n, _ in same))
            asked.append([k for _, k in same])
        top = max(totals)
        for total, ks in zip(totals, asked):
            for k in ks:
                answers[k][0].append(total)
                answers[k][1].append(total == top)
    return answers


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align two tokenizers' tokens of every whole text.

    Returns one row per input row: the id; ``n_a`` and ``n_b`` tokens; ``n_groups``
    between places where tokens of both end; ``n_links`` between tokens that share a
    byte; ``n_best``, the links whose id pair is in as many documents as any pair of
    its A id; ``count_sum``, these numbers of documents summed over the links;
    and ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that either tokenizer changes, has no tokens, only
    zeros and an empty digest.  A task holds the longest text and its tokens.  Repeated
    rows count as documents each; an empty table gives an empty result.  Other columns are not
    returned, so their names cannot clash.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    id_type = docs.schema[id_column].dataType.simpleString()

    columns = [c.split()[0] for c in RUN_SCHEMA.split(", ")]

    def make_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for k, run in enumerate(_runs(batches, shared.value)):
            lists = {c: [run[c]] for c in ("ids", "digests")}
            blobs = {c: [packed(np.asarray(x))] for c, x in run.items() if c not in lists}
            yield pa.RecordBatch.from_pydict({"run": [first + k]} | lists | blobs).select(columns)

    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    runs = written(map_batches(texts, make_runs, RUN_SCHEMA.format(id=id_type)), "alignment-runs")
    n_groups = max(1, min(runs.count(), MOST_GROUPS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, pairs, documents in zip(*(batch[c].to_pylist() for c in ("run", "pairs", "documents"))):
                pairs, documents = unpacked(pairs), unpacked(documents)
                group = (pairs >> 32) % n_groups
                found = np.unique(group)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(found, pa.int32()), "run": [run] * len(found),
                    "pairs": [packed(pairs[group == g]) for g in found], "documents": [packed(documents[group == g]) for g in found]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        answers = merged([(unpacked(r["pairs"]), unpacked(r["documents"])) for r in rows])
        for row, (totals, best) in zip(rows, answers):
            yield pa.RecordBatch.from_pydict({"run": [row["run"]], "part": pa.array([row["part"]], pa.int32()),
                                              "totals": [packed(np.array(totals))], "best": [packed(np.array(best))]})

    pieces = map_batches(runs.select("run", "pairs", "documents"), deal, "part int, run long, pairs binary, documents binary")
    counted = map_batches(pieces.repartitionById(n_groups, F.col("part")), count, "run long, part int, totals binary, best binary")
    answers = counted.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "totals", "best"))).alias("answers"))

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names if c != "ids"}
                pairs, owners, places, links = (unpacked(row[c]) for c in ("pairs", "owners", "places", "links"))
                dealt = np.argsort((pairs >> 32) % n_groups, kind="stable")
                totals, best = np.empty((2, len(pairs)), np.int64)
                for out, name in ((totals, "totals"), (best, "best")):
                    out[dealt] = np.concatenate([np.zeros(0, np.int64), *(unpacked(x[name]) for x in row["answers"] or [])])
                per_document = lambda x: np.bincount(owners, weights=x, minlength=len(row["digests"])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["ids"][i].values, **{c: unpacked(row[c]) for c in ("n_a", "n_b", "n_groups")},
                    "n_links": per_document(links), "n_best": per_document(links * best[places]),
                    "count_sum": per_document(links * totals[places]), "groups_sha256": row["digests"]})

    rows = runs.drop("documents").join(answers, "run", "left")
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return map_batches(rows, give_back, f"id {id_type}, {' long, '.join(numbers)} long, groups_sha256 string").select(
        F.col("id").alias(id_column), *numbers, "groups_sha256")

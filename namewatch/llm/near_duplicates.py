"""Grouping near-duplicate documents.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked documents form groups.

1. Documents with the same words are one class, with one representative.
2. Each representative has a signature of 64 MinHash values.  It is posted under
   its (coordinate, value) pairs.  Two signatures that agree in at least
   ``MATCHES`` places must share one of their first ``64 - MATCHES + 1`` pairs, so
   only these are posted, from the rarest pair on.  Pairs that only one
   document has take up places but need no posting, and values made of common
   phrases come last, so that few are.
3. Within each posting list, signatures are compared as a whole, and those that
   agree often enough are joined into chains: one row per document, not per pair.
4. The documents of each chain are linked by their full shingle sets.

A list or chain too large for one task is dealt into blocks, and each pair of
blocks is a task's work, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm import words as w
from namewatch.llm.components import connected_components
from namewatch.llm.tables import broadcast_small, map_batches, written

COORDINATES = 64
MATCHES = 38
"""Of 64 values, pairs of similarity 0.8 agree in 51 on average, and in fewer
than 38 about once in 10,000 times."""

BLOCK_SIGNATURES = 4_000
BLOCK_SHINGLES = 2_000_000


def _factors() -> np.ndarray:
    return w.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For row ranges: start, end, shingle hashes, first shingle of each row, hashes of whole word sequences."""
    for start, end in w.slices(texts):
        data, offsets = w.text_buffers(texts.slice(start, end - start))
        starts, ends, firsts = w.word_spans(data, offsets)
        hashes = w.word_hashes(data, starts, ends)
        runs, run_firsts = w.shingle_hashes(hashes, firsts, width)
        yield start, end, runs, run_firsts, w.sequence_hashes(hashes, firsts)


def _distinct(runs: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    return [np.unique(runs[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to (id, words, n_shingles, signature); texts without words have no signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _factors()
        for batch in batches:
            for start, end, runs, firsts, sequence in _shingles(batch.column(1), width):
                filled = np.flatnonzero(np.diff(firsts))
                values = np.zeros((end - start, COORDINATES), np.uint64)
                for k, factor in enumerate(factors if len(filled) else []):
                    values[filled, k] = np.minimum.reduceat(runs * factor, firsts[:-1][filled])
                signature = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                counts = np.array([len(x) for x in _distinct(runs, firsts)], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(sequence.view(np.int64)), pa.array(counts),
                    pa.FixedSizeListArray.from_arrays(pa.array(signature.ravel()), COORDINATES).cast(pa.list_(pa.int32())),
                ], ["id", "words", "n_shingles", "signature"])
    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (group, id, text) to (group, id, shingles), the sorted distinct hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, runs, firsts, _ in _shingles(batch.column(2), width):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start),
                    pa.array([x.tobytes() for x in _distinct(runs, firsts)], pa.binary()),
                ], ["chain", "id", "shingles"])
    return run


def _chains(like: Callable[[int, np.ndarray], np.ndarray], n: int) -> Iterator[tuple[int, int]]:
    """Links that join rows 0..n-1 into groups of alike rows, one per row joined.

    ``like(i, others)`` says which of the others row i is alike.  A row once
    joined is compared only with those not yet joined.
    """
    left = np.arange(n)
    while len(left):
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            alike = like(queue.pop(), left)
            for x in left[alike]:
                queue.append(x)
                yield root, x
            left = left[~alike]


def _like_signatures(values: list[pa.Array]) -> tuple[Callable[[int, np.ndarray], np.ndarray], int]:
    rows = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in values]).reshape(-1, COORDINATES)
    return lambda i, others: (rows[others] == rows[i]).sum(axis=1) >= MATCHES, len(rows)


def _like_sets(percent: int) -> Callable[[list[pa.Array]], tuple[Callable[[int, np.ndarray], np.ndarray], int]]:
    def prepare(values: list[pa.Array]) -> tuple[Callable[[int, np.ndarray], np.ndarray], int]:
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for part in values for x in part]
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        # Shingles that only one row has can't be shared.
        names, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        shared = [part[counts[part] > 1] for part in (ranks[a:b] for a, b in zip(firsts[:-1], firsts[1:]))]
        mark = np.zeros(len(names), dtype=bool)

        def like(i: int, others: np.ndarray) -> np.ndarray:
            out = np.zeros(len(others), dtype=bool)
            near = np.flatnonzero((100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])))
            if len(near):
                mark[shared[i]] = True
                common = np.array([np.count_nonzero(mark[shared[x]]) for x in others[near]], dtype=np.int64)
                mark[shared[i]] = False
                out[near] = 100 * common >= percent * (sizes[i] + sizes[others[near]] - common)
            return out
        return like, len(sets)
    return prepare


def _link_groups(prepare: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (group, id, value), sorted by group, to links (a, b) within each group."""
    def links(ids: list[pa.Array], values: list[pa.Array]) -> list[tuple]:
        if sum(map(len, ids)) < 2:
            return []
        names = pa.concat_arrays(ids)
        like, n = prepare(values)
        return [(names[int(a)].as_py(), names[int(b)].as_py()) for a, b in _chains(like, n)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, values, found = None, [], [], []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(borders[:-1], borders[1:]):
                if end > start and keys[start] != group:
                    found += links(ids, values)
                    group, ids, values = keys[start], [], []
                ids.append(batch.column(1).slice(start, end - start))
                values.append(batch.column(2).slice(start, end - start))
            if found:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found],
                                                 pa.schema([("a", batch.schema.field(1).type), ("b", batch.schema.field(1).type)]))
                found = []
        found += links(ids, values)
        if found:
            kind = ids[0].type
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], pa.schema([("a", kind), ("b", kind)]))
    return run


def _in_blocks(df: DataFrame, group: str, n_blocks: Column, value: str) -> DataFrame:
    """Rows (group, id, value) for :func:`_link_groups`: each group once, or,
    dealt into several blocks, once for each pair of blocks."""
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    rows = df.withColumn("blocks", n_blocks.cast("long")).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.where("blocks = 1 or block <> other").select(
        F.xxhash64(group, low, high).alias("group"), "id", value)
    return rows.repartition("group").sortWithinPartitions("group")


def _candidate_chains(kinds: DataFrame) -> DataFrame:
    """Links between signatures (id, signature) that agree in enough places."""
    id_type = kinds.schema["id"].dataType.simpleString()
    posts = kinds.select("id", F.posexplode("signature").alias("k", "value")).select(
        "id", F.expr("shiftleft(cast(k as bigint), 32) | (cast(value as bigint) & 4294967295)").alias("pair"))
    shared = posts.groupBy("pair").count().where("count > 1")
    lists = posts.join(shared, "pair").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
    # Pairs of one document alone come first and fill up places.
    open_places = F.greatest(F.lit(0), F.size("pairs") - (MATCHES - 1))
    posted = lists.select("id", F.explode(F.slice("pairs", F.lit(1), open_places)).alias("p")).select("id", "p.*")
    posted = posted.join(kinds.select("id", "signature"), "id")
    blocks = _in_blocks(posted, "pair", F.ceil(F.col("count") / BLOCK_SIGNATURES), "signature")
    return map_batches(blocks, _link_groups(_like_signatures), f"a {id_type}, b {id_type}").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  Words are split at
    ASCII white space, A-Z taken as a-z.  A text with fewer words has its whole
    word sequence as its only shingle.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links.  Texts that are null or have no
    words are linked with nothing.  Repeated rows are equal documents and each
    give a row.  An empty table gives an empty result.  Ids must not be null.
    Other columns are not returned, so their names cannot clash.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    rows = written(map_batches(texts, _signatures(width),
                               f"id {id_type}, words long, n_shingles long, signature array<int>"), "signatures")
    # Texts without words get a class of their own.
    classes = written(rows.where("n_shingles > 0").groupBy("words", "n_shingles")
                      .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")
    near = connected_components(_candidate_chains(classes)).select(F.col("node").alias("id"), F.col("component").alias("chain"))
    near = written(near.join(classes.select("id", "n_shingles"), "id"), "chains")
    sizes = near.groupBy("chain").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    members = broadcast_small(near.select("id", "chain"), near.count())
    sets = map_batches(texts.join(members, "id").dropDuplicates(["id"]).select("chain", "id", "text"), _sets(width),
                       f"chain {id_type}, id {id_type}, shingles binary")
    blocks = _in_blocks(sets.join(sizes, "chain"), "chain", F.col("n_blocks"), "shingles")
    links = map_batches(blocks, _link_groups(_like_sets(percent)), f"a {id_type}, b {id_type}")
    groups = connected_components(links).select(F.col("node").alias("first"), F.col("component"))
    firsts = (classes.select("words", "n_shingles", F.col("id").alias("first")).join(groups, "first", "left")
              .select("words", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    return (rows.select("id", "words", "n_shingles").join(firsts, ["words", "n_shingles"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))

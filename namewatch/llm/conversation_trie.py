"""The prefix trie of all conversations, for sharing what they have in common.

A node is a sequence of first turns.  Distinct conversations are sorted, so that those
under one node lie side by side, and cut into shards.  A shard's trie is a balanced
sequence of parentheses, one pair for each node around its subtree; its excess is a
place's depth.  A node's subtree ends before the next place that is no deeper, which
range minima over blocks find; what a subtree holds is then the difference of two
running sums.  Nodes on the border of shards come out of several; their sums are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import broadcast_small, map_batches, written

TURN = 16
"""Bytes that stand for a turn: 12 of its digest, 4 for its words."""

FANOUT = 64
MEMBERS = 10_000
"""Conversation ids joined in one piece."""

NODE_SCHEMA = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string")


def turn_code(role: Column, text: Column) -> Column:
    """A turn in hexadecimal: equal only for equal role and text, and with the text's number of words."""
    role, text = (F.coalesce(x, F.lit("")) for x in (role, text))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.substring(digest, 1, 2 * TURN - 8), F.lpad(F.hex(words), 8, "0"))


def next_no_deeper(depths: np.ndarray) -> np.ndarray:
    """For each place the next one whose depth is not greater, else the length.

    Minima over blocks of 64 places, over 64 such blocks and so on let a search
    leave its block, skip blocks that are deeper throughout, and enter the right one.
    """
    levels = [depths]
    while len(levels[-1]) > FANOUT:
        last = levels[-1]
        levels.append(np.minimum.reduceat(last, np.arange(0, len(last), FANOUT)))
    at, level = np.arange(len(depths)) + 1, np.zeros(len(depths), np.int64)
    found, open_ = np.full(len(depths), len(depths)), np.arange(len(depths))
    while len(open_):
        for k, values in enumerate(levels):
            here = open_[level[open_] == k]
            place = at[here]
            inside = place < len(values)
            level[here[~inside]] = -1
            here, place = here[inside], place[inside]
            low = values[place] <= depths[here]
            if k:
                at[here[low]], level[here[low]] = place[low] * FANOUT, k - 1
            else:
                found[here[low]], level[here[low]] = place[low], -1
            here, place = here[~low], place[~low] + 1
            climbs = (place % FANOUT == 0) & (k + 1 < len(levels))
            at[here], level[here] = np.where(climbs, place // FANOUT, place), k + climbs
        open_ = open_[level[open_] >= 0]
    return found


def _minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from ``first`` to before ``last``, for each pair."""
    out, width, table = np.empty(len(first), values.dtype), 1, values
    sizes = last - first
    while True:
        now = (sizes >= width) & (sizes < 2 * width)
        out[now] = np.minimum(table[first[now]], table[last[now] - width])
        if 2 * width > len(values):
            return out
        table, width = np.minimum(table[:-width], table[width:]), 2 * width


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Turns that two conversations begin with in common."""
    n = min(len(a), len(b))
    different = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(different[0]) if len(different) else n


def shard_nodes(paths: list[bytes], counts: np.ndarray, firsts: np.ndarray, ends: list[str], before: int,
                after: int, continued: bool) -> pa.RecordBatch:
    """The trie's nodes for sorted, distinct conversations.

    ``counts`` and ``firsts`` say how many conversations are equal and the smallest id
    of these.  The first one shares its turns up to depth ``before`` with the shard before
    (-1 if there is none), the last one up to ``after`` with the next, where it is
    ``continued`` if it has no other turns.
    """
    turns = [np.frombuffer(p, np.uint8).reshape(-1, TURN) for p in paths]
    lengths = np.array([len(t) for t in turns])
    shared = np.array([-1] + [_common(a, b) for a, b in zip(turns, turns[1:])])
    n_new = lengths - shared
    owner = np.repeat(np.arange(len(paths)), n_new)
    last_new = np.cumsum(n_new)
    depth = np.arange(len(owner)) - np.repeat(last_new - n_new, n_new) + np.repeat(shared, n_new) + 1
    words = np.array([0 if not d else int.from_bytes(turns[i][d - 1, -4:].tobytes()) for i, d in zip(owner, depth)], np.int64)
    close = next_no_deeper(depth)
    running = lambda x: np.concatenate([[0], np.cumsum(x)])
    within = lambda x: (sums := running(x))[close] - sums[np.arange(len(close))]

    end_at = np.zeros(len(depth), np.int64)
    end_at[last_new - 1] = counts
    first_at = np.full(len(depth), np.iinfo(np.int64).max)
    first_at[last_new - 1] = firsts
    n_convs = within(end_at)
    smallest = _minima(first_at, np.arange(len(close)), close)
    own = np.ones(len(depth), np.int64)  # counted in this shard, not in the one before
    own[: before + 1] = 0
    leaf = (close == np.arange(len(close)) + 1).astype(np.int64)
    if continued:
        leaf[-1] = 0
    # Children are the places one deeper within a subtree; a parent is the last place one less deep before.
    order = depth * (len(depth) + 1) + np.arange(len(depth))
    by_depth = np.sort(order)
    owned = running(own[np.argsort(order)])
    below = lambda place: np.searchsorted(by_depth, (depth + 1) * (len(depth) + 1) + place)
    n_children = owned[below(close)] - owned[below(np.arange(len(close)))]
    parent = by_depth[np.searchsorted(by_depth, order - len(depth) - 1) - 1] % (len(depth) + 1)

    node: list[bytes | None] = [None] * len(depth)
    for d in range(before + 1):
        node[d] = hashlib.sha256(paths[0][: d * TURN]).digest()
    spine = [int(np.flatnonzero(depth == d)[-1]) for d in range(after + 1)]
    for d, place in enumerate(spine):
        node[place] = hashlib.sha256(paths[-1][: d * TURN]).digest()
    digests: list[str | None] = [None] * len(depth)
    for place, digest in zip((last_new - 1).tolist(), ends):
        digests[place] = digest
    return pa.RecordBatch.from_pydict({
        "node": pa.array(node, pa.binary()), "parent": pa.array([node[p] if d else None for p, d in zip(parent, depth)], pa.binary()),
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=depth == 0),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": within(leaf),
        "saved_tokens": within(n_convs * words) - within(own * words), "ends_sha256": pa.array(digests, pa.string())})


def _joined_members(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], list[int], list[int], list[str]]:
    """Distinct conversations with the number, smallest and digest of their ids, which come in sorted pieces."""
    paths, counts, firsts, digests = [], [], [], []
    for batch in batches:
        for path, ids, n, first in zip(*(batch[c].to_pylist() for c in ("path", "ids", "n", "first"))):
            if paths and paths[-1] == path:
                digests[-1].update(b",")
                counts[-1] += n
            else:
                paths.append(path)
                counts.append(n)
                firsts.append(first)
                digests.append(hashlib.sha256())
            digests[-1].update(ids.encode())
    return paths, counts, firsts, [d.hexdigest() for d in digests]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one.

    ``conversations`` has ``conv_id`` and ``path``, the codes of its turns one after
    another (see :func:`turn_code`), as bytes.  Returns for each node ``conv_id``, the
    smallest that begins so; ``depth``; ``parent_conv_id``; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the words of turns that need not be read again when each node
    of the subtree is read once; and ``ends_sha256``, of the ids that end here.
    """
    pieces = conversations.groupBy("path", F.expr(f"conv_id div {MEMBERS}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    pieces = written(pieces.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "trie-shards")

    # Two conversations for each shard reach the driver.
    borders = pieces.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("low").collect()
    shape = lambda p: np.frombuffer(p, np.uint8).reshape(-1, TURN)
    common = [-1] + [_common(shape(a.high), shape(b.low)) for a, b in zip(borders, borders[1:])] + [-1]
    place = {b.shard: (common[i], common[i + 1], common[i + 1] * TURN == len(b.high)) for i, b in enumerate(borders)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None

        def watched():
            nonlocal shard
            for batch in batches:
                if batch.num_rows:
                    shard = batch["shard"][0].as_py()
                    yield batch

        paths, counts, firsts, ends = _joined_members(watched())
        if paths:
            yield shard_nodes(paths, np.array(counts), np.array(firsts), ends, *place[shard])

    shards = pieces.repartitionById(max(place, default=0) + 1, F.col("shard")).sortWithinPartitions("path", "piece")
    nodes = written(map_batches(shards, run, NODE_SCHEMA), "trie-nodes")
    border = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    border = written(border, "trie-border")
    names = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    rows = nodes.where("node is null").unionByName(border).join(broadcast_small(names, names.count()), "parent", "left")
    return rows.select("conv_id", "depth", F.coalesce("named", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                       "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def coded_turns(turns: DataFrame) -> DataFrame:
    """The codes of each conversation's turns in order, as ``conv_id`` and an array ``codes``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn comes first;
    turns of equal number are ordered by their codes.  A null role or text is empty.
    Rows without a conversation are left out; other columns are ignored.
    """
    code = F.struct(F.col("turn").isNotNull().alias("known"), "turn", turn_code(F.col("role"), F.col("text")).alias("code"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(code)), lambda x: x["code"]).alias("codes"))


def with_shared_openings(conversations: DataFrame, family: int, longest: int) -> DataFrame:
    """Give each conversation of a family the opening turns of the family's first.

    A family is ``family`` ids in a row, its first the one that divides by it.  Fewer than
    ``longest`` turns, as a checksum of the id says, are replaced by as many of the first's.
    """
    own = written(conversations, "conversation-turns")
    first = own.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("first"), F.slice("codes", 1, longest - 1).alias("opening"))
    n = (F.crc32(F.col("conv_id").cast("string")) % longest).cast("int")
    codes = F.concat(F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), n),
                     F.slice("codes", n + 1, F.size("codes")))
    return own.join(first, F.col("first") == F.col("conv_id") - F.col("conv_id") % family, "left").select("conv_id", codes.alias("codes"))

"""Scoring text quality by the labels of similar documents.

A document is described by how often each run of three kinds of character
occurs in it, and how often a word follows itself.  A singular value decomposition of the
labelled documents turns that into a short latent vector.  Each document is
compared with every labelled one, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm import words as w
from namewatch.llm.samples import labelled_sample
from namewatch.llm.tables import map_batches

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?", "!", "|",
         "#$%&*+=<>@^_~\\/", "()[]{}\"'`-"]
"""Characters that count as one kind; any others are a kind of their own, and
letters beyond ASCII count as small letters."""

N_KINDS = len(KINDS) + 1
N_TERMS = N_KINDS**3 + 2


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), dtype=np.int32)
    for kind, members in enumerate(KINDS):
        table[[ord(c) for c in members]] = kind
    table[0x80:] = 0
    return table


_KIND = _kind_table()


def term_shares(texts: pa.Array) -> np.ndarray:
    """A row per text of square roots of term shares; a text of under three bytes has none."""
    data, offsets = w.text_buffers(texts)
    n = len(texts)
    out = np.zeros((n, N_TERMS), dtype=np.float32)
    if len(data) < 3:
        return out
    kinds = _KIND[data]
    runs = (kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:]
    starts, ends, firsts = w.word_spans(data, offsets)
    hashes = w.word_hashes(data, starts, ends)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    for i in range(n):
        size = offsets[i + 1] - offsets[i]
        if size >= 3:
            out[i, :-2] = np.bincount(runs[offsets[i]: offsets[i + 1] - 2], minlength=N_TERMS - 2) / (size - 2)
        n_words = firsts[i + 1] - firsts[i]
        if n_words > 1:
            out[i, -2] = np.count_nonzero(again[firsts[i] + 1: firsts[i + 1]]) / (n_words - 1)
            out[i, -1] = 1 - out[i, -2]
    return np.sqrt(out)


@dataclass
class NeighbourModel:
    """Latent axes, and the unit vectors and labels of the labelled documents."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    base: float

    def latent(self, shares: np.ndarray) -> np.ndarray:
        x = (shares - self.centre) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, weighted by similarity; the
        overall share where nothing is similar or the text is empty."""
        out = np.full(len(shares), self.base)
        k = min(self.n_neighbours, len(self.labels))
        if not k:
            return out
        filled = np.flatnonzero(shares.any(axis=1))
        for start in range(0, len(filled), 512):
            block = filled[start: start + 512]
            alike = self.latent(shares[block]) @ self.vectors.T
            nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) ** 8
            total = weight.sum(axis=1)
            votes = (weight * self.labels[nearest]).sum(axis=1)
            out[block] = np.where(total > 0, votes / np.maximum(total, 1e-12), self.base)
        return out


def fit_neighbours(sample: DataFrame, n_axes: int = 48, n_neighbours: int = 15) -> NeighbourModel:
    """Fit the latent space on a bounded table of ``text`` and ``label``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in w.slices(batch.column(0)):
                shares = term_shares(batch.column(0).slice(a, b - a)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in shares], pa.binary()), batch.column(1).slice(a, b - a)],
                    ["shares", "label"])

    rows = map_batches(sample.select("text", "label"), run, "shares binary, label int").toPandas()
    # Sorted, so that the same rows give the same model in whatever order they arrive.
    rows = rows.sort_values(["shares", "label"], key=lambda x: x.map(bytes) if x.name == "shares" else x)
    x = np.frombuffer(b"".join(rows["shares"]), dtype=np.float16).reshape(-1, N_TERMS).astype(np.float32)
    labels = rows["label"].to_numpy(dtype=np.float32)
    if not len(x):
        return NeighbourModel(np.zeros(N_TERMS, np.float32), np.zeros((N_TERMS, 1), np.float32),
                              np.zeros((0, 1), np.float32), labels, n_neighbours, 0.5)
    centre = x.mean(axis=0)
    _, axes = np.linalg.eigh((x - centre).T @ (x - centre))
    model = NeighbourModel(centre, np.ascontiguousarray(axes[:, -n_axes:]), x[:0], labels, n_neighbours, float(labels.mean()))
    model.vectors = model.latent(x)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, label: str = "quality",
                  per_class: int = 2_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each document would be labelled 1.

    Learns from at most ``per_class`` documents of each class among the labels
    for which ``learnable`` holds; only their texts are used.  Returns one row
    per input row: the id and ``score`` from 0 to 1.

    A null or empty text gets the share of label 1 in the sample, and so does
    every text if there are no labels (then 0.5).  Repeated rows score alike; an
    empty table gives an empty result.  Other columns are not returned, so
    their names cannot clash.
    """
    model = fit_neighbours(labelled_sample(docs, labels, label, learnable, per_class, id_column, text_column))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in w.slices(batch.column(1)):
                scores = shared.value.score(term_shares(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(scores, pa.float64())],
                                                 ["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return map_batches(texts, run, f"id {id_type}, score double").select(F.col("id").alias(id_column), "score")

"""Labelled rows that models may learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm import words as w
from namewatch.llm.tables import map_batches

N_MINIMA = 4


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, per_class: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Up to ``per_class`` documents of each class, as ``text`` and ``label``.

    Rows are taken in the order of a hash of their id, so a repeated run takes
    the same.  The bound is what allows the sample to be sent to every executor.
    """
    rows = labels.where(learnable).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    parts = [rows.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return texts.join(chosen, "id").select("text", "label")


def without_near_copies(sample: DataFrame) -> DataFrame:
    """One of each group of near-copies in a bounded table of ``text`` and ``label``.

    A word found in fifty copies of one text says no more than one found once.
    Texts that share any of four MinHash values over runs of five words are
    taken for copies, so a copy that is nine tenths the same almost never stays.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in w.slices(batch.column(0)):
                part = batch.slice(a, b - a)
                data, offsets = w.text_buffers(part.column(0))
                starts, ends, firsts = w.word_spans(data, offsets)
                runs, run_firsts = w.shingle_hashes(w.word_hashes(data, starts, ends), firsts, 5)
                filled = np.flatnonzero(np.diff(run_firsts))
                minima = np.zeros((N_MINIMA, b - a), np.uint64)
                for k in range(N_MINIMA if len(filled) else 0):
                    minima[k, filled] = np.minimum.reduceat(w.mix(runs + np.uint64(k)), run_firsts[:-1][filled])
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(x.view(np.int64)) for x in minima]],
                                                 ["text", "label", *[f"m{k}" for k in range(N_MINIMA)]])

    rows = map_batches(sample.select("text", "label"), run,
                       "text string, label int, " + ", ".join(f"m{k} long" for k in range(N_MINIMA)))
    for k in range(N_MINIMA):
        rows = rows.dropDuplicates(["label", f"m{k}"])
    return rows.select("text", "label")

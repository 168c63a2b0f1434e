"""Scoring names with a recurrent model.

Cleaning stays JVM-side; only the clean string crosses into Python, once,
through a scalar Arrow UDF that encodes, runs the recurrence, applies the
head and the softmax in one pass.  Other columns never leave the JVM, and
nothing is shuffled: scoring is a projection.  A name that a task has scored
(popular names repeat heavily in query logs) is not scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namewatch import N_CLASSES
from namewatch.functions.names import MAX_LEN, clean_name
from namewatch.operators import kernel
from namewatch.operators.model_table import RecurrentModel

SCORE_TYPE = T.StructType([
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence_pct", T.IntegerType()),
])

NAMES_KEPT = 100_000
"""Names whose scores a task remembers before it begins anew."""


def _weights(model: RecurrentModel, cell_clip: float | None) -> kernel.Weights:
    return kernel.Weights(model.W, model.b, model.Wy, model.by, cell_clip=cell_clip)


def spread_for_compute(df: DataFrame) -> DataFrame:
    """Spread a small input over every core before a compute-heavy Python
    stage.

    A table of a few megabytes is one file split, so its recurrent scoring
    would run in one task while the other cores idle.  Inputs that already
    have at least as many partitions as the cluster has cores (any large
    table) are left alone, so no shuffle is added at scale.

    Use it on inputs read straight from a table (scans, filters,
    projections): counting their partitions only plans the scan.  After a
    shuffle, adaptive execution would have to run the shuffle to know the
    count, and such inputs are spread over the shuffle partitions already.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def score_udf(model: RecurrentModel, max_len: int = MAX_LEN, cell_clip: float | None = 10.0):
    """Arrow UDF: clean string -> struct(logits, probability, prediction,
    confidence_pct).  The weights travel with the function (tens of KB)."""
    W, b, Wy, by = model.W, model.b, model.Wy, model.by

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = kernel.Weights(W, b, Wy, by, cell_clip=cell_clip)
        places, known = {}, np.empty((0, N_CLASSES))
        for clean in batches:
            uniq, idx = kernel.unique_strings(clean)
            names = uniq.to_pylist()
            new = [name for name in names if name not in places]
            if len(places) + len(new) > NAMES_KEPT:
                places, known, new = {}, known[:0], names
            if new:
                places.update(zip(new, range(len(places), len(places) + len(new))))
                tokens, lengths = kernel.encode_strings(pa.array(new, pa.string()), max_len)
                known = np.concatenate([known, kernel.head_logits(kernel.run_forward(tokens, lengths, w), w)])
            logits = known[[places[name] for name in names]]
            prob = kernel.softmax(logits)
            pred = np.argmax(prob, axis=1)
            conf = np.floor(100.0 * prob[np.arange(len(pred)), pred] + 0.5)
            logits, prob, pred, conf = logits[idx], prob[idx], pred[idx], conf[idx]
            yield pa.StructArray.from_arrays(
                [kernel.list_array(logits), kernel.list_array(prob),
                 pa.array(pred.astype(np.int32)), pa.array(conf.astype(np.int32))],
                fields=[pa.field(f.name, pa.list_(pa.float64()) if f.name in ("logits", "probability")
                                 else pa.int32()) for f in SCORE_TYPE.fields],
            )

    # Marked non-deterministic so that the optimizer never copies the model
    # into a filter pushed below a shuffle: each name is scored once, after
    # the operators that reduce the rows.
    return F.arrow_udf(score, SCORE_TYPE).asNondeterministic()


def embed_udf(model: RecurrentModel, max_len: int = MAX_LEN, cell_clip: float | None = 10.0):
    """Arrow UDF: clean string -> final hidden state (H doubles)."""
    W, b, Wy, by = model.W, model.b, model.Wy, model.by

    def embed(clean: pa.Array) -> pa.Array:
        w = kernel.Weights(W, b, Wy, by, cell_clip=cell_clip)
        uniq, idx = kernel.unique_strings(clean)
        tokens, lengths = kernel.encode_strings(uniq, max_len)
        return kernel.list_array(kernel.run_forward(tokens, lengths, w)[idx])

    return F.arrow_udf(embed, T.ArrayType(T.DoubleType())).asNondeterministic()


def embed_domains(df: DataFrame, model: RecurrentModel, clean_col: str = "clean") -> DataFrame:
    """Add ``embedding``: the final hidden state of each clean name.  Empty
    names take one step on a zero input."""
    return df.withColumn("embedding", embed_udf(model)(F.col(clean_col)))


def head_logits_expr(model: RecurrentModel, embedding: Column) -> Column:
    """``Wy @ embedding + by`` as JVM expressions over an array column."""
    rows = []
    for c in range(N_CLASSES):
        wrow = F.array(*[F.lit(float(x)) for x in model.Wy[c]])
        dot = F.aggregate(F.zip_with(wrow, embedding, lambda a, e: a * e), F.lit(0.0), lambda acc, x: acc + x)
        rows.append(dot + F.lit(float(model.by[c])))
    return F.array(*rows)


def softmax_expr(logits: Column) -> Column:
    """Max-shifted softmax with a uniform fallback when the exponential sum
    is not finite and positive."""
    m = F.array_max(logits)
    e = F.transform(logits, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    ok = ~F.isnan(s) & (s > 0) & (s < float("inf"))
    return F.when(ok, F.transform(e, lambda x: x / s)).otherwise(
        F.array_repeat(F.lit(1.0 / N_CLASSES), N_CLASSES))


def score_embeddings(df: DataFrame, model: RecurrentModel, embedding_col: str = "embedding") -> DataFrame:
    """Add ``logits`` and ``probability`` to a table of hidden-state vectors,
    entirely with built-in array expressions (no Python)."""
    out = df.withColumn("logits", head_logits_expr(model, F.col(embedding_col)))
    return out.withColumn("probability", softmax_expr(F.col("logits")))


def classify_clean(df: DataFrame, model: RecurrentModel, clean_col: str = "clean",
                   score_empty: bool = False, keep_logits: bool = False) -> DataFrame:
    """Score an already-clean name column: add ``prediction`` (argmax, ties
    to the lowest id), ``confidence_pct`` (``floor(100 p + 0.5)``) and
    ``probability``.  Empty names are not scored (NULLs) unless
    ``score_empty``, in which case they take one step on a zero input."""
    s = df.withColumn("_score", score_udf(model)(F.col(clean_col)))
    scored = F.lit(True) if score_empty else (F.col(clean_col) != "")
    cols = [c for c in df.columns] + [
        F.when(scored, F.col("_score.prediction")).alias("prediction"),
        F.when(scored, F.col("_score.confidence_pct")).alias("confidence_pct"),
        F.when(scored, F.col("_score.probability")).alias("probability"),
    ]
    if keep_logits:
        cols.append(F.when(scored, F.col("_score.logits")).alias("logits"))
    return s.select(*cols)


def classify_domains(df: DataFrame, model: RecurrentModel, raw_col: str = "domain",
                     score_empty: bool = False, keep_logits: bool = False) -> DataFrame:
    """Raw name to class: add ``clean`` then the columns of
    :func:`classify_clean`."""
    return classify_clean(df.withColumn("clean", clean_name(raw_col)), model, "clean",
                          score_empty=score_empty, keep_logits=keep_logits)


def class_scores(scored: DataFrame, key: str | list[str]) -> DataFrame:
    """All five class scores per scored row, each rounded alone to a whole
    percent: ``(key..., class_id, probability, pct)``."""
    keys = [key] if isinstance(key, str) else list(key)
    return scored.filter(F.col("prediction").isNotNull()).select(
        *keys, F.posexplode("probability").alias("class_id", "probability")
    ).select(*keys, F.col("class_id").cast("int"), "probability",
             F.floor(F.col("probability") * 100 + 0.5).cast("int").alias("pct"))


def cross_entropy(logits: Column, target: Column) -> Column:
    """``log(sum(exp(logits))) - logits[target]``, computed as a
    max-shifted log-sum-exp."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(F.transform(logits, lambda x: F.exp(x - m)), F.lit(0.0), lambda a, x: a + x))
    return lse - F.element_at(logits, target + 1)


def soft_cross_entropy(probability: Column, target: Column) -> Column:
    """``-sum(y * ln p)`` for a soft target, with p clamped to
    [1e-9, 1 - 1e-9]."""
    terms = F.zip_with(target, probability,
                       lambda y, p: y * F.log(F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))))
    return -F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)

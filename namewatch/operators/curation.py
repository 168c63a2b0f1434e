"""Curation of the labelled-name store: duplicates, conflicts, merging,
splitting and a current name-to-label store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.keyed import keyed_uniform
from namewatch.functions.names import clean_name, label_id, lenient_label


def normalised_labeled(names: DataFrame) -> DataFrame:
    """Store rows whose label, lower-cased and trimmed, is a class name and
    whose domain cleans to a non-empty string; adds ``clean``, ``norm_label``
    and ``label_id``."""
    out = names.withColumn("clean", clean_name("domain")).withColumn("norm_label", lenient_label("label"))
    out = out.filter(F.col("domain").isNotNull() & (F.col("clean") != "")
                     & F.col("norm_label").isin(CLASS_NAMES))
    return out.withColumn("label_id", label_id("norm_label"))


def label_conflicts(names: DataFrame) -> DataFrame:
    """Clean names carrying at least two distinct classes: ``n_rows``,
    sorted ``labels``, ``first_added`` and ``last_added``.  One aggregation
    keyed by clean name; the label set per name is at most five values."""
    rows = normalised_labeled(names)
    agg = rows.groupBy("clean").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("norm_label")).alias("labels"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )
    return agg.filter(F.size("labels") >= 2)


def dedupe_labeled_names(names: DataFrame) -> DataFrame:
    """One row per (clean, normalised label): the earliest row (ties by the
    smallest name_id) and the number of copies.  A ``min_by`` aggregate,
    combined map-side, so a hot name is reduced before the shuffle."""
    rows = names.filter(F.col("domain").isNotNull() & F.col("label").isNotNull()).select(
        clean_name("domain").alias("clean"), lenient_label("label").alias("label"),
        "name_id", "domain", "source", "added_at")
    rows = rows.filter(F.col("clean") != "")
    agg = rows.groupBy("clean", "label").agg(
        F.min_by(F.struct("name_id", "domain", "source"), F.struct("added_at", "name_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("clean", "label", "first.name_id", "first.domain", "first.source", "copies")


def merge_label_sources(file_rows: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Merge ``(clean, label_id)`` rows from several sources into one row
    per clean name: ``n_rows``, ``n_labels`` (distinct classes) and
    ``label_id`` when all rows agree, else NULL.  Empty clean names are
    dropped.  The distinct-class count uses a 5-bit mask so the aggregation
    stays a plain map-side-combinable sum/or."""
    rows = file_rows.select("clean", "label_id").unionByName(store_rows.select("clean", "label_id"))
    rows = rows.filter(F.col("clean") != "")
    agg = rows.groupBy("clean").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_or(F.expr("shiftleft(1, label_id)")).alias("mask"),
        F.min("label_id").alias("lo"),
    )
    n_labels = F.bit_count(F.col("mask")).cast("int")
    return agg.select("clean", "n_rows", n_labels.alias("n_labels"),
                      F.when(n_labels == 1, F.col("lo")).cast("int").alias("label_id"))


def split_by_name(rows: DataFrame, seed: int, fractions=(0.8, 0.1, 0.1),
                  names=("train", "validation", "test")) -> DataFrame:
    """Add ``split``, a keyed draw on the clean name alone, so every copy of
    a name (any case, trailing dot or label) lands in the same split and no
    shuffle is needed."""
    total = float(sum(fractions))
    u = keyed_uniform(seed, "split", F.col("clean"))
    bounds, acc = [], 0.0
    for f in fractions[:-1]:
        acc += f / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, n in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < b, F.lit(n)).otherwise(expr)
    return rows.withColumn("split", expr)

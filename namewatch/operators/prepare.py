"""Cleaning, encoding and profiling of labelled names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namewatch import CLASS_NAMES
from namewatch.functions.names import MAX_LEN, VOCAB, clean_name, label_id, seq_len, token_array
from namewatch.sources.labeled import validate_labeled_rows


def clean_domains(df: DataFrame, raw_col: str = "domain") -> DataFrame:
    """Add ``clean``: see :func:`namewatch.functions.clean_name`."""
    return df.withColumn("clean", clean_name(raw_col))


def encode_domains(df: DataFrame, clean_col: str = "clean", max_len: int = MAX_LEN) -> DataFrame:
    """Add ``tokens`` (exactly ``max_len`` ints, right-padded with 0) and
    ``seq_len``.  Longer names are cut, not dropped."""
    return df.withColumn("tokens", token_array(clean_col, max_len)).withColumn(
        "seq_len", seq_len(clean_col, max_len).cast("int"))


def one_hot_sequences(encoded: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per name and position ``pos < seq_len``: ``token`` and a
    40-wide indicator ``vector`` (token 0 gives all zeros)."""
    keys = [key] if isinstance(key, str) else list(key)
    return encoded.select(
        *keys, F.posexplode(F.slice("tokens", 1, F.col("seq_len"))).alias("pos", "token")
    ).select(
        *keys, F.col("pos").cast("int"), F.col("token").cast("int"),
        F.transform(F.sequence(F.lit(0), F.lit(VOCAB - 1)),
                    lambda k: F.when((k == F.col("token")) & (k > 0), F.lit(1.0)).otherwise(F.lit(0.0))
                    ).alias("vector"),
    )


def encode_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id``: exact class id 0-4, else -1."""
    return df.withColumn("label_id", label_id(label_col))


def accepted_encoded(strict: DataFrame) -> DataFrame:
    """Accepted strictly read rows, cleaned and encoded:
    ``(file_name, line_no, clean, tokens, seq_len, label_id)``.  Names that
    clean to empty stay, with all-zero tokens and ``seq_len`` 1."""
    ok = validate_labeled_rows(strict).filter(F.col("reject_reason").isNull())
    return encode_domains(clean_domains(ok, "domain")).select(
        "file_name", "line_no", "clean", "tokens", "seq_len", "label_id")


def dataset_profile(validated: DataFrame) -> DataFrame:
    """Accepted rows, accepted rows per class (zeros included) and rejected
    rows per reason (zeros included): eight rows from one aggregation of at
    most seven groups."""
    counts = validated.groupBy("reject_reason", "label_id").agg(F.count(F.lit(1)).alias("n"))
    spark = validated.sparkSession
    grid = spark.createDataFrame(
        [("accepted", None, None, None)]
        + [("class", name, None, i) for i, name in enumerate(CLASS_NAMES)]
        + [("rejected", r, r, None) for r in ("empty", "unknown_label")],
        "metric STRING, label STRING, reason STRING, class_id INT",
    )
    c = F.broadcast(counts)  # at most 5 accepted classes plus rejected (reason, id) pairs
    joined = grid.join(
        c,
        ((grid.metric == "accepted") & c.reject_reason.isNull())
        | ((grid.metric == "class") & c.reject_reason.isNull() & (c.label_id == grid.class_id))
        | ((grid.metric == "rejected") & (c.reject_reason == grid.reason)),
        "left",
    )
    return joined.groupBy("metric", "label").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def first_examples(df: DataFrame, k: int = 3, by: str | None = "label_id",
                   order: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """First ``k`` rows of each ``by`` group in file order, with ``rank``.
    Planned as a per-group limit before the shuffle, so each task keeps at
    most ``k`` rows per class."""
    w = (Window.partitionBy(by) if by else Window.partitionBy()).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def name_length_profile(df: DataFrame, group_col: str = "label", clean_col: str = "clean",
                        max_len: int = MAX_LEN) -> DataFrame:
    """Per group: rows, empty names, names longer than ``max_len`` (cut by
    encoding), min, max and mean clean length."""
    ln = F.length(clean_col)
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(ln == 0, 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(ln > max_len, 1).otherwise(0)).cast("bigint").alias("n_truncated"),
        F.min(ln).cast("int").alias("min_len"),
        F.max(ln).cast("int").alias("max_len"),
        F.avg(ln).alias("mean_len"),
    )


def token_frequencies(encoded: DataFrame, group_col: str = "label") -> DataFrame:
    """Count of each non-padding token within the first ``seq_len``
    positions per group, and its share of the group's tokens.  The partial
    count runs in the same stage as the explode, so the shuffle carries at
    most 39 rows per group and task."""
    per_name = encoded.select(
        group_col, F.explode(F.filter(F.slice("tokens", 1, F.col("seq_len")), lambda t: t > 0)).alias("token"))
    counts = per_name.groupBy(group_col, "token").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy(group_col)
    return counts.select(group_col, F.col("token").cast("int"), "n",
                         (F.col("n") / F.sum("n").over(total)).alias("share"))

"""Analytics over a classified DNS query log
``(query_id, ts, client_id, clean, prediction, confidence_pct)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namewatch import N_CLASSES
from namewatch.functions.names import clean_name
from namewatch.operators.model_table import RecurrentModel
from namewatch.operators.scoring import classify_clean

LATE_SECONDS = 600.0


def drop_replays(log: DataFrame) -> DataFrame:
    """Replayed deliveries repeat a whole row; keep one of each.

    Because a replay is an exact copy, removing repeated rows over the
    selected columns is the same as keeping one row per query_id, and it
    plans as a hash aggregation on the row values, with copies removed
    map-side before the shuffle (``dropDuplicates(["query_id"])`` would
    need a sort to pick the first value of each string column)."""
    return log.distinct()


def delivered_queries(log: DataFrame) -> DataFrame:
    """One row per delivered query: ``query_id, ts, client_id, clean``."""
    rows = drop_replays(log.select("query_id", "ts", "client_id", "qname"))
    return rows.select("query_id", "ts", "client_id", clean_name("qname").alias("clean"))


def classify_log(log: DataFrame, model: RecurrentModel) -> DataFrame:
    """One row per delivered query: ``query_id, ts, client_id, clean,
    prediction, confidence_pct``; NULLs when the name cleans to empty.

    Each distinct name is scored once and joined to its queries, as scoring a
    name costs far more than moving a row.  The number of partitions is given, so
    that the few bytes of the names are not put together into a few tasks."""
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = log.select(clean_name("qname").alias("clean")).distinct().repartition(partitions, "clean")
    scored = classify_clean(names, model, "clean").select("clean", "prediction", "confidence_pct")
    return delivered_queries(log).join(scored, "clean").select(
        "query_id", "ts", "client_id", "clean", "prediction", "confidence_pct")


def client_threat_summary(classified: DataFrame) -> DataFrame:
    """Per client: totals, scored, per-threat-class counts, distinct threat
    names and first/last query time.  Queries are first counted per client
    and name, so the hot client's rows are combined map-side before any
    shuffle and each threat name is one row."""
    threat = F.col("prediction").between(1, N_CLASSES - 1)
    per_name = classified.groupBy("client_id", "clean", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_name.groupBy("client_id").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.sum(F.when(F.col("prediction").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("scored"),
        *[F.sum(F.when(F.col("prediction") == k, F.col("n")).otherwise(0)).cast("bigint").alias(name)
          for k, name in ((1, "dga"), (2, "phishing"), (3, "tunneling"), (4, "c2"))],
        F.count(F.when(threat, F.col("clean"))).alias("distinct_threat_names"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def threat_name_stats(queries: DataFrame, model: RecurrentModel | None = None) -> DataFrame:
    """Per threat-class (clean, prediction): first and last time, queries,
    distinct clients and the client of the earliest query (ties by the
    smaller client id).

    ``queries`` are classified already or, with a ``model``, only cleaned:
    then each distinct name is scored once, after counting."""
    is_threat = F.col("prediction").between(1, N_CLASSES - 1)
    if model is not None:
        return classify_clean(_name_stats(queries, "clean"), model, "clean").filter(is_threat).drop(
            "confidence_pct", "probability")
    return _name_stats(queries.filter(is_threat), "clean", "prediction")


def _name_stats(queries: DataFrame, *keys: str) -> DataFrame:
    per_client = queries.groupBy(*keys, "client_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_client.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("clients"),
        F.min_by("client_id", F.struct("first_ts", "client_id")).alias("first_client"),
    )


def top_threat_names(stats: DataFrame, k: int = 20) -> DataFrame:
    """Per threat class, the ``k`` names with most queries (ties by name),
    with query and distinct-client counts.  The per-class ranking runs on
    the rows of :func:`threat_name_stats` and is planned as a group limit."""
    w = Window.partitionBy("prediction").orderBy(F.col("n").desc(), F.col("clean").asc())
    return stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "prediction", F.col("rank").cast("int"), "clean", "n", "clients")


def heavy_threat_names(classified: DataFrame, k: int = 100, floor_share: float = 0.005,
                       max_tracked: int = 10_000) -> DataFrame:
    """Most-queried threat-class names, from a mergeable frequent-item sketch.

    The sketch tracks ``max_tracked`` names, whatever the number of distinct
    ones, and its counts are off by at most ``4 / max_tracked`` of the threat
    queries.  Names whose estimate reaches one and a half times
    ``floor_share`` are reported, up to ``k``: every name above twice that
    share is among them, and none below it."""
    rows = classified.filter(F.col("prediction").between(1, N_CLASSES - 1))
    sketch = rows.agg(F.count("clean").alias("total"), F.expr(f"approx_top_k(clean, {k}, {max_tracked})").alias("top"))
    top = sketch.select("total", F.inline("top").alias("clean", "n")).filter(F.col("n") >= 1.5 * floor_share * F.col("total"))
    by_count = Window.orderBy(F.col("n").desc(), F.col("clean").asc())  # k rows at most
    return top.select(F.row_number().over(by_count).cast("int").alias("rank"), "clean", "n")


def length_quantiles(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per predicted class: exact count and approximate p50/p90/p99 of the
    clean length (relative rank error 1/accuracy)."""
    rows = classified.filter(F.col("prediction").isNotNull())
    q = F.percentile_approx(F.length("clean"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("prediction", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])

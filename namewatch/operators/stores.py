"""Stores merged batch by batch, idempotently.

A store keeps the facts of every merged batch in its own folder
``<root>/facts/_batch=<id>``.  Merging a batch overwrites only that folder,
so merging it again changes nothing, and the current store is one
aggregation over all facts, written to ``<root>/store``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.names import clean_name, lenient_label
from namewatch.operators.model_table import RecurrentModel
from namewatch.operators.querylog import drop_replays
from namewatch.operators.scoring import classify_clean


def _facts(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/facts")
    except AnalysisException:
        return None


def _write_facts(rows: DataFrame, root: str, batch_id: str) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/facts/_batch={batch_id}")


def _write_batches(rows: DataFrame, root: str) -> None:
    """Write rows carrying a ``_batch`` column, each batch into its own
    facts folder, replacing only the batches present (dynamic partition
    overwrite).  The rebalance hint lets adaptive execution group each
    batch into few files and split a batch that holds most of the rows."""
    (rows.hint("rebalance", "_batch").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch").parquet(f"{root}/facts"))


def _name_client_facts(rows: DataFrame, *batch: str) -> DataFrame:
    """Per (batch, clean name, client): first and last query time and
    queries.  Combined map-side, so a hot name or client is reduced before
    the shuffle, and a day of queries becomes one row per name and client."""
    return rows.groupBy(*batch, "clean", "client_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))


def merge_query_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of logged queries ``(query_id, ts, client_id, qname)``.

    Empty clean names are skipped.  A replay is an exact copy of its query,
    arrival time included, so it arrives in the same batch and is removed
    there; no batch needs the ids of the others.  The batch
    is kept as (clean, client) facts in its own folder."""
    rows = batch.select("query_id", "ts", "client_id", clean_name("qname").alias("clean"))
    rows = drop_replays(rows.filter(F.col("clean") != ""))
    _write_facts(_name_client_facts(rows), root, batch_id)


def merge_query_batches(spark: SparkSession, root: str, log: DataFrame, batch: Column) -> None:
    """Merge many batches of logged queries in one job, the batch of a row
    given by the ``batch`` column (for example its UTC arrival day).

    The result is the same as merging the batches one by one with
    :func:`merge_query_batch`, and each batch overwrites only its own facts
    folder."""
    rows = log.select("query_id", "ts", "client_id", clean_name("qname").alias("clean"),
                      batch.cast("string").alias("_batch"))
    rows = drop_replays(rows.filter(F.col("clean") != ""))
    _write_batches(_name_client_facts(rows, "_batch"), root)


def build_verdict_store(spark: SparkSession, root: str, model: RecurrentModel) -> DataFrame:
    """One row per clean name: verdict, first and last query time, queries
    and distinct clients, aggregated over the (clean, client) facts of all
    batches.  Each distinct name is scored once, after the aggregation."""
    facts = _facts(spark, root)
    per_name = facts.groupBy("clean").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n").cast("bigint").alias("n"), F.count_distinct("client_id").alias("clients"))
    store = classify_clean(per_name, model, "clean").select(
        "clean", "prediction", "first_ts", "last_ts", "n", "clients")
    store.write.mode("overwrite").parquet(f"{root}/store")
    return spark.read.parquet(f"{root}/store")


def merge_label_batches(spark: SparkSession, root: str, names: DataFrame, batch_col: str) -> None:
    """Merge labelled names, one batch per value of ``batch_col``, in a
    single job.  Each batch overwrites only its own facts folder (dynamic
    partition overwrite), so merging a batch again changes nothing.  Rows
    with a NULL or empty-cleaning domain or a label that is not a class
    name (after lower-casing and trimming) are not merged."""
    rows = names.select(clean_name("domain").alias("clean"), lenient_label("label").alias("label"),
                        "name_id", "added_at", F.col(batch_col).cast("string").alias("_batch"),
                        F.col("domain").isNotNull().alias("_has"))
    rows = rows.filter(F.col("_has") & (F.col("clean") != "") & F.col("label").isin(CLASS_NAMES)).drop("_has")
    _write_batches(rows, root)


def build_label_store(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean name: the label of its latest row (ties by the
    largest name_id), that row's name_id and added_at, the first added_at
    and the number of distinct name_ids merged."""
    facts = _facts(spark, root)
    store = facts.groupBy("clean").agg(
        F.max_by(F.struct("label", "name_id", "added_at"), F.struct("added_at", "name_id")).alias("_last"),
        F.min("added_at").alias("first_added"),
        F.count_distinct("name_id").alias("versions"))
    store = store.select("clean", "_last.label", "_last.name_id", "_last.added_at", "first_added", "versions")
    store.write.mode("overwrite").parquet(f"{root}/store")
    return spark.read.parquet(f"{root}/store")

"""Curating the labelled-name store and building training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.names import clean_name, label_id
from namewatch.operators import curation, prepare, sampling
from namewatch.plans.common import (
    CLASS_LIST_SQL,
    out_path,
    sql_clean,
    sql_label_id,
    sql_seq_len,
    sql_tokens,
    sql_training_rows,
    sql_trim,
)
from namewatch.plans.ingest import training_rows
from namewatch.sources import read_table


def _store(spark, data_dir):
    return read_table(spark, data_dir, "labeled_names")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names that carry more than one class in the store."""
    return curation.label_conflicts(_store(spark, data_dir))


def dedupe_labeled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest row of each (clean name, label) with its copy count."""
    return curation.dedupe_labeled_names(_store(spark, data_dir))


def merge_labeled_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accepted training-file rows and the store into one row per
    clean name; write agreed names as the training table and conflicting
    names apart, and return both."""
    files = training_rows(spark, data_dir).select("clean", "label_id")
    store = curation.normalised_labeled(_store(spark, data_dir)).select("clean", "label_id")
    merged = curation.merge_label_sources(files, store)
    base = out_path(spark, out_dir, "merged_training")
    merged.filter(F.col("label_id").isNotNull()).write.mode("overwrite").parquet(f"{base}/agreed")
    merged.filter(F.col("label_id").isNull()).write.mode("overwrite").parquet(f"{base}/conflicts")
    cols = ["clean", "n_rows", "n_labels", "label_id"]
    return spark.read.parquet(f"{base}/agreed").select(*cols).unionByName(
        spark.read.parquet(f"{base}/conflicts").select(*cols))


def split_train_validation_test(spark: SparkSession, data_dir: str, seed: int = 7,
                                fractions=(0.8, 0.1, 0.1), out_dir: str | None = None) -> DataFrame:
    """Split exactly labelled, non-empty store rows by clean name; one
    table per split is written, and the union returned."""
    rows = _store(spark, data_dir).select("name_id", clean_name("domain").alias("clean"), label_id("label").alias("label_id"))
    rows = rows.filter((F.col("clean") != "") & (F.col("label_id") >= 0))
    split = curation.split_by_name(rows, seed, fractions)
    base = out_path(spark, out_dir, "splits")
    split.write.mode("overwrite").partitionBy("split").parquet(base)
    return spark.read.parquet(base).select("name_id", "clean", "label_id", "split")


def name_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-name length profile per exactly labelled class."""
    rows = _store(spark, data_dir).filter(F.col("label").isin(CLASS_NAMES))
    return prepare.name_length_profile(prepare.clean_domains(rows), "label")


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and shares per exactly labelled class."""
    rows = _store(spark, data_dir).filter(F.col("label").isin(CLASS_NAMES)).select("label", "domain")
    return prepare.token_frequencies(prepare.encode_domains(prepare.clean_domains(rows)), "label")


def balanced_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 123456,
                    epoch: int = 0) -> DataFrame:
    """One epoch's class-balanced draws from the accepted training rows.

    The five class counts are computed once (a map-side count) and give the
    number of draws when ``n`` is not set; the ranking reads the rows once
    more."""
    rows = training_rows(spark, data_dir).select("file_name", "line_no", "label_id")
    counts_rows = sampling.class_counts(rows).collect()  # five rows
    n_rows = sum(r["n"] for r in counts_rows)
    ranked = sampling.rank_within_class(rows, ["file_name", "line_no"], n_rows)
    counts = spark.createDataFrame([(r["label_id"], r["n"]) for r in counts_rows], "label_id INT, n BIGINT")
    return sampling.balanced_sample(ranked, n_rows if n is None else n, seed, epoch, counts).select("step", "file_name", "line_no", "label_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights of the accepted training rows."""
    return sampling.class_weights(training_rows(spark, data_dir).select("label_id"))


# Reference queries (DuckDB SQL over the tables as views).

_NORMALISED_STORE_SQL = f"""
SELECT * FROM (SELECT name_id, domain, source, added_at, {sql_clean('domain')} AS clean,
                      lower({sql_trim('label')}) AS norm_label
               FROM labeled_names WHERE domain IS NOT NULL)
WHERE clean <> '' AND list_contains({CLASS_LIST_SQL}, norm_label)"""

LABEL_CONFLICTS_SQL = f"""
SELECT clean, count(*) AS n_rows, list_sort(list_distinct(list(norm_label))) AS labels,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM ({_NORMALISED_STORE_SQL})
GROUP BY clean HAVING count(DISTINCT norm_label) >= 2"""

DEDUPE_LABELED_NAMES_SQL = f"""
SELECT clean, label, name_id, domain, source, copies
FROM (SELECT *, row_number() OVER (PARTITION BY clean, label ORDER BY added_at, name_id) AS rn,
             count(*) OVER (PARTITION BY clean, label) AS copies
      FROM (SELECT {sql_clean('domain')} AS clean, lower({sql_trim('label')}) AS label,
                   name_id, domain, source, added_at
            FROM labeled_names WHERE domain IS NOT NULL AND label IS NOT NULL)
      WHERE clean <> '')
WHERE rn = 1"""

NAME_LENGTH_PROFILE_SQL = f"""
SELECT label, count(*) AS n, count(*) FILTER (WHERE len = 0) AS n_empty,
       count(*) FILTER (WHERE len > 100) AS n_truncated, CAST(min(len) AS INTEGER) AS min_len,
       CAST(max(len) AS INTEGER) AS max_len, avg(len) AS mean_len
FROM (SELECT label, length({sql_clean('domain')}) AS len FROM labeled_names
      WHERE list_contains({CLASS_LIST_SQL}, label))
GROUP BY label"""

TOKEN_FREQUENCIES_SQL = f"""
WITH encoded AS (
  SELECT label, {sql_tokens('clean')} AS tokens, {sql_seq_len('clean')} AS seq_len
  FROM (SELECT label, {sql_clean('domain')} AS clean FROM labeled_names
        WHERE list_contains({CLASS_LIST_SQL}, label))),
counted AS (
  SELECT label, token, count(*) AS n
  FROM (SELECT label, unnest(list_slice(tokens, 1, seq_len)) AS token FROM encoded)
  WHERE token > 0 GROUP BY label, token)
SELECT label, CAST(token AS INTEGER) AS token, n, n / sum(n) OVER (PARTITION BY label) AS share FROM counted"""

CLASS_WEIGHTS_SQL = f"""
WITH rows AS ({sql_training_rows()}),
ids AS (SELECT CAST(unnest(range(5)) AS INTEGER) AS label_id),
counts AS (SELECT label_id, count(*) AS n FROM rows GROUP BY label_id)
SELECT i.label_id, coalesce(c.n, 0) AS n,
       CASE WHEN coalesce(c.n, 0) = 0 THEN NULL
            ELSE (SELECT count(*) FROM rows) / (5.0 * c.n) * CASE WHEN i.label_id = 2 THEN 1.8 ELSE 1.0 END
       END::DOUBLE AS weight
FROM ids i LEFT JOIN counts c USING (label_id)"""

MERGE_LABELED_SOURCES_SQL = f"""
WITH rows AS (
  SELECT clean, label_id FROM ({sql_training_rows()})
  UNION ALL
  SELECT clean, {sql_label_id('norm_label')} FROM ({_NORMALISED_STORE_SQL}))
SELECT clean, count(*) AS n_rows, CAST(count(DISTINCT label_id) AS INTEGER) AS n_labels,
       CAST(CASE WHEN count(DISTINCT label_id) = 1 THEN min(label_id) END AS INTEGER) AS label_id
FROM rows WHERE clean <> '' GROUP BY clean"""


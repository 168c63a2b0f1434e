"""Reading, validating, cleaning and encoding labelled names."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.operators import prepare
from namewatch.operators.model_table import check_models, load_model, read_model, save_model
from namewatch.plans.common import (
    CLASS_LIST_SQL,
    LABELED_FILES_SQL,
    LABELED_PREFIXES,
    name_lines,
    out_path,
    sql_clean,
    sql_label_id,
    sql_seq_len,
    sql_strict_rows,
    sql_strip_cr,
    sql_tokens,
    sql_training_rows,
    sql_trim,
    sql_validated,
)
from namewatch.sources import (
    parse_labeled_lenient,
    parse_labeled_strict,
    parse_score_names,
    read_table,
    read_text_lines,
    validate_labeled_rows,
    write_labeled_csv,
)
from namewatch.sources.writers import writable_labeled


def read_labeled_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and test files read by position."""
    return parse_labeled_strict(name_lines(spark, data_dir, *LABELED_PREFIXES))


def read_labeled_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and test files read leniently."""
    return parse_labeled_lenient(name_lines(spark, data_dir, *LABELED_PREFIXES))


def read_score_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names to score from the score files."""
    return parse_score_names(name_lines(spark, data_dir, "score/"))


def _written_by_status(tagged: DataFrame, path: str) -> DataFrame:
    """Write tagged rows in one pass, one folder for the accepted rows and one
    for each reject reason (the quarantine), and read them back."""
    rows = tagged.withColumn("status", F.coalesce("reject_reason", F.lit("accepted")))
    rows.write.mode("overwrite").partitionBy("status").parquet(path)
    return tagged.sparkSession.read.schema(rows.schema).parquet(path)


def validate_labeled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag strictly read rows, write them by status and return them."""
    tagged = validate_labeled_rows(read_labeled_strict(spark, data_dir))
    return _written_by_status(tagged, out_path(spark, out_dir, "validated")).select(
        "file_name", "line_no", "domain", "label", "label_id", "reject_reason")


def encode_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of every stored label (exact match, else -1)."""
    return prepare.encode_labels(read_table(spark, data_dir, "labeled_names").select("name_id", "label"))


def training_rows(spark: SparkSession, data_dir: str, prefix: str = "train/") -> DataFrame:
    """Accepted, cleaned and encoded rows of one kind of labelled file."""
    return prepare.accepted_encoded(parse_labeled_strict(name_lines(spark, data_dir, prefix)))


def prepare_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strictly read the training files, encode the accepted lines and return
    the encoded table.

    Writes ``lines`` (all lines by status, rejected ones with their reason),
    ``encoded``, ``profile`` (counts per class and reject reason) and
    ``first_examples`` (three encoded rows of each class)."""
    base = out_path(spark, out_dir, "training_set")
    tagged = _written_by_status(
        validate_labeled_rows(parse_labeled_strict(name_lines(spark, data_dir, "train/"))), f"{base}/lines")
    prepare.accepted_encoded(tagged.filter(F.col("status") == "accepted")).write.mode("overwrite").parquet(
        f"{base}/encoded")
    encoded = spark.read.parquet(f"{base}/encoded")
    prepare.dataset_profile(tagged).coalesce(1).write.mode("overwrite").parquet(f"{base}/profile")
    prepare.first_examples(encoded).coalesce(1).write.mode("overwrite").parquet(f"{base}/first_examples")
    return encoded


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, per-class and per-reason counts of the training files."""
    tagged = validate_labeled_rows(parse_labeled_strict(name_lines(spark, data_dir, "train/")))
    return prepare.dataset_profile(tagged)


def first_examples_per_class(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """First ``k`` accepted encoded training rows of each class in file order."""
    rows = prepare.first_examples(training_rows(spark, data_dir), k=k, by="label_id")
    return rows.select("label_id", F.col("rank").cast("int"), "file_name", "line_no", "clean", "tokens", "seq_len")


def clean_query_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean name of every logged query."""
    log = read_table(spark, data_dir, "dns_queries").select("query_id", "qname")
    return prepare.clean_domains(log, "qname")


def encode_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequences of every stored labelled name."""
    names = read_table(spark, data_dir, "labeled_names").select("name_id", "domain")
    return prepare.encode_domains(prepare.clean_domains(names)).select("name_id", "clean", "tokens", "seq_len")


def one_hot_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position one-hot vectors of every stored labelled name."""
    return prepare.one_hot_sequences(encode_store_names(spark, data_dir), "name_id")


def _row_digest(rows: DataFrame) -> tuple:
    """Equal for tables with the same rows in any order, repeats counted."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("domain", "label").cast("decimal(38,0)"))).first())


def write_labeled_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled-name store as headed ``domain,label`` files and
    return what the strict reader reads back; a difference is an error."""
    base = out_path(spark, out_dir, "labeled_csv")
    store = read_table(spark, data_dir, "labeled_names")
    write_labeled_csv(store, base, mode="overwrite")
    back = parse_labeled_strict(read_text_lines(spark, f"{base}/*.csv", root=base)).select("domain", "label")
    if _row_digest(back) != _row_digest(writable_labeled(store)):
        raise ValueError(f"the files in {base} do not hold the rows written to them")
    return back


def load_model_checked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completeness check of every stored model.

    Each valid model is loaded, saved to a new folder ``<out_dir>/<n>`` and loaded
    from there; a difference is an error."""
    base = out_path(spark, out_dir, "checked_models")
    weights = read_table(spark, data_dir, "model_weights")
    checked = check_models(weights)
    for i, r in enumerate(checked.where("valid").orderBy("model_id").collect()):  # a row per model
        model = load_model(weights, r.model_id)
        save_model(spark, model, f"{base}/{i}", r.model_id)
        if not np.array_equal(read_model(spark, f"{base}/{i}", r.model_id).flat(), model.flat()):
            raise ValueError(f"{base}/{i} does not hold the model {r.model_id!r} written to it")
    return checked


# Reference queries (DuckDB SQL over the tables as views) stating what each
# job above returns.

READ_LABELED_STRICT_SQL = sql_strict_rows(LABELED_FILES_SQL)

READ_LABELED_LENIENT_SQL = f"""
SELECT file_name, line_no, domain, label, {sql_label_id('label')} AS label_id
FROM (SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
             split_part(t, ',', 1) AS domain, lower({sql_trim("split_part(t, ',', 2)")}) AS label
      FROM (SELECT file_name, line_no, {sql_strip_cr('line')} AS t FROM name_lines WHERE {LABELED_FILES_SQL})
      WHERE length(t) - length(replace(t, ',', '')) = 1)
WHERE list_contains({CLASS_LIST_SQL}, label)"""

READ_SCORE_NAMES_SQL = f"""
WITH named AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, split_part({sql_strip_cr('line')}, ',', 1) AS domain
  FROM name_lines WHERE starts_with(file_name, 'score/')),
kept AS (SELECT * FROM named WHERE domain <> ''),
firsts AS (SELECT file_name, min(line_no) AS first_line FROM kept GROUP BY file_name)
SELECT k.file_name, k.line_no, k.domain
FROM kept k JOIN firsts f ON k.file_name = f.file_name
WHERE NOT (k.line_no = f.first_line AND k.domain IN ('domain', 'Domain', 'query'))"""

VALIDATE_LABELED_ROWS_SQL = sql_validated(LABELED_FILES_SQL)

ENCODE_LABELS_SQL = f"SELECT name_id, label, {sql_label_id('label')} AS label_id FROM labeled_names"

DATASET_PROFILE_SQL = f"""
WITH v AS ({sql_validated("starts_with(file_name, 'train/')")}),
classes AS (SELECT unnest({CLASS_LIST_SQL}) AS label, CAST(unnest(range(5)) AS INTEGER) AS label_id),
reasons AS (SELECT unnest(['empty', 'unknown_label']) AS reason)
SELECT 'accepted' AS metric, CAST(NULL AS VARCHAR) AS label,
       (SELECT count(*) FROM v WHERE reject_reason IS NULL) AS n
UNION ALL
SELECT 'class', c.label, (SELECT count(*) FROM v WHERE reject_reason IS NULL AND v.label_id = c.label_id)
FROM classes c
UNION ALL
SELECT 'rejected', r.reason, (SELECT count(*) FROM v WHERE v.reject_reason = r.reason) FROM reasons r"""

PREPARE_TRAINING_SET_SQL = sql_training_rows()

FIRST_EXAMPLES_PER_CLASS_SQL = f"""
SELECT label_id, CAST(rank AS INTEGER) AS rank, file_name, line_no, clean, tokens, seq_len
FROM (SELECT *, row_number() OVER (PARTITION BY label_id ORDER BY file_name, line_no) AS rank
      FROM ({sql_training_rows()}))
WHERE rank <= 3"""

CLEAN_DOMAINS_SQL = f"SELECT query_id, qname, {sql_clean('qname')} AS clean FROM dns_queries"

ENCODE_DOMAINS_SQL = f"""
SELECT name_id, clean, {sql_tokens('clean')} AS tokens, {sql_seq_len('clean')} AS seq_len
FROM (SELECT name_id, {sql_clean('domain')} AS clean FROM labeled_names)"""

ONE_HOT_SEQUENCES_SQL = f"""
SELECT name_id, CAST(pos AS INTEGER) AS pos, CAST(tokens[pos + 1] AS INTEGER) AS token,
       list_transform(range(40), lambda k: CASE WHEN k = tokens[pos + 1] AND k > 0 THEN 1.0::DOUBLE
                                                ELSE 0.0::DOUBLE END) AS vector
FROM (SELECT name_id, tokens, unnest(range(seq_len)) AS pos FROM ({ENCODE_DOMAINS_SQL}))"""

WRITE_LABELED_CSV_SQL = """
SELECT domain, label FROM labeled_names
WHERE domain IS NOT NULL AND label IS NOT NULL
  AND NOT regexp_matches(domain, '[,\r\n]') AND NOT regexp_matches(label, '[,\r\n]')"""

LOAD_MODEL_CHECKED_SQL = """
WITH d AS (
  SELECT model_id,
         min(value) FILTER (WHERE row = 0) AS lo0, max(value) FILTER (WHERE row = 0) AS hi0,
         min(value) FILTER (WHERE row = 1) AS lo1, max(value) FILTER (WHERE row = 1) AS hi1,
         min(value) FILTER (WHERE row = 2) AS lo2, max(value) FILTER (WHERE row = 2) AS hi2
  FROM model_weights WHERE tensor = 'dims' GROUP BY model_id),
dims AS (
  SELECT model_id, CASE WHEN lo0 = floor(lo0) THEN CAST(lo0 AS INTEGER) END AS hidden_size,
         coalesce(lo0 = hi0 AND lo1 = hi1 AND lo2 = hi2 AND lo0 >= 1 AND lo0 = floor(lo0)
                  AND lo1 = lo0 + 40 AND lo2 = 5, false) AS dims_ok
  FROM d),
cells AS (
  SELECT model_id, tensor, row, col, count(*) AS copies,
         max(CASE WHEN isnan(value) OR isinf(value) THEN 1 ELSE 0 END) AS bad
  FROM model_weights WHERE tensor <> 'dims' GROUP BY ALL),
shaped AS (
  SELECT c.*, dm.hidden_size AS h,
         CASE WHEN tensor IN ('w_forget', 'w_input', 'w_output', 'w_candidate',
                              'b_forget', 'b_input', 'b_output', 'b_candidate') THEN dm.hidden_size
              WHEN tensor IN ('w_head', 'b_head') THEN 5 END AS nrows,
         CASE WHEN tensor IN ('w_forget', 'w_input', 'w_output', 'w_candidate') THEN dm.hidden_size + 40
              WHEN tensor IN ('b_forget', 'b_input', 'b_output', 'b_candidate', 'b_head') THEN 1
              WHEN tensor = 'w_head' THEN dm.hidden_size END AS ncols
  FROM cells c LEFT JOIN dims dm USING (model_id)),
per_model AS (
  SELECT model_id, sum(copies) AS n_values,
         count(*) FILTER (WHERE nrows IS NOT NULL AND row >= 0 AND row < nrows AND col >= 0 AND col < ncols) AS n_in,
         count(*) FILTER (WHERE NOT coalesce(nrows IS NOT NULL AND row >= 0 AND row < nrows
                                              AND col >= 0 AND col < ncols, false)) AS n_out,
         max(copies) AS max_copies, max(bad) AS bad
  FROM shaped GROUP BY model_id),
models AS (SELECT DISTINCT model_id FROM model_weights)
SELECT m.model_id, dm.hidden_size, CAST(coalesce(p.n_values, 0) AS BIGINT) AS n_values,
       reason IS NULL AS valid, reason
FROM (SELECT m.model_id,
             CASE WHEN NOT coalesce(dm.dims_ok, false) THEN 'dims'
                  WHEN coalesce(p.n_in, 0) <> 4 * dm.hidden_size * (dm.hidden_size + 40) + 4 * dm.hidden_size
                                              + 5 * dm.hidden_size + 5
                       OR coalesce(p.n_out, 0) > 0 THEN 'missing'
                  WHEN p.max_copies > 1 THEN 'duplicate'
                  WHEN p.bad = 1 THEN 'non_finite' END AS reason
      FROM models m LEFT JOIN dims dm USING (model_id) LEFT JOIN per_model p USING (model_id)) m
LEFT JOIN dims dm USING (model_id) LEFT JOIN per_model p USING (model_id)"""

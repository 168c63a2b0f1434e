"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators.model_table import RecurrentModel, load_model
from namewatch.session import scratch_path, ship_package
from namewatch.sources import lines_under, read_table

DEFAULT_MODEL = "lstm_h32_a"
LABELED_PREFIXES = ("train/", "validation/", "test/")


def name_lines(spark: SparkSession, data_dir: str, *prefixes: str) -> DataFrame:
    """Delivered text files as a line table, restricted to file prefixes."""
    return lines_under(read_table(spark, data_dir, "name_lines").select("file_name", "line_no", "line"), *prefixes)


def model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> RecurrentModel:
    """A checked stored model; invalid models are refused.

    ``model_id`` names a model of the data folder, or, if it has a slash, is
    the path of a weight table with one model, as training writes it to
    ``<out_dir>/model``.
    """
    ship_package(spark)
    if "/" in model_id:
        weights = spark.read.parquet(model_id)
        names = [r[0] for r in weights.select("model_id").distinct().limit(2).collect()]
        if len(names) != 1:
            raise ValueError(f"{model_id} must hold one model")
        return load_model(weights, names[0])
    return load_model(read_table(spark, data_dir, "model_weights"), model_id)


def out_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


# SQL text shared by the reference queries kept beside each job.  They state
# in DuckDB SQL what a job returns, over the tables registered as views under
# their own names, and the tests compare each job with its query.

CLASS_LIST_SQL = "['benign', 'dga', 'phishing', 'tunneling', 'c2']"
LABELED_FILES_SQL = ("(starts_with(file_name, 'train/') OR starts_with(file_name, 'validation/')"
                     " OR starts_with(file_name, 'test/'))")


def sql_strip_cr(col: str) -> str:
    return rf"regexp_replace({col}, '\r$', '')"


def sql_clean(col: str) -> str:
    return (rf"regexp_replace(lower(regexp_replace(coalesce({col}, ''), '[^A-Za-z0-9._\-]', '', 'g')),"
            r" '\.$', '')")


def sql_trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def sql_label_id(col: str) -> str:
    return f"CAST(coalesce(list_position({CLASS_LIST_SQL}, {col}) - 1, -1) AS INTEGER)"


def sql_tokens(col: str) -> str:
    return (f"CAST(list_transform(string_split(rpad(substr({col}, 1, 100), 100, ' '), ''),"
            " lambda ch: instr('abcdefghijklmnopqrstuvwxyz0123456789.-_', ch)) AS INTEGER[])")


def sql_seq_len(col: str) -> str:
    return f"CAST(greatest(1, least(length({col}), 100)) AS INTEGER)"


def sql_strict_rows(prefix_condition: str) -> str:
    """Strictly read labelled lines of the files matching a condition."""
    t = sql_strip_cr("line")
    return f"""
      SELECT file_name, line_no,
             split_part(t, ',', 1) AS domain,
             CASE WHEN instr(t, ',') > 0 THEN substr(t, instr(t, ',') + 1) ELSE '' END AS label
      FROM (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {t} AS t
            FROM name_lines WHERE {prefix_condition} AND line_no <> 1)"""


def sql_validated(prefix_condition: str) -> str:
    return f"""
      SELECT file_name, line_no, domain, label, {sql_label_id('label')} AS label_id,
             CASE WHEN domain = '' OR label = '' THEN 'empty'
                  WHEN {sql_label_id('label')} = -1 THEN 'unknown_label' END AS reject_reason
      FROM ({sql_strict_rows(prefix_condition)})"""


def sql_training_rows(prefix_condition: str = "starts_with(file_name, 'train/')") -> str:
    return f"""
      SELECT file_name, line_no, clean, {sql_tokens('clean')} AS tokens, {sql_seq_len('clean')} AS seq_len, label_id
      FROM (SELECT file_name, line_no, {sql_clean('domain')} AS clean, label_id
            FROM ({sql_validated(prefix_condition)}) WHERE reject_reason IS NULL)"""

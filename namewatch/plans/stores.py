"""Day-by-day merges of the query log and the labelled-name store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.time import utc_day
from namewatch.operators import stores
from namewatch.plans.common import CLASS_LIST_SQL, DEFAULT_MODEL, model, out_path, sql_clean, sql_trim
from namewatch.sources import read_table


def _day_rows(df: DataFrame, col: str, day: dt.date) -> DataFrame:
    """Rows of one UTC day, as a range on the raw column so that the
    condition is pushed into the Parquet scan."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def upsert_name_verdicts(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                         out_dir: str | None = None) -> DataFrame:
    """Merge the log into the name-verdict store, one batch per UTC day of
    ``received_at`` (all days written by one job)."""
    root = out_path(spark, out_dir, "name_verdicts")
    log = read_table(spark, data_dir, "dns_queries").select("query_id", "ts", "received_at", "client_id", "qname")
    stores.merge_query_batches(spark, root, log, utc_day("received_at"))
    return stores.build_verdict_store(spark, root, model(spark, data_dir, model_id))


def merge_log_day(spark: SparkSession, data_dir: str, day: dt.date, out_dir: str) -> None:
    """Merge the queries that arrived on one UTC day into an existing
    name-verdict store, as a daily load does; the day's range is pushed
    into the Parquet scan."""
    log = read_table(spark, data_dir, "dns_queries").select("query_id", "ts", "received_at", "client_id", "qname")
    stores.merge_query_batch(spark, out_dir.rstrip("/"), _day_rows(log, "received_at", day), day.isoformat())


def upsert_labeled_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the labelled names into the current name-to-label store, one
    batch per UTC day of ``added_at`` (all days written by one job)."""
    root = out_path(spark, out_dir, "label_store")
    names = read_table(spark, data_dir, "labeled_names")
    stores.merge_label_batches(spark, root, names.withColumn("_day", utc_day("added_at")), "_day")
    return stores.build_label_store(spark, root)


# Reference query (DuckDB SQL over the tables as views): the final store.

UPSERT_LABELED_NAMES_SQL = f"""
WITH rows AS (
  SELECT * FROM (SELECT {sql_clean('domain')} AS clean, lower({sql_trim('label')}) AS label, name_id, added_at
                 FROM labeled_names WHERE domain IS NOT NULL)
  WHERE clean <> '' AND list_contains({CLASS_LIST_SQL}, label)),
latest AS (SELECT clean, label, name_id, added_at,
                  row_number() OVER (PARTITION BY clean ORDER BY added_at DESC, name_id DESC) AS rn
           FROM rows),
per_name AS (SELECT clean, min(added_at) AS first_added, count(DISTINCT name_id) AS versions
             FROM rows GROUP BY clean)
SELECT l.clean, l.label, l.name_id, l.added_at, p.first_added, p.versions
FROM latest l JOIN per_name p USING (clean) WHERE l.rn = 1"""

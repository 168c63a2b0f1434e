"""Jobs over the DNS query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.names import clean_name
from namewatch.operators import querylog
from namewatch.plans.common import DEFAULT_MODEL, model, out_path, sql_clean
from namewatch.sources import read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "dns_queries")


CLASSIFIED_COLUMNS = ("query_id", "ts", "client_id", "clean", "prediction", "confidence_pct")


def classified_log(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                   scored_dir: str | None = None) -> DataFrame:
    """The replay-free log with clean names and verdicts.

    With ``scored_dir``, the log written by :func:`classify_query_log` is
    read instead of scoring the log again, so a batch of reports scores
    every query once; its ``day`` partitions let day filters skip files."""
    if scored_dir:
        return spark.read.parquet(scored_dir).select(*CLASSIFIED_COLUMNS)
    return querylog.classify_log(_log(spark, data_dir), model(spark, data_dir, model_id))


def _threat_names(spark: SparkSession, data_dir: str, model_id: str, scored_dir: str | None) -> DataFrame:
    if scored_dir:
        return querylog.threat_name_stats(classified_log(spark, data_dir, model_id, scored_dir))
    return querylog.threat_name_stats(querylog.delivered_queries(_log(spark, data_dir)), model(spark, data_dir, model_id))


def describe_predictions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every logged query (replays included) with its predicted class's
    display name and description."""
    from namewatch.operators.scoring import classify_domains
    rows = _log(spark, data_dir).select("query_id", "qname")
    scored = classify_domains(rows, model(spark, data_dir, model_id), raw_col="qname")
    info = F.broadcast(read_table(spark, data_dir, "class_info").select(
        F.col("label_id").alias("prediction"), "class_name", "description"))  # five rows
    return scored.join(info, "prediction", "left").select("query_id", "prediction", "class_name", "description")


def client_threat_summary(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                          scored_dir: str | None = None) -> DataFrame:
    return querylog.client_threat_summary(classified_log(spark, data_dir, model_id, scored_dir))


def top_threat_names(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, k: int = 20,
                     scored_dir: str | None = None) -> DataFrame:
    return querylog.top_threat_names(_threat_names(spark, data_dir, model_id, scored_dir), k)


def threat_first_seen(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                      scored_dir: str | None = None) -> DataFrame:
    return _threat_names(spark, data_dir, model_id, scored_dir).select(
        "clean", "prediction", "first_ts", "last_ts", "n", "clients", "first_client")


def approx_top_threat_names(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, k: int = 100,
                            scored_dir: str | None = None) -> DataFrame:
    return querylog.heavy_threat_names(classified_log(spark, data_dir, model_id, scored_dir), k)


def approx_name_length_quantiles(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                                 scored_dir: str | None = None) -> DataFrame:
    return querylog.length_quantiles(classified_log(spark, data_dir, model_id, scored_dir))


# Reference queries (DuckDB SQL over the tables as views).

LATE_ARRIVAL_REPORT_SQL = """
WITH rows AS (SELECT ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag
              FROM (SELECT DISTINCT * FROM dns_queries)),
per_arrival AS (SELECT received_at, max(ts) AS latest FROM rows GROUP BY received_at),
prior AS (SELECT received_at,
                 max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
          FROM per_arrival)
SELECT CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE lag > 600) AS late,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE ts < prior_ts) AS out_of_order
FROM rows JOIN prior USING (received_at)
GROUP BY 1"""


NAMED_QUERIES_SQL = f"""
SELECT * FROM (SELECT {sql_clean('qname')} AS clean, client_id, ts
               FROM (SELECT DISTINCT query_id, ts, client_id, qname FROM dns_queries))
WHERE clean <> ''"""

BEACON_NAMES_SQL = f"""
WITH beats AS (
  SELECT clean, p AS period_s, count(*) AS n, count(DISTINCT client_id) AS clients, min(ts) AS first_ts,
         max(ts) AS last_ts, sqrt(avg(cos(a)) ** 2 + avg(sin(a)) ** 2) AS strength
  FROM (SELECT *, 2 * pi() * (epoch_us(ts) % (p * 1000000)) / (p * 1000000) AS a
        FROM ({NAMED_QUERIES_SQL}), (SELECT unnest([30, 60, 120, 300]) AS p))
  GROUP BY clean, p HAVING count(*) >= 10)
SELECT clean, period_s, strength, n, clients, first_ts, last_ts
FROM (SELECT *, max(strength) OVER (PARTITION BY clean) AS strongest FROM beats)
WHERE strongest >= 0.9 AND strength >= strongest - 1e-9
QUALIFY row_number() OVER (PARTITION BY clean ORDER BY period_s DESC) = 1"""

LOOKALIKE_NAMES_SQL = f"""
WITH known AS (SELECT DISTINCT {sql_clean('domain')} AS known FROM labeled_names WHERE label = 'benign'),
suspects AS (SELECT clean AS suspect, count(*) AS n, count(DISTINCT client_id) AS clients, min(ts) AS first_ts
             FROM ({NAMED_QUERIES_SQL}) WHERE clean NOT IN (SELECT known FROM known) GROUP BY clean)
SELECT suspect, known, n, clients, first_ts
FROM suspects JOIN known ON abs(length(suspect) - length(known)) <= 1 AND levenshtein(suspect, known) = 1
WHERE known <> ''"""

TUNNEL_TRAFFIC_SQL = f"""
WITH names AS (
  SELECT client_id, name, string_split(name, '.') AS labels, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
  FROM (SELECT client_id, ts, trim(regexp_replace(clean, '\\.+', '.', 'g'), '.') AS name FROM ({NAMED_QUERIES_SQL}))
  GROUP BY client_id, name),
below AS (SELECT *, unnest(range(2, len(labels))) AS k FROM names)
SELECT client_id, array_to_string(labels[-k:], '.') AS domain, count(*) AS names,
       CAST(sum(length(array_to_string(labels[:len(labels) - k], ''))) AS BIGINT) AS chars,
       CAST(sum(n) AS BIGINT) AS queries, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM below GROUP BY 1, 2 HAVING count(*) >= 5 AND chars >= 30 * count(*)"""

FAILED_LOOKUP_BURSTS_SQL = f"""
WITH failed AS (SELECT * FROM (SELECT {sql_clean('qname')} AS clean, client_id, ts
                               FROM (SELECT DISTINCT query_id, ts, client_id, qname FROM dns_queries
                                     WHERE rcode = 'NXDOMAIN')) WHERE clean <> ''),
stretches AS (SELECT a.client_id, a.ts, count(DISTINCT b.clean) AS names
              FROM (SELECT DISTINCT client_id, ts FROM failed) a
              JOIN failed b ON a.client_id = b.client_id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 1 HOUR
              GROUP BY a.client_id, a.ts),
peaks AS (SELECT client_id, names AS peak_names, ts AS peak_start FROM stretches
          QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY names DESC, ts) = 1)
SELECT client_id, failed, names, peak_names, peak_start
FROM (SELECT client_id, count(*) AS failed, count(DISTINCT clean) AS names FROM failed GROUP BY client_id)
JOIN peaks USING (client_id)"""

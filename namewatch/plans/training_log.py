"""Reports over the per-example training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators import training_log
from namewatch.plans.common import out_path
from namewatch.sources import read_table


def _steps(spark, data_dir):
    return read_table(spark, data_dir, "train_steps")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_log.epoch_metrics(_steps(spark, data_dir))


def loss_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_log.loss_anomalies(_steps(spark, data_dir))


def spike_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_log.spike_epochs(training_log.epoch_metrics(_steps(spark, data_dir)))


def train_history_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The epoch history of all training runs with loss spikes and anomalies.
    The step log is read once, into one stored row per epoch."""
    base = out_path(spark, out_dir, "step_summary")
    training_log.step_summary(_steps(spark, data_dir)).write.mode("overwrite").parquet(base)
    return training_log.history_report(read_table(spark, data_dir, "train_epochs"), spark.read.parquet(base))


# Reference queries (DuckDB SQL over the tables as views).

EPOCH_METRICS_SQL = """
SELECT run_id, epoch, count(*) FILTER (WHERE used) AS used_steps,
       coalesce(sum(loss) FILTER (WHERE used), 0.0) AS total_loss,
       CASE WHEN count(*) FILTER (WHERE used) > 0
            THEN sum(loss) FILTER (WHERE used) / count(*) FILTER (WHERE used) ELSE 0.0 END AS mean_loss,
       CASE WHEN count(*) FILTER (WHERE used) > 0
            THEN count(*) FILTER (WHERE used AND prediction = label_id) / count(*) FILTER (WHERE used)
            ELSE 0.0 END AS train_accuracy,
       max(max_hidden) AS max_hidden,
       coalesce(max(max_weight) FILTER (WHERE used), 0.0) AS max_weight
FROM (SELECT *, NOT isnan(loss) AND loss <= 1e6 AS used FROM train_steps)
GROUP BY run_id, epoch"""

LOSS_ANOMALIES_SQL = """
SELECT run_id, epoch, step, label_id, loss, logits, kind
FROM (SELECT *, CASE WHEN isnan(loss) OR loss > 1e6 THEN 'explosion'
                     WHEN epoch >= 10 AND loss > 20 THEN 'spike' END AS kind
      FROM train_steps)
WHERE kind IS NOT NULL"""

SPIKE_EPOCHS_SQL = f"""
WITH RECURSIVE ordered AS (
  SELECT run_id, epoch, mean_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
  FROM ({EPOCH_METRICS_SQL})),
walk AS (
  SELECT run_id, k, epoch, mean_loss, 1e9::DOUBLE AS reference, mean_loss > 1.5e9 AS spike,
         CASE WHEN mean_loss > 1.5e9 THEN 1e9::DOUBLE ELSE mean_loss END AS next_ref
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.run_id, o.k, o.epoch, o.mean_loss, w.next_ref, o.mean_loss > 1.5 * w.next_ref,
         CASE WHEN o.mean_loss > 1.5 * w.next_ref THEN w.next_ref ELSE o.mean_loss END
  FROM walk w JOIN ordered o ON o.run_id = w.run_id AND o.k = w.k + 1)
SELECT run_id, epoch, mean_loss, reference, spike FROM walk"""


TRAIN_HISTORY_REPORT_SQL = f"""
WITH anomalies AS (
  SELECT run_id, epoch, count(*) FILTER (WHERE kind = 'explosion') AS explosions,
         count(*) FILTER (WHERE kind = 'spike') AS loss_spikes
  FROM ({LOSS_ANOMALIES_SQL}) GROUP BY run_id, epoch)
SELECT h.run_id, h.epoch, h.learning_rate, h.validation_accuracy,
       h.validation_accuracy > 0 AND NOT EXISTS (
         SELECT 1 FROM train_epochs e WHERE e.run_id = h.run_id AND e.epoch < h.epoch
           AND e.validation_accuracy >= h.validation_accuracy) AS improved,
       m.used_steps, m.mean_loss, m.train_accuracy, s.spike,
       coalesce(a.explosions, 0) AS explosions, coalesce(a.loss_spikes, 0) AS loss_spikes
FROM train_epochs h
LEFT JOIN ({EPOCH_METRICS_SQL}) m ON m.run_id = h.run_id AND m.epoch = h.epoch
LEFT JOIN ({SPIKE_EPOCHS_SQL}) s ON s.run_id = h.run_id AND s.epoch = h.epoch
LEFT JOIN anomalies a ON a.run_id = h.run_id AND a.epoch = h.epoch"""

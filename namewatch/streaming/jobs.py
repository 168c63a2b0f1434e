"""Streaming scoring, replay removal and running counts.

Sinks are restart-safe.  Append streams use the file sink, whose commit log
makes output exactly-once across restarts.  Aggregates run in update mode
into a per-batch sink: each micro-batch overwrites its own folder
``_batch=<id>``, so a batch re-run after a failure replaces rather than adds,
and :func:`read_latest` keeps the newest value per key.

Replay removal keeps every seen ``query_id`` in state unless a
``dedupe_watermark`` is given; with one, ids older than the watermark are
evicted and later replays of them can no longer be recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from namewatch import N_CLASSES
from namewatch.functions.names import clean_name
from namewatch.functions.time import hour_start
from namewatch.operators.model_table import RecurrentModel
from namewatch.operators.scoring import classify_clean

QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("qname", T.StringType()),
    T.StructField("qtype", T.StringType()),
    T.StructField("rcode", T.StringType()),
    T.StructField("verdict", T.StringType()),
])


def read_query_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The query feed as a stream of Parquet files with a fixed schema.

    A micro-batch has a fixed cost, so a feed of many small files is better limited by
    size than by number of files; only one limit may be given."""
    reader = spark.readStream.schema(QUERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def dedupe_stream(stream: DataFrame, dedupe_watermark: str | None = None) -> DataFrame:
    """Each ``query_id`` passes once; replays are exact copies.

    The watermark follows the arrival time, which a replay shares with its
    original, so a query that arrives long after its event is never dropped
    as late.
    """
    if dedupe_watermark:
        return stream.withWatermark("received_at", dedupe_watermark).dropDuplicatesWithinWatermark(["query_id"])
    return stream.dropDuplicates(["query_id"])


def _not_blank(col: str):
    return F.col(col).isNotNull() & (F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "") != "")


def _classify_by_name(rows: DataFrame, model: RecurrentModel) -> DataFrame:
    """Score cleaned rows; those with the same name go to one task, which scores
    the name once in a micro-batch."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return classify_clean(rows.repartition(cores, "clean"), model, "clean")


def classify_stream(stream: DataFrame, model: RecurrentModel) -> DataFrame:
    """Score every delivered query alone (replays give repeated rows); blank
    names are skipped and names that clean to empty are flagged."""
    rows = stream.filter(_not_blank("qname")).select(
        "query_id", "ts", "client_id", "qname", clean_name("qname").alias("clean"))
    scored = _classify_by_name(rows, model)
    return scored.select("query_id", "ts", "client_id", "qname", "clean",
                         (F.col("clean") == "").alias("empty"), "prediction", "confidence_pct")


def _classified_once(stream: DataFrame, model: RecurrentModel, dedupe_watermark: str | None) -> DataFrame:
    rows = dedupe_stream(stream, dedupe_watermark).select(
        "query_id", "ts", "client_id", clean_name("qname").alias("clean"))
    return _classify_by_name(rows, model)


def threat_windows(stream: DataFrame, model: RecurrentModel, dedupe_watermark: str | None = None) -> DataFrame:
    """Running counts per one-hour event-time window and predicted class
    (NULL for names that clean to empty).  Without a watermark on event
    time, late rows update their window whenever they arrive; state holds
    one row per (hour, class)."""
    scored = _classified_once(stream, model, dedupe_watermark)
    return scored.groupBy(hour_start("ts").alias("window_start"), F.col("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def client_threat_counts(stream: DataFrame, model: RecurrentModel, dedupe_watermark: str | None = None) -> DataFrame:
    """Running per-client counts of threat-class queries with the latest
    event time among them."""
    scored = _classified_once(stream, model, dedupe_watermark)
    threats = scored.filter(F.col("prediction").between(1, N_CLASSES - 1))
    return threats.groupBy("client_id", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts"))


def start_append(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once across restarts."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start(sink_path)


def start_upsert(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Write an aggregate's updated rows per micro-batch into
    ``<sink>/_batch=<id>``, overwriting that folder if the batch re-runs."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/_batch={batch_id}")

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def _latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of its newest batch, keeping ``_batch``."""
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v._batch").alias("_batch"))


def _sink_rows(spark: SparkSession, sink_path: str, snapshot_path: str | None) -> DataFrame:
    rows = spark.read.parquet(sink_path)
    if not snapshot_path:
        return rows
    snap = spark.read.parquet(snapshot_path)
    upto = snap.agg(F.max("_batch")).first()[0]  # one value: the newest batch the snapshot covers
    if upto is not None:
        rows = rows.filter(F.col("_batch") > F.lit(upto))  # prunes the older batch folders
    return snap.unionByName(rows.select(*snap.columns))


def read_latest(spark: SparkSession, sink_path: str, keys: list[str], snapshot_path: str | None = None) -> DataFrame:
    """Current value of every key in a per-batch sink: the row of its
    newest batch.  One aggregation keyed like the stream's state.  With a
    ``snapshot_path`` written by :func:`snapshot_latest`, only the snapshot
    and the batch folders after it are read."""
    latest = _latest_rows(_sink_rows(spark, sink_path, snapshot_path), keys)
    return latest.drop("_batch")


def snapshot_latest(spark: SparkSession, sink_path: str, keys: list[str], snapshot_path: str,
                    previous: str | None = None) -> DataFrame:
    """Write every key's current value, with the batch it came from, to
    ``snapshot_path`` (a new folder), starting from an earlier snapshot if
    given.  A long-running stream adds a folder per micro-batch; reading
    through a recent snapshot keeps the cost of :func:`read_latest` to the
    snapshot plus the batches after it.  Returns the written snapshot."""
    _latest_rows(_sink_rows(spark, sink_path, previous), keys).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)

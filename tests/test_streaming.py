"""Stream jobs: a feed replayed as files in arrival order, stopped half way
and restarted from its checkpoint, must equal the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namewatch import streaming
from namewatch.functions.names import clean_name
from namewatch.operators.model_table import load_model
from namewatch.operators.scoring import classify_clean
from namewatch.sources import read_table

CHUNKS = 6


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return read_table(spark, odd_dir, "dns_queries")


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return load_model(read_table(spark, odd_dir, "model_weights"), "lstm_h32_a")


def _run_twice(spark, log, base, build, start):
    """Write the feed in arrival-ordered chunks; run the stream over the
    first half, stop, add the rest and run again from the checkpoint."""
    ordered = log.withColumn("_k", F.ntile(CHUNKS).over(Window.orderBy("received_at", "query_id")))
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    for part in (range(1, CHUNKS // 2 + 1), range(CHUNKS // 2 + 1, CHUNKS + 1)):
        for k in part:
            ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{landing}/chunk={k:03d}")
        q = start(build(streaming.read_query_stream(spark, f"{landing}/*/*.parquet", 1)), sink, ckpt)
        q.awaitTermination()
        q.stop()
    return sink


def test_classify_stream_equals_batch(spark, log, stored, tmp_path):
    sink = _run_twice(spark, log, str(tmp_path), lambda s: streaming.classify_stream(s, stored),
                      streaming.start_append)
    got = spark.read.parquet(sink)
    rows = log.filter(F.col("qname").isNotNull()
                      & (F.regexp_replace("qname", r"(?U)^\s+|\s+$", "") != "")).select(
        "query_id", "ts", "client_id", "qname", clean_name("qname").alias("clean"))
    want = classify_clean(rows, stored, "clean").select(
        "query_id", "ts", "client_id", "qname", "clean", (F.col("clean") == "").alias("empty"),
        "prediction", "confidence_pct")
    key = ["query_id", "qname", "prediction", "confidence_pct"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == \
        sorted(map(tuple, want.select(*key).collect()), key=repr)


def test_dedupe_stream_passes_each_id_once(spark, log, tmp_path):
    sink = _run_twice(spark, log, str(tmp_path), streaming.dedupe_stream, streaming.start_append)
    got = spark.read.parquet(sink)
    assert got.count() == got.select("query_id").distinct().count() == log.select("query_id").distinct().count()


def test_client_counts_equal_batch(spark, log, stored, tmp_path):
    sink = _run_twice(spark, log, str(tmp_path), lambda s: streaming.client_threat_counts(s, stored),
                      streaming.start_upsert)
    got = streaming.read_latest(spark, sink, ["client_id", "prediction"])
    once = log.dropDuplicates(["query_id"]).select("client_id", "ts", clean_name("qname").alias("clean"))
    want = classify_clean(once, stored, "clean").filter(F.col("prediction").between(1, 4)).groupBy(
        "client_id", "prediction").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_snapshot_reads_equal_full_reads(spark, tmp_path):
    """Per-batch sink rows are made up for the test: keys updated in several
    batches, one key first seen after the snapshot."""
    sink = str(tmp_path / "sink")
    batches = {
        0: [(1, 10, 1), (2, 20, 1)],
        1: [(1, 11, 2)],
        2: [(3, 30, 1), (2, 21, 2)],
        3: [(1, 12, 3)],
        4: [(4, 40, 1), (3, 31, 2)],
        5: [(1, 13, 4)],
    }

    def write(ids):
        for i in ids:
            spark.createDataFrame(batches[i], "client_id BIGINT, prediction INT, n BIGINT").write.mode(
                "overwrite").parquet(f"{sink}/_batch={i}")

    write(range(4))
    first = str(tmp_path / "snap1")
    streaming.snapshot_latest(spark, sink, ["client_id"], first)
    write(range(4, 6))
    full = sorted(map(tuple, streaming.read_latest(spark, sink, ["client_id"]).collect()))
    through = sorted(map(tuple, streaming.read_latest(spark, sink, ["client_id"], snapshot_path=first).collect()))
    assert full == through == [(1, 13, 4), (2, 21, 2), (3, 31, 2), (4, 40, 1)]
    second = str(tmp_path / "snap2")
    streaming.snapshot_latest(spark, sink, ["client_id"], second, previous=first)
    again = sorted(map(tuple, streaming.read_latest(spark, sink, ["client_id"], snapshot_path=second).collect()))
    assert again == full


def test_watermark_keeps_late_queries(spark, tmp_path):
    """A query that arrives a day after its event passes; its replay does not.
    The rows are made up for the test."""
    import datetime as dt

    from namewatch import streaming

    at = lambda day, hour: dt.datetime(2026, 6, day, hour)
    rows = [(1, at(2, 10), at(2, 10)), (2, at(2, 11), at(2, 11)), (3, at(1, 9), at(2, 12)), (3, at(1, 9), at(2, 12)),
            (4, at(2, 13), at(2, 13))]
    for k, (query, ts, received) in enumerate(rows):
        row = (query, ts, received, 7, "a.example", "A", "NOERROR", None)
        spark.createDataFrame([row], streaming.QUERY_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/{k}"))
    stream = streaming.read_query_stream(spark, str(tmp_path / "in/*/*.parquet"), max_files_per_trigger=1)
    query = streaming.start_append(streaming.dedupe_stream(stream, "1 hour"), str(tmp_path / "out"), str(tmp_path / "state"))
    query.awaitTermination()
    got = [r.query_id for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(got) == [1, 2, 3, 4]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    """Rows made up for the test, in six files."""
    from namewatch import streaming

    rows = spark.range(6).selectExpr("id AS query_id", "timestamp_seconds(id) AS ts", "timestamp_seconds(id) AS received_at",
                                     "id AS client_id", "'a.example' AS qname", "'A' AS qtype", "'NOERROR' AS rcode",
                                     "cast(null AS string) AS verdict")
    rows.repartition(6, "query_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "in"))
    stream = streaming.read_query_stream(spark, str(tmp_path / "in"), max_bytes_per_trigger=1 << 20)
    query = streaming.start_append(streaming.dedupe_stream(stream), str(tmp_path / "out"), str(tmp_path / "state"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1

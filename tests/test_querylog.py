"""Query-log reports checked against SQL over the job's own classified log,
and the approximate reports against exact answers."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from namewatch.operators import querylog as querylog_ops
from namewatch.operators.model_table import load_model
from namewatch.plans import querylog, stores
from namewatch.sources import read_table


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_daily_merges_match_one_job(spark, data, request, tmp_path):
    """Merging the log one arrival day at a time, replaying one day, gives
    the store that the single all-days job writes."""
    import datetime as dt

    from namewatch.operators.stores import build_verdict_store
    from namewatch.plans.common import model

    data_dir = request.getfixturevalue(data)
    once = stores.upsert_name_verdicts(spark, data_dir, out_dir=str(tmp_path / "once"))
    daily = str(tmp_path / "daily")
    days = sorted({r[0] for r in spark.read.parquet(f"{data_dir}/dns_queries.parquet")
                   .select(F.to_date("received_at").alias("d")).distinct().collect()})
    for day in days + days[:1]:
        stores.merge_log_day(spark, data_dir, dt.date.fromisoformat(str(day)), daily)
    got = build_verdict_store(spark, daily, model(spark, data_dir))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.collect()))


def test_describe_predictions_one_row_per_query(spark, mid_dir):
    out = querylog.describe_predictions(spark, mid_dir)
    raw = spark.read.parquet(f"{mid_dir}/dns_queries.parquet")
    assert out.count() == raw.count()
    assert out.filter(F.col("prediction").isNull() != F.col("class_name").isNull()).count() == 0
    info = {r.label_id: (r.class_name, r.description) for r in spark.read.parquet(f"{mid_dir}/class_info.parquet").collect()}
    verdicts = {r.query_id: r.prediction for r in querylog.classified_log(spark, mid_dir).collect()}
    for r in out.collect():
        assert r.prediction == verdicts[r.query_id]
        assert (r.class_name, r.description) == info.get(r.prediction, (None, None))


def test_heavy_threat_names_among_many_unique_ones(spark):
    """Made-up names over many partitions, with far more distinct ones than the
    sketch tracks: one holds a third of the rows, most are unique, some are NULL."""
    names = (["hot.example"] * 20_000 + [f"warm{i % 30}.example" for i in range(21_000)]
             + [f"cold{i}.example" for i in range(20_000)] + [None] * 300)
    df = spark.createDataFrame([(x, 4) for x in names], "clean STRING, prediction INT").repartition(16)
    got = {r["clean"]: r["n"] for r in querylog_ops.heavy_threat_names(df, max_tracked=3000).collect()}
    assert set(got) == {"hot.example", *[f"warm{i}.example" for i in range(30)]}
    assert all(abs(n - (20_000 if x == "hot.example" else 700)) <= 4 / 3000 * 61_000 for x, n in got.items())


def test_all_names_above_a_hundredth_are_heavy(spark):
    """Eighty made-up names with an eightieth of the queries each."""
    rows = spark.range(8_000).selectExpr("concat('n', id % 80, '.test') as clean", "1 as prediction")
    got = {r["clean"]: r["n"] for r in querylog_ops.heavy_threat_names(rows).collect()}
    assert got == {f"n{i}.test": 100 for i in range(80)}


def test_heavy_threat_names_caps_at_k(spark):
    """Made-up classified rows: 60 names each hold about 1.3% of the threat
    queries, so more than k = 50 qualify; unique names and benign rows are
    noise.  Exactly k names come back, ranked by count, each within the
    stated error of its true count."""
    import collections

    rows = []
    for i in range(60):
        rows += [(f"heavy{i:02d}.example", 1 + i % 4)] * (100 + i)
    rows += [(f"noise{i}.example", 2) for i in range(2000)]
    rows += [("benign.example", 0)] * 3000
    df = spark.createDataFrame(rows, "clean STRING, prediction INT").repartition(8)
    truth = collections.Counter(c for c, p in rows if 1 <= p <= 4)
    total = sum(truth.values())
    got = querylog_ops.heavy_threat_names(df, k=50).collect()
    assert [r["rank"] for r in got] == list(range(1, 51))
    assert all(r["clean"] is not None and r["clean"].startswith("heavy") for r in got)
    ns = [r["n"] for r in got]
    assert ns == sorted(ns, reverse=True)
    for r in got:
        assert truth[r["clean"]] - 0.005 * total <= r["n"] <= truth[r["clean"]]


def test_each_name_of_the_log_is_scored_once(spark, small_dir, monkeypatch):
    scored = []
    real = querylog_ops.classify_clean
    monkeypatch.setattr(querylog_ops, "classify_clean", lambda df, *a, **k: scored.append(df) or real(df, *a, **k))
    log = read_table(spark, small_dir, "dns_queries")
    rows = querylog_ops.classify_log(log, load_model(read_table(spark, small_dir, "model_weights"), "lstm_h8"))
    assert rows.count() == log.distinct().count()
    assert scored[0].count() == rows.select("clean").distinct().count() < rows.count()

"""Scoring jobs checked against a plain per-name NumPy recurrence.

The reference here walks each name one character at a time with explicit
gate formulas, independent of the batched kernel the jobs use.
"""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.names import ALPHABET
from namewatch.operators import kernel
from namewatch.operators.model_table import load_model
from namewatch.operators.scoring import score_udf
from namewatch.plans import scoring
from namewatch.sources import read_table


def _sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x))


def reference_scores(model, clean: str, cell_clip=10.0):
    """Final hidden state, logits and probabilities of one clean name."""
    H = model.hidden_size
    tokens = [ALPHABET.find(ch) + 1 for ch in clean[:100]]
    steps = max(1, len(tokens))
    h, c = np.zeros(H), np.zeros(H)
    for t in range(steps):
        x = np.zeros(40)
        if t < len(tokens) and tokens[t] > 0:
            x[tokens[t]] = 1.0
        u = np.concatenate([x, h])
        z = np.clip(model.W @ u + model.b, -20, 20)
        f = np.array([_sigmoid(v) for v in z[:H]])
        i = np.array([_sigmoid(v) for v in z[H:2 * H]])
        o = np.array([_sigmoid(v) for v in z[2 * H:3 * H]])
        g = np.tanh(z[3 * H:])
        c = np.clip(f * c + i * g, -cell_clip, cell_clip)
        h = o * np.tanh(c)
    logits = model.Wy @ h + model.by
    e = np.exp(logits - logits.max())
    return h, logits, e / e.sum()


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return load_model(read_table(spark, small_dir, "model_weights"), "lstm_h32_a")


def test_classify_domains_matches_reference(spark, small_dir, stored):
    rows = scoring.classify_domains(spark, small_dir).orderBy("name_id").limit(120).collect()
    assert rows
    for r in rows:
        if r["clean"] == "":
            assert r["prediction"] is None and r["confidence_pct"] is None
            continue
        _, _, p = reference_scores(stored, r["clean"])
        assert r["prediction"] == int(np.argmax(p))
        assert r["confidence_pct"] == math.floor(100 * p.max() + 0.5)
        assert np.allclose(r["probability"], p, atol=1e-9)


def test_embeddings_and_head(spark, small_dir, stored):
    emb = {r["name_id"]: r["embedding"] for r in scoring.embed_domains(spark, small_dir).collect()}
    heads = scoring.score_embeddings(spark, small_dir).orderBy("name_id").limit(60).collect()
    names = {r["name_id"]: r["clean"] for r in scoring.classify_domains(spark, small_dir).collect()}
    for r in heads:
        h, logits, p = reference_scores(stored, names[r["name_id"]])
        assert np.allclose(emb[r["name_id"]], h, atol=1e-9)
        assert np.allclose(r["logits"], logits, atol=1e-9)
        assert np.allclose(r["probability"], p, atol=1e-9)


def test_cross_entropy_and_class_scores(spark, small_dir, stored):
    names = {r["name_id"]: r["clean"] for r in scoring.classify_domains(spark, small_dir).collect()}
    for r in scoring.cross_entropy_loss(spark, small_dir).orderBy("name_id").limit(60).collect():
        _, logits, p = reference_scores(stored, names[r["name_id"]])
        assert r["loss"] == pytest.approx(-math.log(p[r["label_id"]]), rel=1e-9, abs=1e-9)
    scores = scoring.class_scores(spark, small_dir)
    per_name = scores.groupBy("name_id").agg(F.count(F.lit(1)).alias("k"), F.sum("probability").alias("s"))
    assert per_name.filter((F.col("k") != 5) | (F.abs(F.col("s") - 1) > 1e-9)).count() == 0
    assert scores.filter(F.col("pct") != F.floor(F.col("probability") * 100 + 0.5)).count() == 0


def test_classify_one_name_empty_and_real(spark, small_dir, stored):
    row = scoring.classify_one_name(spark, small_dir, name="!!!").collect()
    assert len(row) == 1 and row[0]["clean"] == "" and row[0]["prediction"] is None
    row = scoring.classify_one_name(spark, small_dir, name="Login-Paypa1.Example.com.").collect()[0]
    _, _, p = reference_scores(stored, "login-paypa1.example.com")
    assert row["clean"] == "login-paypa1.example.com"
    assert row["prediction"] == int(np.argmax(p)) and row["class_name"] is not None


def test_invalid_model_is_refused(spark, small_dir):
    from namewatch.operators.model_table import InvalidModelError
    with pytest.raises(InvalidModelError):
        load_model(read_table(spark, small_dir, "model_weights"), "lstm_h32_damaged")


def test_model_round_trip(spark, small_dir, stored, tmp_path):
    from namewatch.operators.model_table import read_model, save_model
    save_model(spark, stored, str(tmp_path / "m"), "copy")
    back = read_model(spark, str(tmp_path / "m"), "copy")
    for a, b in ((stored.W, back.W), (stored.b, back.b), (stored.Wy, back.Wy), (stored.by, back.by)):
        assert np.array_equal(a, b)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_file_prediction_summary(spark, data, request):
    """Per-file summaries count the per-name verdicts of each file, seven
    rows per file, and add up over files to the run's summary."""
    data_dir = request.getfixturevalue(data)
    rows = scoring.classify_name_file(spark, data_dir).toPandas()
    classes = [r["class_name"] for r in read_table(spark, data_dir, "class_info").collect()]
    expected = {}
    for f, part in rows.groupby("file_name"):
        for c in classes:
            expected[(f, c)] = int((part["class_name"] == c).sum())
        expected[(f, "total")] = int(part["prediction"].notna().sum())
        expected[(f, "skipped")] = int(part["prediction"].isna().sum())
    got = {(r["file_name"], r["class_name"]): r["n"]
           for r in scoring.file_prediction_summary(spark, data_dir).collect()}
    assert got == expected
    overall = {r["class_name"]: r["n"] for r in scoring.prediction_summary(spark, data_dir).collect()}
    for name, n in overall.items():
        assert sum(v for (_, c), v in got.items() if c == name) == n


def test_store_reports_against_direct_counts(spark, mid_dir):
    """Reports over the labelled store, counted anew from each name's verdict."""
    labeled = read_table(spark, mid_dir, "labeled_names").where(F.col("label").isin(CLASS_NAMES)).select("name_id", "source", "label")
    names = labeled.join(scoring.classify_domains(spark, mid_dir), "name_id").toPandas()
    names["label_id"] = names["label"].map(CLASS_NAMES.index)
    scored = names[names["prediction"].notna()].copy()
    scored["p"] = scored["probability"].map(max)
    scored["ok"] = scored["prediction"] == scored["label_id"]

    # Empty names count here too, with the verdict that a model gives to padding alone.
    model = load_model(read_table(spark, mid_dir, "model_weights"), "lstm_h32_a")
    names["ok"] = names["prediction"].fillna(int(np.argmax(reference_scores(model, "")[2]))) == names["label_id"]
    assert {r.source: (r.total, r.correct, r.accuracy) for r in scoring.accuracy_by_source(spark, mid_dir).collect()} == {
        source: (len(part), part["ok"].sum(), part["ok"].mean()) for source, part in names.groupby("source")}

    bands = {r.band: r for r in scoring.confidence_bands(spark, mid_dir).collect()}
    parts = dict(list(scored.groupby(np.minimum(9, np.floor(scored["p"] * 10)).astype(int))))
    assert bands.keys() == parts.keys()
    for k, part in parts.items():
        assert (bands[k].n, bands[k].correct) == (len(part), part["ok"].sum())
        assert bands[k].accuracy == pytest.approx(part["ok"].mean()) and bands[k].mean_confidence == pytest.approx(part["p"].mean())

    wrong = scored[~scored["ok"]].sort_values(["p", "name_id"], ascending=[False, True]).head(30)
    got = scoring.misclassified_names(spark, mid_dir, k=30).orderBy("rank").collect()
    assert [(r.rank, r.name_id, r.clean, r.label_id, r.prediction, r.confidence) for r in got] == list(zip(
        range(1, 31), wrong["name_id"], wrong["clean"], wrong["label_id"], wrong["prediction"], wrong["p"]))

    losses = scoring.cross_entropy_loss(spark, mid_dir).toPandas().groupby("label_id")["loss"]
    for r in scoring.loss_by_class(spark, mid_dir).collect():
        part = losses.get_group(r.label_id)
        assert (r.n, r.max_loss) == (len(part), part.max()) and r.mean_loss == pytest.approx(part.mean())


def test_model_agreement_against_each_model(spark, mid_dir):
    a, b = (scoring.classify_domains(spark, mid_dir, m).where("prediction is not null").select("name_id", F.col("prediction").alias(m))
            for m in ("lstm_h32_a", "lstm_h32_b"))
    want = a.join(b, "name_id").groupBy("lstm_h32_a", "lstm_h32_b").count().collect()
    got = scoring.model_agreement(spark, mid_dir).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(got) > 1


def test_a_task_scores_a_name_once(spark, small_dir, monkeypatch):
    """Names made up for the test repeat in later batches of a task."""
    stored = load_model(read_table(spark, small_dir, "model_weights"), "lstm_h8")
    batches = [pa.array(x) for x in (["a.test", "b.test", "a.test"], ["b.test", None, "c.test"], ["", "a.test"])]
    scored, run = [], kernel.run_forward
    monkeypatch.setattr(kernel, "run_forward", lambda tokens, *rest: scored.append(len(tokens)) or run(tokens, *rest))
    got = [r["probability"] for part in score_udf(stored).func(iter(batches)) for r in part.to_pylist()]
    assert scored == [2, 2]
    monkeypatch.setattr("namewatch.operators.scoring.NAMES_KEPT", 2)
    again = [r["probability"] for part in score_udf(stored).func(iter(batches)) for r in part.to_pylist()]
    assert np.allclose(got, again, atol=1e-12) and got[0] == got[2] == got[7] and got[0] != got[1]

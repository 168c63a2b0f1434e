"""Sampling, splitting, summed gradients and a short training run."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.operators import kernel
from namewatch.plans import curation
from namewatch.plans.ingest import training_rows
from namewatch.sources import read_table


def test_balanced_sample_properties(spark, mid_dir):
    rows = training_rows(spark, mid_dir).select("file_name", "line_no", "label_id")
    n = rows.count()
    a = curation.balanced_sample(spark, mid_dir, seed=11, epoch=0)
    b = curation.balanced_sample(spark, mid_dir, seed=11, epoch=0)
    c = curation.balanced_sample(spark, mid_dir, seed=11, epoch=1)
    got = sorted(map(tuple, a.collect()))
    assert got == sorted(map(tuple, b.collect()))
    assert got != sorted(map(tuple, c.collect()))
    steps = [r[0] for r in got]
    assert len(set(steps)) == len(steps) and all(0 <= s < n for s in steps)
    # every drawn row is a training row with its own class
    assert a.join(rows, ["file_name", "line_no", "label_id"], "left_anti").count() == 0
    per_class = dict(a.groupBy("label_id").count().collect())
    for k in range(5):
        assert abs(per_class.get(k, 0) - n / 5) < 5 * np.sqrt(n / 5)


def test_split_by_clean_name(spark, mid_dir, tmp_path):
    out = curation.split_train_validation_test(spark, mid_dir, seed=3, out_dir=str(tmp_path / "s"))
    per_name = out.groupBy("clean").agg(F.countDistinct("split").alias("k"))
    assert per_name.filter(F.col("k") > 1).count() == 0
    shares = dict(out.select("clean", "split").distinct().groupBy("split").count().collect())
    total = sum(shares.values())
    assert abs(shares["train"] / total - 0.8) < 0.03
    assert abs(shares["validation"] / total - 0.1) < 0.03
    store = read_table(spark, mid_dir, "labeled_names")
    assert out.count() == store.filter(F.col("label").isin(CLASS_NAMES)).filter(
        F.regexp_replace(F.lower(F.regexp_replace(F.coalesce("domain", F.lit("")), r"[^A-Za-z0-9._\-]", "")),
                         r"\.$", "") != "").count()
    for split in ("train", "validation", "test"):
        assert spark.read.parquet(str(tmp_path / "s" / f"split={split}")).count() == shares_rows(out, split)


def shares_rows(df, split):
    return df.filter(F.col("split") == split).count()


def _draws(spark, n):
    """Draws of names that are made up for the test, including an empty one and
    one longer than the 100-token limit."""
    names = ["abc.example", "", "x" * 130 + ".net", "q1-w2_e3.org", "paypa1-login.com", "a.b.c.d.e"]
    return spark.createDataFrame([(i, names[i % len(names)], i % 5) for i in range(n)], "step BIGINT, clean STRING, label_id INT")


def _direct_round(start, rows, cfg, rate):
    """The same steps by the batch gradients of the kernel."""
    tokens, lengths = kernel.encode_strings(pa.array([r["clean"] for r in rows]))
    labels, steps = (np.array([r[c] for r in rows]) for c in ("label_id", "step"))
    keep = kernel.dropout_keep(cfg.seed, 0, steps, cfg.hidden, cfg.dropout)
    m, losses = start.copy(), []
    for i in range(0, len(rows), cfg.batch_size):
        at = slice(i, i + cfg.batch_size)
        w = kernel.Weights(m.W, m.b, m.Wy, m.by, cell_clip=cfg.cell_clip)
        g = kernel.example_gradients(tokens[at], lengths[at], labels[at], w, cfg.profile, keep[at], cfg.truncate, cfg.clip)
        for part, gradient in ((m.W, g["W"]), (m.b, g["b"]), (m.Wy, g["Wy"]), (m.by, g["by"])):
            part -= rate * gradient
        losses.append(g["loss"])
    return m, np.concatenate(losses)


def _plain_gradient(m, tokens, label, keep, truncate, clip):
    """Gradient of one name in the truncated profile, step by step."""
    H, steps, h, c = m.hidden_size, [], np.zeros(m.hidden_size), np.zeros(m.hidden_size)
    for token in tokens:
        x = np.concatenate([np.eye(40)[token], h])
        z = m.W @ x + m.b
        f, i, o = (1 / (1 + np.exp(-z[k * H:(k + 1) * H])) for k in range(3))
        g, before = np.tanh(z[3 * H:]), c
        c = f * before + i * g
        h = o * np.tanh(c)
        steps.append((x, f, i, o, g, before, c))
    logits = m.Wy @ (h * keep) + m.by
    error = np.exp(logits) / np.exp(logits).sum() - np.eye(5)[label]
    at_h = np.clip(np.clip(m.Wy.T @ error, -clip, clip) * keep, -clip, clip)
    at_c, gW, gb = np.zeros(H), np.zeros_like(m.W), np.zeros_like(m.b)
    for x, f, i, o, g, before, c in steps[::-1][:truncate]:
        at_c = at_c + at_h * o * (1 - np.tanh(c) ** 2)
        at_z = np.concatenate([at_c * before * f * (1 - f), at_c * g * i * (1 - i),
                               at_h * np.tanh(c) * o * (1 - o), at_c * i * (1 - g ** 2)])
        gW, gb, at_h, at_c = gW + np.outer(at_z, x), gb + at_z, at_z @ m.W[:, 40:], at_c * f
    n = min(truncate, len(tokens))
    norm = np.sqrt((gW ** 2).sum() + (gb ** 2).sum()) / n
    scale = min(1, clip / norm) / n
    return gW * scale, gb * scale, np.clip(np.outer(error, h * keep), -clip, clip), np.clip(error, -clip, clip)

"""Stored models as weight tables ``(model_id, tensor, row, col, value)``.

A fitted model passes from the training job to scoring jobs as rows of a
table.  Tensor ``dims`` holds H, 40+H and 5 in rows 0-2; the four gate
matrices are H x (40+H), their biases H x 1, the head 5 x H and its bias
5 x 1.  A model is only ever loaded after its table has been checked, so
the rows collected to the driver are bounded by the checked shape.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch import N_CLASSES
from namewatch.functions.names import VOCAB

GATES = ["forget", "input", "output", "candidate"]
WEIGHT_SCHEMA = "model_id STRING, tensor STRING, row INT, col INT, value DOUBLE"


class ModelTooLargeError(ValueError):
    """Raised for a valid model that is larger than the caller allows."""


class InvalidModelError(ValueError):
    """Raised when a weight table is incomplete or unusable for scoring."""


@dataclass
class RecurrentModel:
    """Gate matrices stacked forget, input, output, candidate."""

    W: np.ndarray   # (4H, 40+H)
    b: np.ndarray   # (4H,)
    Wy: np.ndarray  # (5, H)
    by: np.ndarray  # (5,)

    @property
    def hidden_size(self) -> int:
        return self.W.shape[0] // 4

    def copy(self) -> "RecurrentModel":
        return RecurrentModel(self.W.copy(), self.b.copy(), self.Wy.copy(), self.by.copy())

    def flat(self) -> np.ndarray:
        return np.concatenate([self.W.ravel(), self.b, self.Wy.ravel(), self.by])

    @classmethod
    def from_flat(cls, v: np.ndarray, hidden: int) -> "RecurrentModel":
        g, i = 4 * hidden, VOCAB + hidden
        a = 0
        W = v[a:a + g * i].reshape(g, i); a += g * i
        b = v[a:a + g]; a += g
        Wy = v[a:a + N_CLASSES * hidden].reshape(N_CLASSES, hidden); a += N_CLASSES * hidden
        by = v[a:a + N_CLASSES]
        return cls(W.copy(), b.copy(), Wy.copy(), by.copy())

    def to_pandas(self, model_id: str) -> pd.DataFrame:
        H = self.hidden_size
        parts = [pd.DataFrame({"tensor": "dims", "row": [0, 1, 2], "col": 0,
                               "value": [float(H), float(VOCAB + H), float(N_CLASSES)]})]

        def cells(name, m):
            r, c = np.indices(m.shape)
            return pd.DataFrame({"tensor": name, "row": r.ravel(), "col": c.ravel(), "value": m.ravel()})

        for k, gate in enumerate(GATES):
            parts.append(cells(f"w_{gate}", self.W[k * H:(k + 1) * H]))
        for k, gate in enumerate(GATES):
            parts.append(cells(f"b_{gate}", self.b[k * H:(k + 1) * H].reshape(H, 1)))
        parts.append(cells("w_head", self.Wy))
        parts.append(cells("b_head", self.by.reshape(N_CLASSES, 1)))
        out = pd.concat(parts, ignore_index=True)
        out.insert(0, "model_id", model_id)
        out["row"] = out["row"].astype("int32")
        out["col"] = out["col"].astype("int32")
        out["value"] = out["value"].astype("float64")
        return out


def _expected_shape(H):
    """(rows, cols) expected for each tensor, as Spark expressions of H."""
    inp = F.lit(VOCAB) + H
    t = F.col("tensor")
    rows = (F.when(t.isin([f"w_{g}" for g in GATES] + [f"b_{g}" for g in GATES]), H)
            .when(t.isin("w_head", "b_head"), F.lit(N_CLASSES)))
    cols = (F.when(t.isin([f"w_{g}" for g in GATES]), inp)
            .when(t.isin([f"b_{g}" for g in GATES] + ["b_head"]), F.lit(1))
            .when(t == "w_head", H))
    return rows, cols


def check_models(weights: DataFrame) -> DataFrame:
    """One row per model: ``hidden_size``, ``n_values`` (rows other than
    dims), ``valid`` and ``reason``, the first failed check of 'dims',
    'missing', 'duplicate', 'non_finite'.  Two small aggregations: one per
    cell, then one per model."""
    dims = weights.filter(F.col("tensor") == "dims").groupBy("model_id").agg(
        *[F.min(F.when(F.col("row") == r, F.col("value"))).alias(f"lo{r}") for r in range(3)],
        *[F.max(F.when(F.col("row") == r, F.col("value"))).alias(f"hi{r}") for r in range(3)],
    )
    h = F.col("lo0")
    dims_ok = (
        F.col("lo0").isNotNull() & F.col("lo1").isNotNull() & F.col("lo2").isNotNull()
        & (F.col("lo0") == F.col("hi0")) & (F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))
        & (h >= 1) & (h == F.floor(h))
        & (F.col("lo1") == h + VOCAB) & (F.col("lo2") == N_CLASSES)
    )
    dims = dims.select("model_id", F.when(dims_ok, h.cast("int")).alias("H"),
                       F.when(F.col("lo0") == F.floor(F.col("lo0")), F.col("lo0").cast("int")).alias("hidden_size"),
                       dims_ok.alias("dims_ok"))
    models = weights.select("model_id").distinct()
    cells = weights.filter(F.col("tensor") != "dims").groupBy("model_id", "tensor", "row", "col").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((F.isnan("value") | (F.abs("value") == float("inf"))).cast("int")).alias("bad"),
    )
    cells = cells.join(dims.select("model_id", "H"), "model_id", "left")
    rows, cols = _expected_shape(F.col("H"))
    in_shape = (rows.isNotNull() & (F.col("row") >= 0) & (F.col("row") < rows)
                & (F.col("col") >= 0) & (F.col("col") < cols))
    per_model = cells.groupBy("model_id").agg(
        F.sum("copies").alias("n_values"),
        F.sum(F.when(in_shape, 1).otherwise(0)).alias("n_cells"),
        F.sum(F.when(~in_shape, 1).otherwise(0)).alias("n_outside"),
        F.max(F.when(F.col("copies") > 1, 1).otherwise(0)).alias("dup"),
        F.max("bad").alias("bad"),
    )
    H = F.col("H")
    expected = 4 * H * (H + VOCAB) + 4 * H + N_CLASSES * H + N_CLASSES
    out = models.join(dims, "model_id", "left").join(per_model, "model_id", "left")
    reason = (F.when(~F.coalesce(F.col("dims_ok"), F.lit(False)), F.lit("dims"))
              .when((F.coalesce(F.col("n_cells"), F.lit(0)) != expected)
                    | (F.coalesce(F.col("n_outside"), F.lit(0)) > 0), F.lit("missing"))
              .when(F.col("dup") == 1, F.lit("duplicate"))
              .when(F.col("bad") == 1, F.lit("non_finite")))
    return out.select(
        "model_id",
        F.col("hidden_size"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def load_model(weights: DataFrame, model_id: str, max_hidden: int = 4096) -> RecurrentModel:
    """Check and load one model; an invalid model is refused with
    :class:`InvalidModelError`.

    Loading collects the weights, so a valid model with a hidden size above
    ``max_hidden`` is refused with :class:`ModelTooLargeError`."""
    mine = weights.filter(F.col("model_id") == model_id)
    status = check_models(mine).collect()
    if not status:
        raise InvalidModelError(f"model {model_id!r} not found")
    if not status[0]["valid"]:
        raise InvalidModelError(f"model {model_id!r} is unusable: {status[0]['reason']}")
    H = int(status[0]["hidden_size"])
    if H > max_hidden:
        raise ModelTooLargeError(f"model {model_id!r} has hidden size {H}, more than max_hidden={max_hidden}")
    pdf = mine.filter(F.col("tensor") != "dims").select("tensor", "row", "col", "value").toPandas()
    return model_from_cells(pdf, H)


def model_from_cells(pdf: pd.DataFrame, H: int) -> RecurrentModel:
    W = np.zeros((4 * H, VOCAB + H))
    b = np.zeros(4 * H)
    Wy = np.zeros((N_CLASSES, H))
    by = np.zeros(N_CLASSES)
    for k, gate in enumerate(GATES):
        m = pdf[pdf.tensor == f"w_{gate}"]
        W[k * H + m.row.to_numpy(), m.col.to_numpy()] = m.value.to_numpy()
        m = pdf[pdf.tensor == f"b_{gate}"]
        b[k * H + m.row.to_numpy()] = m.value.to_numpy()
    m = pdf[pdf.tensor == "w_head"]
    Wy[m.row.to_numpy(), m.col.to_numpy()] = m.value.to_numpy()
    m = pdf[pdf.tensor == "b_head"]
    by[m.row.to_numpy()] = m.value.to_numpy()
    return RecurrentModel(W, b, Wy, by)


def weights_frame(spark: SparkSession, model: RecurrentModel, model_id: str) -> DataFrame:
    """A model as a weight table DataFrame."""
    return spark.createDataFrame(model.to_pandas(model_id), schema=WEIGHT_SCHEMA)


def save_model(spark: SparkSession, model: RecurrentModel, path: str, model_id: str,
               mode: str = "error") -> None:
    """Write a model as a Parquet weight table."""
    weights_frame(spark, model, model_id).coalesce(1).write.mode(mode).parquet(path)


def read_model(spark: SparkSession, path: str, model_id: str) -> RecurrentModel:
    """Load a model saved by :func:`save_model`, checking it first."""
    return load_model(spark.read.parquet(path), model_id)

"""Evaluation reports.  Every report derives from one aggregation of the
scored rows to at most 25 ``(actual, predicted)`` counts, so the scored
table is scanned once and only those counts are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namewatch import N_CLASSES


def class_grid(spark: SparkSession, name: str = "class_id") -> DataFrame:
    return spark.range(N_CLASSES).select(F.col("id").cast("int").alias(name))


def confusion_counts(scored: DataFrame, actual: str = "label_id", predicted: str = "prediction") -> DataFrame:
    """All 25 ``(actual, predicted, n)`` cells, zeros included."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = class_grid(spark, "actual").crossJoin(class_grid(spark, "predicted"))  # fixed 25 cells
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def accuracy(cells: DataFrame) -> DataFrame:
    """``correct``, ``total`` and ``ratio`` from confusion cells."""
    return cells.agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
        F.sum("n").cast("bigint").alias("total"),
    ).withColumn("ratio", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """One row per actual class with counts ``p0``..``p4``."""
    return cells.groupBy("actual").pivot("predicted", list(range(N_CLASSES))).agg(F.sum("n")).select(
        "actual", *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"p{k}") for k in range(N_CLASSES)])


def per_class_recall(cells: DataFrame) -> DataFrame:
    """Per actual class with rows: ``correct``, ``total``, ``accuracy``."""
    agg = cells.groupBy("actual").agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
        F.sum("n").cast("bigint").alias("total"))
    return agg.filter(F.col("total") > 0).withColumn("accuracy", F.col("correct") / F.col("total"))


def compare_with_baseline(cells: DataFrame, class_info: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per class label and 'overall': ``model_pct`` (0 for a class with no
    rows), ``baseline_pct`` and ``diff`` in percentage points."""
    per = cells.groupBy("actual").agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"),
        F.sum("n").alias("total"))
    per = class_info.select(F.col("label_id").alias("actual"), "label").join(per, "actual", "left").select(
        "label", F.coalesce(F.try_divide(100.0 * F.col("correct"), F.col("total")), F.lit(0.0)).alias("model_pct"))
    overall = cells.agg(
        F.try_divide(100.0 * F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)),
                     F.sum("n")).alias("model_pct")).select(F.lit("overall").alias("label"),
                                                           F.coalesce("model_pct", F.lit(0.0)).alias("model_pct"))
    rows = per.unionByName(overall)
    base = baseline.select("label", F.col("accuracy_pct").alias("baseline_pct"))
    return rows.join(base, "label", "left").select(
        "label", "baseline_pct", "model_pct", (F.col("model_pct") - F.col("baseline_pct")).alias("diff"))


def precision_recall(cells: DataFrame) -> DataFrame:
    """Per class id 0-4: tp, fp, fn, precision, recall and F1 (NULL when a
    denominator is 0)."""
    spark = cells.sparkSession
    tp = cells.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("class_id"), F.col("n").alias("tp"))
    fp = cells.filter(F.col("actual") != F.col("predicted")).groupBy(F.col("predicted").alias("class_id")).agg(F.sum("n").alias("fp"))
    fn = cells.filter(F.col("actual") != F.col("predicted")).groupBy(F.col("actual").alias("class_id")).agg(F.sum("n").alias("fn"))
    out = class_grid(spark).join(tp, "class_id", "left").join(fp, "class_id", "left").join(fn, "class_id", "left")
    out = out.select("class_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")])
    prec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    return out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def grouped_accuracy(scored: DataFrame, by: str, actual: str = "label_id") -> DataFrame:
    """Per ``by`` value: ``total``, ``correct`` and ``accuracy``."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("prediction") == F.col(actual), 1).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("total"))


def confidence_bands(scored: DataFrame, actual: str = "label_id") -> DataFrame:
    """Accuracy per ten-percent band of the predicted class's probability."""
    p = F.element_at("probability", F.col("prediction") + 1)
    return scored.select(F.least(F.lit(9), F.floor(p * 10).cast("int")).alias("band"), p.alias("p"),
                         (F.col("prediction") == F.col(actual)).cast("int").alias("ok")).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ok").cast("bigint").alias("correct"),
        F.avg("p").alias("mean_confidence")).select(
        "band", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"), "mean_confidence")


def top_confident_errors(scored: DataFrame, k: int, actual: str = "label_id", key: str = "name_id") -> DataFrame:
    """The ``k`` wrong predictions with the highest predicted-class
    probability (ties by key).  Planned as a per-task top-k then a merge of
    at most ``k`` rows per task."""
    wrong = scored.filter(F.col("prediction").isNotNull() & (F.col("prediction") != F.col(actual)))
    wrong = wrong.withColumn("confidence", F.element_at("probability", F.col("prediction") + 1))
    top = wrong.orderBy(F.col("confidence").desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("confidence").desc(), F.col(key).asc())))

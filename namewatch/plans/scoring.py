"""Scoring stored labelled names and name files with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.names import clean_name, label_id
from namewatch.operators import metrics, scoring
from namewatch.plans.common import DEFAULT_MODEL, model, name_lines, out_path
from namewatch.sources import parse_score_names, read_table


def _store(spark, data_dir):
    """The labelled-name store, spread over all cores if it is small."""
    return scoring.spread_for_compute(read_table(spark, data_dir, "labeled_names"))


def _exactly_labeled(spark, data_dir):
    rows = _store(spark, data_dir).filter(F.col("label").isin(CLASS_NAMES))
    return rows.withColumn("label_id", label_id("label"))


def embed_domains(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Final hidden state of every stored name."""
    rows = _store(spark, data_dir).select("name_id", clean_name("domain").alias("clean"))
    return scoring.embed_domains(rows, model(spark, data_dir, model_id)).select("name_id", "embedding")


def score_embeddings(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Output layer and softmax over the embeddings of every stored name."""
    m = model(spark, data_dir, model_id)
    rows = _store(spark, data_dir).select("name_id", clean_name("domain").alias("clean"))
    emb = scoring.embed_domains(rows, m)
    return scoring.score_embeddings(emb, m).select("name_id", "logits", "probability")


def classify_domains(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Class and rounded confidence of every stored name."""
    rows = _store(spark, data_dir).select("name_id", "domain")
    return scoring.classify_domains(rows, model(spark, data_dir, model_id)).select(
        "name_id", "clean", "prediction", "confidence_pct", "probability")


def class_scores(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """All five rounded class scores of every scored stored name."""
    return scoring.class_scores(classify_domains(spark, data_dir, model_id), "name_id")


def cross_entropy_loss(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Cross-entropy of every exactly labelled stored name (empty names
    included)."""
    rows = _exactly_labeled(spark, data_dir).select("name_id", "domain", "label_id")
    scored = scoring.classify_domains(rows, model(spark, data_dir, model_id), score_empty=True, keep_logits=True)
    return scored.select("name_id", "label_id", scoring.cross_entropy(F.col("logits"), F.col("label_id")).alias("loss"))


def loss_by_class(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Mean and largest cross-entropy per true class."""
    return cross_entropy_loss(spark, data_dir, model_id).groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean_loss"), F.max("loss").alias("max_loss"))


def accuracy_by_source(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy on the exactly labelled store per data source (empty names
    scored too)."""
    rows = _exactly_labeled(spark, data_dir).select("name_id", "domain", "label_id", "source")
    scored = scoring.classify_domains(rows, model(spark, data_dir, model_id), score_empty=True)
    return metrics.grouped_accuracy(scored, "source")


def _labeled_scored(spark, data_dir, model_id):
    rows = _exactly_labeled(spark, data_dir).select("name_id", "domain", "label_id")
    scored = scoring.classify_domains(rows, model(spark, data_dir, model_id))
    return scored.filter(F.col("prediction").isNotNull())


def confidence_bands(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy per ten-percent confidence band (calibration)."""
    return metrics.confidence_bands(_labeled_scored(spark, data_dir, model_id))


def misclassified_names(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, k: int = 100) -> DataFrame:
    """The ``k`` most confidently wrong predictions on the store."""
    top = metrics.top_confident_errors(_labeled_scored(spark, data_dir, model_id), k)
    return top.select(F.col("rank").cast("int"), "name_id", "clean", "label_id", "prediction", "confidence")


def model_agreement(spark: SparkSession, data_dir: str, model_a: str = "lstm_h32_a",
                    model_b: str = "lstm_h32_b") -> DataFrame:
    """Pairs of predictions of two models on the same stored names.  Both
    models score in one pass over the names, so there is no join."""
    rows = _store(spark, data_dir).select("name_id", clean_name("domain").alias("clean"))
    ma, mb = model(spark, data_dir, model_a), model(spark, data_dir, model_b)
    scored = rows.withColumn("_a", scoring.score_udf(ma)(F.col("clean"))).withColumn(
        "_b", scoring.score_udf(mb)(F.col("clean"))).filter(F.col("clean") != "")
    return scored.groupBy(F.col("_a.prediction").alias("prediction_a"), F.col("_b.prediction").alias("prediction_b")).agg(
        F.count(F.lit(1)).alias("n"))


def _scored_names(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    names = parse_score_names(name_lines(spark, data_dir, "score/"), header_after_unnamed=False)
    scored = scoring.classify_domains(names, model(spark, data_dir, model_id))
    info = F.broadcast(read_table(spark, data_dir, "class_info").select(
        F.col("label_id").alias("prediction"), "class_name"))  # five rows
    return scored.join(info, "prediction", "left").select(
        "file_name", "line_no", "domain", "prediction", "class_name", "confidence_pct")


def _summary_rows(counts: DataFrame, class_info: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: names per predicted class, 'total' scored and 'skipped'
    as empty, from ``(keys..., prediction, n)`` counts.

    Each count row is spread over the seven output names (the five-row class
    table plus two, broadcast) and summed, so the counts, and the scoring
    under them, are read once."""
    spark = counts.sparkSession
    names = class_info.select(F.col("label_id").cast("int").alias("_id"), "class_name").unionByName(
        spark.createDataFrame([(-1, "total"), (-2, "skipped")], "_id INT, class_name STRING"))
    hit = ((F.col("_id") == F.col("prediction"))
           | ((F.col("_id") == -1) & F.col("prediction").isNotNull())
           | ((F.col("_id") == -2) & F.col("prediction").isNull()))
    rows = counts.crossJoin(F.broadcast(names)).select(  # seven names per count row
        *keys, "class_name", F.when(hit, F.col("n")).otherwise(F.lit(0)).alias("n"))
    return rows.groupBy(*keys, "class_name").agg(F.sum("n").cast("bigint").alias("n"))


def _run_summary(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    # one zero row per name keeps all seven rows when nothing was scored
    zeros = spark.createDataFrame([(None, 0)], "prediction INT, n BIGINT")
    return _summary_rows(counts.unionByName(zeros), read_table(spark, data_dir, "class_info"), [])


def classify_name_file(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                       out_dir: str | None = None) -> DataFrame:
    """Per-name verdicts for the score files, written as ``names`` beside
    their ``summary``: names per class, total scored and skipped as empty."""
    base = out_path(spark, out_dir, "scored_names")
    _scored_names(spark, data_dir, model_id).write.mode("overwrite").parquet(f"{base}/names")
    names = spark.read.parquet(f"{base}/names")
    _run_summary(spark, data_dir, names).coalesce(1).write.mode("overwrite").parquet(f"{base}/summary")
    return names


def prediction_summary(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per class (zeros included), total scored and skipped-as-empty counts
    of a score-file run, seven rows, from one aggregation."""
    return _run_summary(spark, data_dir, _scored_names(spark, data_dir, model_id))


def file_prediction_summary(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The summary of :func:`prediction_summary` for each score file: per
    file, names per class (zeros included), then 'total' scored and
    'skipped' as empty, seven rows per file, to see which delivered list
    carries which threat mix.

    Counts are one aggregation keyed by (file, class), combined map-side,
    and each file's at most six count rows are spread over the seven output
    names, so no step holds a whole file."""
    scored = _scored_names(spark, data_dir, model_id)
    counts = scored.groupBy("file_name", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return _summary_rows(counts, read_table(spark, data_dir, "class_info"), ["file_name"]).select(
        "file_name", "class_name", "n")


def classify_one_name(spark: SparkSession, data_dir: str, name: str = "Login-Paypa1.example.com.",
                      model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Verdict and all five class scores of one name (always one row)."""
    one = spark.createDataFrame([(name,)], "name STRING")
    scored = scoring.classify_domains(one, model(spark, data_dir, model_id), raw_col="name")
    info = F.broadcast(read_table(spark, data_dir, "class_info").select(
        F.col("label_id").alias("prediction"), "class_name", "description"))  # five rows
    return scored.join(info, "prediction", "left").select(
        "name", "clean", "prediction", "class_name", "description", "confidence_pct", "probability")

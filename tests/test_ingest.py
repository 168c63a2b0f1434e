"""Readers, validation, encoding and model checks against reference SQL."""

from __future__ import annotations

import pytest

from namewatch.plans import ingest
from namewatch.sources import parse_score_names
from tests.compare import assert_same_rows, duck

CASES = [
    ("read_labeled_strict", ingest.read_labeled_strict, ingest.READ_LABELED_STRICT_SQL),
    ("read_labeled_lenient", ingest.read_labeled_lenient, ingest.READ_LABELED_LENIENT_SQL),
    ("read_score_names", ingest.read_score_names, ingest.READ_SCORE_NAMES_SQL),
    ("validate_labeled_rows", ingest.validate_labeled, ingest.VALIDATE_LABELED_ROWS_SQL),
    ("encode_labels", ingest.encode_store_labels, ingest.ENCODE_LABELS_SQL),
    ("dataset_profile", ingest.dataset_profile, ingest.DATASET_PROFILE_SQL),
    ("prepare_training_set", ingest.prepare_training_set, ingest.PREPARE_TRAINING_SET_SQL),
    ("first_examples_per_class", ingest.first_examples_per_class, ingest.FIRST_EXAMPLES_PER_CLASS_SQL),
    ("clean_domains", ingest.clean_query_names, ingest.CLEAN_DOMAINS_SQL),
    ("encode_domains", ingest.encode_store_names, ingest.ENCODE_DOMAINS_SQL),
    ("one_hot_sequences", ingest.one_hot_store_names, ingest.ONE_HOT_SEQUENCES_SQL),
    ("write_labeled_csv", ingest.write_labeled_round_trip, ingest.WRITE_LABELED_CSV_SQL),
    ("load_model_checked", ingest.load_model_checked, ingest.LOAD_MODEL_CHECKED_SQL),
]


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_training_set_is_written_with_its_reports(spark, mid_dir, tmp_path):
    encoded = ingest.prepare_training_set(spark, mid_dir, str(tmp_path))
    con = duck(mid_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/profile"), con, ingest.DATASET_PROFILE_SQL)
    rejected = spark.read.parquet(f"{tmp_path}/lines").where("status <> 'accepted'")
    [(n_lines,)] = con.sql(f"SELECT count(*) FROM ({ingest.READ_LABELED_STRICT_SQL})"
                           " WHERE starts_with(file_name, 'train/')").fetchall()
    assert rejected.count() + encoded.count() == n_lines
    assert spark.read.parquet(f"{tmp_path}/first_examples").groupBy("label_id").count().where("count > 3").isEmpty()


def test_only_the_first_line_of_a_score_file_is_a_header(spark):
    lines = spark.createDataFrame([("score/a.csv", 1, "\r"), ("score/a.csv", 2, ",x"), ("score/a.csv", 3, "domain")],
                                  "file_name string, line_no int, line string")
    assert parse_score_names(lines).count() == 0
    assert [r.line_no for r in parse_score_names(lines, header_after_unnamed=False).collect()] == [3]

"""Tests for evaluation, serving and report job outputs, and the accuracy confidence interval."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import REQUEST_BODIES
from tests.support import make_answer, read_csv_lines, collect_sorted_rows
from triage_prep.operators.scoring import bootstrap_interval
from triage_prep.plans import evaluation, run_reports, serving


def test_evaluation_writes_scores_excluded_responses_and_scorecard(
    spark, odd_dir, tmp_path
):
    scorecard_df = evaluation.evaluate_models(spark, odd_dir, str(tmp_path))
    scored_df = spark.read.parquet(f"{tmp_path}/scored").where("model = 'tuned'")
    assert collect_sorted_rows(
        scored_df.select("example_id", "actual", "predicted")
    ) == [
        (1, "benign", "benign"),
        (2, "malicious", "benign"),
        (3, "suspicious", "unparsed"),
        (4, "malicious", "malicious"),
    ]
    excluded_df = spark.read.parquet(f"{tmp_path}/set_aside")
    assert collect_sorted_rows(excluded_df.select("response_id", "reason")) == [
        (11, "unclassified_example"),
        (12, "invalid_example"),
        (13, "unknown_example"),
        (14, "unclassified_example"),
        (15, "unclassified_example"),
    ]
    written = [
        tuple(line.values())[:4] for line in read_csv_lines(tmp_path / "scorecard")
    ]
    assert written == [
        tuple(map(str, row[:4])) for row in collect_sorted_rows(scorecard_df)
    ]


def test_paired_responses_are_written_side_by_side(spark, odd_dir, tmp_path):
    evaluation.base_versus_tuned(spark, odd_dir, str(tmp_path))
    first, second = spark.read.parquet(str(tmp_path)).orderBy("example_id").collect()
    assert (first.response, first.base_predicted) == (make_answer("Benign"), "unparsed")
    assert second.base_response.startswith("intro")


def test_rejected_requests_are_quarantined_with_their_body(spark, odd_dir, tmp_path):
    serving.resolve_served_prompts(spark, odd_dir, str(tmp_path))
    rejected = sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    statuses = ["unknown_model"] * 2 + ["incomplete"] * 2 + ["malformed"] * 4
    assert [(row.status, row.refused_body) for row in rejected] == list(
        zip(statuses, REQUEST_BODIES[-8:])
    )


def test_reports_missing_data_for_incomplete_runs(spark, odd_dir, tmp_path):
    run_reports.report_figure_data(spark, odd_dir, str(tmp_path))
    errors = [tuple(line.values()) for line in read_csv_lines(tmp_path / "errors")]
    assert sorted(run_id for run_id, _ in errors) == ["3"] * 3 + ["4"] * 4
    assert ("3", "split_counts") in errors and (
        "3",
        "label_distribution_before",
    ) not in errors


def binomial_quantile(n, num_correct, per_mille):
    weights = [
        math.comb(n, k) * num_correct**k * (n - num_correct) ** (n - k)
        for k in range(n + 1)
    ]
    meets_threshold = [
        1000 * total >= per_mille * n**n for total in itertools.accumulate(weights)
    ]
    return meets_threshold.index(True) / n


def assert_exact_intervals(rows):
    for _, n, accuracy, lower, upper in rows:
        num_correct = int(accuracy * n + 0.5)
        expected = binomial_quantile(n, num_correct, 25), binomial_quantile(
            n, num_correct, 975
        )
        assert (lower, upper) == pytest.approx(expected)


def test_bootstrap_interval_matches_binomial_quantiles(spark):
    cases = [(1, 0), (1, 1), (2, 1), (7, 7), (40, 1), (40, 39), (900, 1), (900, 610)]
    model_rows = [(f"{n}/{k}", n, k) for n, k in cases]
    models_df = spark.createDataFrame(model_rows, "model string, n int, k int")
    scored_df = models_df.withColumn("i", F.explode(F.sequence(F.lit(1), "n"))).select(
        "model",
        F.lit("benign").alias("actual"),
        F.when(F.col("i") <= F.col("k"), "benign")
        .otherwise("unparsed")
        .alias("predicted"),
    )
    rows = bootstrap_interval(scored_df).collect()
    assert sorted((row.scored, row.accuracy) for row in rows) == [
        (n, k / n) for n, k in cases
    ]
    assert_exact_intervals(rows)


def test_logged_model_intervals_match_binomial_quantiles(spark, data_dir):
    rows = evaluation.accuracy_bootstrap_interval(spark, data_dir).collect()
    assert len(rows) > 1
    assert_exact_intervals(rows)

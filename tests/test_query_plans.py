"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from triage_prep.plans import (
    deliveries,
    draws,
    evaluation,
    ingest,
    profiling,
    prompting,
    rendering,
    training_data,
)

PER_ROW_JOBS = [
    deliveries.read_example_files,
    draws.assign_stable_splits,
    ingest.conform_and_union_exports,
    ingest.upload_schema_drift,
    prompting.export_inference_requests,
    prompting.render_eval_prompts,
    rendering.clean_events,
    rendering.render_event_text,
    rendering.render_short_event_prompts,
    rendering.render_triage_answers,
    training_data.examples_as_chat_text,
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job):
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("job", PER_ROW_JOBS, ids=lambda job: job.__name__)
def test_per_row_jobs_avoid_shuffles_python_udfs_and_repeated_parsing(plan_of, job):
    plan = plan_of(job)
    assert not re.search("Exchange|Join|Cartesian|Python", plan)
    assert plan.count("from_json(") <= 1


def test_tokenization_runs_once_without_shuffle(plan_of):
    plan = plan_of(training_data.tokenize_training_text)
    assert "Exchange" not in plan
    assert plan.count("encode(") == 1


@pytest.mark.parametrize(
    "job, columns",
    [
        (rendering.render_triage_answers, {"event_id", "label_binary"}),
        (rendering.clean_events, {"event_id", "label_binary", "message_sanitized"}),
        (profiling.approx_length_quantiles, {"label_binary", "message_sanitized"}),
    ],
)
def test_single_scan_prunes_unused_columns(plan_of, job, columns):
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of(job))
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_split_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(split, [test,validation])]" in plan_of(
        prompting.render_eval_prompts
    )


def test_semi_join_runs_before_json_parsing(plan_of):
    # The formatted plan describes operators in execution order.
    plan = plan_of(evaluation.response_confusion_matrix)
    assert plan.index("Join type: LeftSemi") < plan.index("from_json(")

"""Tests that jobs match their reference SQL on typical, edge-case and empty inputs."""

import pytest

from tests.support import assert_matches_sql
from triage_prep.plans import (
    deliveries,
    evaluation,
    ingest,
    profiling,
    prompting,
    rendering,
    responses,
    run_reports,
    serving,
    threats,
    training_data,
)

SQL_BY_JOB = {
    deliveries.drop_label_hints: deliveries.HINTLESS_INPUTS_SQL,
    deliveries.read_example_files: deliveries.EXAMPLE_FILES_SQL,
    deliveries.split_label_matrix: deliveries.SPLIT_LABEL_MATRIX_SQL,
    deliveries.verify_dataset_files: deliveries.FILE_CHECKS_SQL,
    evaluation.accuracy_at_live_label_mix: evaluation.LIVE_LABEL_DISTRIBUTION_SQL,
    evaluation.accuracy_by_event_field: evaluation.ACCURACY_BY_FIELD_SQL,
    evaluation.base_versus_tuned: evaluation.BASE_VERSUS_TUNED_SQL,
    evaluation.class_precision_recall: evaluation.CLASS_METRICS_SQL,
    evaluation.evaluate_models: evaluation.SCORECARD_SQL,
    evaluation.missed_threat_queue: evaluation.MISSED_THREATS_SQL,
    evaluation.response_confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    ingest.conform_and_union_exports: ingest.CONFORMED_EXPORTS_SQL,
    profiling.cleaning_losses_by_product: profiling.CLEANING_OUTCOMES_SQL,
    profiling.field_label_leakage: profiling.FIELD_LABEL_LEAKAGE_SQL,
    profiling.frequent_values_by_label: profiling.FREQUENT_VALUES_SQL,
    profiling.label_distribution: profiling.LABEL_DISTRIBUTION_SQL,
    profiling.message_length_histogram: profiling.MESSAGE_LENGTH_HISTOGRAM_SQL,
    prompting.export_inference_requests: prompting.INFERENCE_REQUESTS_SQL,
    prompting.prepare_typed_prompt_test: prompting.TYPED_PROMPTS_SQL,
    prompting.render_eval_prompts: prompting.EVAL_PROMPTS_SQL,
    rendering.clean_events: rendering.CLEAN_EVENTS_SQL,
    rendering.render_event_text: rendering.EVENT_TEXT_SQL,
    rendering.render_instruction_examples: rendering.INSTRUCTION_EXAMPLES_SQL,
    rendering.render_short_event_prompts: rendering.SHORT_EVENT_PROMPTS_SQL,
    rendering.render_triage_answers: rendering.TRIAGE_ANSWERS_SQL,
    responses.answer_stability_by_temperature: responses.ANSWER_STABILITY_SQL,
    responses.parse_model_responses: responses.PARSED_RESPONSES_SQL,
    responses.pending_evaluation_pairs: responses.PENDING_PAIRS_SQL,
    responses.response_format_compliance: responses.FORMAT_COMPLIANCE_SQL,
    responses.verify_response_indicators: responses.RESPONSE_INDICATORS_SQL,
    run_reports.read_report_folders: run_reports.REPORT_FOLDERS_SQL,
    run_reports.reconcile_run_reports: run_reports.RECONCILED_RUNS_SQL,
    run_reports.report_figure_data: run_reports.FIGURE_DATA_SQL,
    serving.render_chat_prompts: serving.CHAT_PROMPTS_SQL,
    serving.resolve_served_prompts: serving.SERVED_PROMPTS_SQL,
    threats.correlate_suspicious_events: threats.RELATED_EVENTS_SQL,
    training_data.examples_as_chat_text: training_data.CHAT_TEXTS_SQL,
    training_data.length_budget_report: training_data.LENGTH_BUDGET_SQL,
    training_data.prepare_finetuning_text: training_data.TRAINING_TEXTS_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, input_dir), SQL_BY_JOB[job], input_dir)

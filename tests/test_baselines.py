"""Tests for the baseline classifiers: held-out accuracy, label leakage and edge cases."""

import json
from datetime import timedelta
from statistics import mean

import pytest

from tests.odd_rows import EXAMPLE_LINES
from tests.support import (
    CLASSES,
    NOON,
    make_answer,
    parse_class,
    read_valid_examples,
    event,
    make_example_line,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from triage_prep.operators.classifier import TriageClassifier, with_features
from triage_prep.plans import baselines
from triage_prep.sources.examples import read_examples


def mean_recall(rows):
    return mean(
        mean(row.predicted == c for row in rows if row.actual == c) for c in CLASSES
    )


def verdicts(rows):
    return {row.example_id: row.predicted for row in rows}


def test_saved_baseline_classifies_held_out_examples(spark, data_dir, tmp_path):
    rows = baselines.train_baseline_from_examples(
        spark, data_dir, str(tmp_path)
    ).collect()
    held_out = read_valid_examples(data_dir, "validation", "test")
    assert {row.example_id: row.actual for row in rows} == {
        example_id: parse_class(row["output"])
        for example_id, row in held_out.items()
        if parse_class(row["output"])
    }
    assert mean_recall(rows) > 0.85

    features_df = with_features(read_examples(spark, data_dir, "validation", "test"))
    reloaded_predictions = (
        TriageClassifier.load(str(tmp_path)).predict(features_df).collect()
    )
    assert verdicts(rows).items() <= verdicts(reloaded_predictions).items()


def test_baseline_without_hints_ignores_hints_and_held_out_labels(
    spark, data_dir, tmp_path
):
    rows = baselines.train_baseline_without_hints(spark, data_dir).collect()
    assert mean_recall(rows) > 0.75

    tampered_rows = []
    for row in read_valid_examples(data_dir, "train", "validation", "test").values():
        text = f"Matched rules: [{parse_class(row['output'])}]\nSuspicion score: 0.5\n{row['input']}"
        is_held_out = row["split"] != "train" and parse_class(row["output"])
        output = make_answer("benign") if is_held_out else row["output"]
        line = json.dumps({"instruction": "", "input": text, "output": output})
        tampered_rows.append({**row, "line": line})
    input_dir = write_tables(tmp_path, example_lines=tampered_rows)
    assert verdicts(
        baselines.train_baseline_without_hints(spark, input_dir).collect()
    ) == verdicts(rows)


def test_every_training_size_meets_recall_threshold(spark, data_dir):
    rows = baselines.train_baselines_by_size(spark, data_dir).collect()
    train_examples = [
        row
        for row in read_valid_examples(data_dir, "train").values()
        if parse_class(row["output"])
    ]
    for size in (1_000, 10_000, 50_000):
        rows_for_size = [row for row in rows if row.target_size == size]
        assert {row.train_rows for row in rows_for_size} == {
            min(size, len(train_examples))
        }
        assert mean_recall(rows_for_size) > 0.8


def test_identical_inputs_get_same_prediction_even_if_empty_or_free_form(
    spark, tmp_path
):
    texts = [
        "",
        "\n\n",
        "😀 \x00",
        "Suspicion score: NaN\nSeverity: 1e999\nMatched rules: ",
    ]
    duplicate_inputs = [
        make_example_line(100 + i, CLASSES[i % 3], text=texts[i % 4]) for i in range(8)
    ]
    input_dir = write_tables(tmp_path, example_lines=EXAMPLE_LINES + duplicate_inputs)
    predictions = verdicts(
        baselines.train_baseline_from_examples(spark, input_dir).collect()
    )
    assert set(predictions) == {1, 2, 3, 4, *range(100, 108)}
    assert all(predictions[i] == predictions[i + 4] in CLASSES for i in range(100, 104))


def test_new_event_predictions_are_independent_of_their_labels_and_row_order(
    spark, data_dir, tmp_path
):
    rows = baselines.train_baseline_for_new_events(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert mean_recall(rows) > 0.8
    assert any(row.actual is None for row in rows)
    assert all(
        row.predicted in CLASSES and 0.333 <= row.confidence <= 1 for row in rows
    )
    assert (tmp_path / "model").is_dir()

    new_ids = {row.event_id for row in rows}
    relabelled_events = [
        {**row, "label_binary": "malicious"} if row["event_id"] in new_ids else row
        for row in reversed(read_table_rows(data_dir, "security_events"))
    ]
    input_dir = write_tables(tmp_path / "relabelled", security_events=relabelled_events)
    rerun_df = baselines.train_baseline_for_new_events(spark, input_dir).select(
        "event_id", "predicted"
    )
    assert dict(rerun_df.collect()) == {row.event_id: row.predicted for row in rows}


@pytest.mark.parametrize(
    "old_label", ["malicious", None], ids=["one class", "no labels"]
)
def test_last_week_is_classified_with_minimal_or_no_training_data(
    spark, tmp_path, old_label
):
    week_ago = NOON - timedelta(days=7)
    events = [
        event(1, old_label, received_at=week_ago),
        *[event(2, "BENIGN", received_at=week_ago + timedelta(microseconds=1))] * 2,
        event(3, message="too short", received_at=NOON),
    ]
    input_dir = write_tables(tmp_path, security_events=events)
    result_df = baselines.train_baseline_for_new_events(spark, input_dir)
    ((event_id, actual, predicted, _),) = collect_sorted_rows(result_df)
    assert (event_id, actual) == (2, "benign") and predicted in CLASSES

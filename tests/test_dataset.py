"""Tests for the dataset build: output files, reports, determinism, failure handling and recovery."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CLASSES,
    create_arrow_table,
    parse_class,
    read_csv_lines,
    event,
    sort_rows,
    json_lines,
    is_near_expected_count,
    write_repartitioned_table,
    collect_sorted_rows,
    read_table_rows,
    usable,
    write_tables,
)
from triage_prep.operators import sampling
from triage_prep.plans import dataset, draws, rendering, run_reports
from triage_prep.plans.dataset import Recipe
from triage_prep.sources.events import UnusableExport

SPLIT_FRACTIONS = {"train": 0.9, "validation": 0.05, "test": 0.05}


def build_and_read_splits(spark, input_paths, output_dir, **config):
    dataset.build_dataset(
        spark,
        input_paths,
        f"{output_dir}/dataset",
        f"{output_dir}/reports",
        Recipe(**config),
    )
    return {
        split: json_lines(output_dir / "dataset" / split) for split in SPLIT_FRACTIONS
    }


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Run a default build and return its output directory and result rows."""
    output_dir = tmp_path_factory.mktemp("built")
    return (
        output_dir,
        dataset.build_instruction_dataset(spark, data_dir, str(output_dir)).collect(),
    )


def test_classes_below_target_are_not_downsampled(spark, data_dir, built):
    expected_df = rendering.render_instruction_examples(spark, data_dir).drop(
        "event_id"
    )
    assert sort_rows(tuple(row)[1:] for row in built[1]) == collect_sorted_rows(
        expected_df
    )


def test_output_files_match_returned_examples(built):
    output_dir, rows = built
    for split, max_files in {"train": 8, "validation": 2, "test": 2}.items():
        records = json_lines(output_dir / "dataset" / split)
        assert {tuple(record) for record in records} == {
            ("instruction", "input", "output")
        }
        expected = [tuple(row)[2:] for row in rows if row.split == split]
        assert sorted(tuple(record.values()) for record in records) == sorted(expected)
        assert len(list((output_dir / "dataset" / split).glob("part-*"))) == max_files


def test_reports_match_examples(spark, data_dir, built):
    output_dir, rows = built
    label_counts = Counter(row.label_binary for row in rows)
    split_counts = Counter((row.split, row.label_binary) for row in rows)
    assert all(
        is_near_expected_count(n, SPLIT_FRACTIONS[split] * label_counts[label])
        for (split, label), n in split_counts.items()
    )

    def read_report(name):
        return [
            tuple(row.values()) for row in read_csv_lines(output_dir / "reports" / name)
        ]

    expected_distribution = [
        (label, str(n)) for label, n in sorted(label_counts.items())
    ]
    assert (
        read_report("label_distribution_before")
        == read_report("label_distribution_after")
        == expected_distribution
    )
    assert read_report("split_counts") == [
        (*key, str(n)) for key, n in sorted(split_counts.items())
    ]
    preview_df = dataset.preview_split_counts(spark, data_dir)
    assert collect_sorted_rows(preview_df) == [
        (*key, n) for key, n in sorted(split_counts.items())
    ]

    sampled_rows = draws.message_length_sample(spark, data_dir).collect()
    assert sorted(read_report("message_lengths_sample")) == sorted(
        (label, str(length)) for _, label, length in sampled_rows
    )


def test_sample_file_includes_every_class(built):
    (sample_file,) = (built[0] / "reports/sample_instruction_examples").glob("part-*")
    samples = json_lines(sample_file)
    assert sorted(Counter(record["label_binary"] for record in samples).values()) == [
        6,
        7,
        7,
    ]
    assert all(
        parse_class(record["output"]) == record["label_binary"] for record in samples
    )


def test_figure_data_matches_build_reports(spark, odd_dir, tmp_path):
    bars = run_reports.dataset_figure_data(spark, odd_dir, str(tmp_path)).collect()
    label_counts = Counter(
        row["label_binary"]
        for row in usable(read_table_rows(odd_dir, "security_events"))
    )
    counts_before = {
        bar.category: bar.height
        for bar in bars
        if bar.report == "label_distribution_before"
    }
    assert counts_before == label_counts
    assert (
        sum(bar.height for bar in bars if bar.report == "split_counts")
        == label_counts.total()
    )
    with pytest.raises(FileNotFoundError, match="label_distribution_before"):
        run_reports.write_run_figures(spark, f"{tmp_path}/dataset", f"{tmp_path}/none")


def test_downsampled_build_is_independent_of_input_partitioning(
    spark, small_dir, tmp_path
):
    repartitioned_dir = write_repartitioned_table(
        small_dir, "security_events", tmp_path / "scattered"
    )
    single_file_path = f"{small_dir}/security_events.parquet"
    splits = build_and_read_splits(
        spark, single_file_path, tmp_path / "a", target_per_class=60
    )
    assert (
        build_and_read_splits(
            spark, repartitioned_dir, tmp_path / "b", target_per_class=60
        )
        == splits
    )

    events = usable(read_table_rows(small_dir, "security_events"))
    input_counts = Counter(row["label_binary"] for row in events)
    output_counts = Counter(
        parse_class(record["output"])
        for records in splits.values()
        for record in records
    )
    assert output_counts == {
        label: min(60, count) for label, count in input_counts.items()
    }


def test_duplicates_are_split_independently_unless_split_by_content(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", security_events=[event(1)] * 2000)
    row_splits = build_and_read_splits(spark, raw_dir, tmp_path / "apart")
    assert all(
        is_near_expected_count(len(row_splits[split]), 2000 * SPLIT_FRACTIONS[split])
        for split in SPLIT_FRACTIONS
    )
    content_splits = build_and_read_splits(
        spark, raw_dir, tmp_path / "together", split_by_content=True
    )
    assert sorted(map(len, content_splits.values())) == [0, 0, 2000]


def test_small_sample_without_ids_includes_duplicates_proportionally(
    spark, tmp_path, monkeypatch
):
    events = [event(i) for i in range(30_000)] + [event(-1)] * 15_000
    raw_dir = write_tables(tmp_path / "raw", security_events=events)
    splits = build_and_read_splits(
        spark, raw_dir, tmp_path / "broadcast", target_per_class=150
    )
    inputs = [record["input"] for records in splits.values() for record in records]
    assert len(inputs) == 150
    assert is_near_expected_count(
        sum(text.endswith("number -1") for text in inputs), 50
    )

    monkeypatch.setattr(sampling, "MAX_BROADCAST_TICKETS", 0)
    assert (
        build_and_read_splits(
            spark, raw_dir, tmp_path / "shuffled", target_per_class=150
        )
        == splits
    )


def test_events_differing_only_in_signed_zero_are_both_retained(spark, tmp_path):
    events = [event(1, suspicion_score=zero) for zero in (0.0, -0.0)]
    splits = build_and_read_splits(
        spark, write_tables(tmp_path / "raw", security_events=events), tmp_path
    )
    inputs = [record["input"] for records in splits.values() for record in records]
    assert sorted("Suspicion score: -0.0" in text for text in inputs) == [False, True]


def test_export_with_schema_drift_defaults_missing_columns_to_unknown(spark, odd_dir):
    (example,) = dataset.build_dataset_from_drifted_export(spark, odd_dir).collect()
    assert example.label_binary == "suspicious"
    assert example.input == (
        "Timestamp: 1740135132\nMessage type: \nVendor: \nProduct: unknown\nSeverity: 3\nAction: \n"
        "Source IP: \nSource port: -\nDestination IP: \nDestination port: \n"
        "Label confidence: unknown\nSuspicion score: \nLifecycle stage: unknown\n"
        'Matched rules: ["a"]\nMessage: made-up log record number 1'
    )


def test_exports_with_different_column_types_build_one_dataset(
    spark, odd_dir, tmp_path
):
    tables = ("security_events", "legacy_events")
    splits = build_and_read_splits(
        spark, [f"{odd_dir}/{name}.parquet" for name in tables], tmp_path
    )
    expected_count = sum(len(usable(read_table_rows(odd_dir, name))) for name in tables)
    assert sum(map(len, splits.values())) == expected_count


@pytest.mark.parametrize("column", ["label_binary", "message_sanitized"])
def test_export_missing_required_column_is_rejected_before_writing(
    spark, tmp_path, column
):
    export = create_arrow_table("security_events", [event(1)]).drop_columns([column])
    pq.write_table(export, tmp_path / "raw.parquet")
    with pytest.raises(UnusableExport, match=column):
        build_and_read_splits(spark, str(tmp_path / "raw.parquet"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("second_id", [1, None], ids=["shared", "missing"])
def test_conflicting_or_null_ids_are_rejected_before_writing(
    spark, tmp_path, second_id
):
    events = [event(1), event(second_id, message="another made-up log record")]
    raw_dir = write_tables(tmp_path / "raw", security_events=events)
    with pytest.raises(UnusableExport, match="lack an id or differ under one id"):
        build_and_read_splits(spark, raw_dir, tmp_path / "out", id_column="event_id")
    assert not (tmp_path / "out").exists()


def test_default_build_falls_back_to_content_key_when_ids_conflict(spark, tmp_path):
    events = [event(1), event(1), event(1, message="another made-up log record")]
    input_dir = write_tables(tmp_path, security_events=events)
    expected_df = rendering.render_instruction_examples(spark, input_dir).drop(
        "event_id"
    )
    actual_df = dataset.build_instruction_dataset(spark, input_dir).drop("split")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "root", ["dataset", "dataset/train", "dataset/train/old/../new"]
)
def test_build_refuses_to_overwrite_its_input(spark, tmp_path, root):
    raw_dir = write_tables(tmp_path / "dataset/train/new", security_events=[event(1)])
    with pytest.raises(UnusableExport, match="overwrite"):
        build_and_read_splits(spark, f"{tmp_path}/{root}", tmp_path)
    assert len(read_table_rows(raw_dir, "security_events")) == 1


def test_empty_export_produces_empty_splits(spark, empty_dir):
    assert dataset.build_instruction_dataset(spark, empty_dir).isEmpty()


def test_interrupted_build_is_unreadable_until_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    events = [event(i, CLASSES[i % 3]) for i in range(90)]
    raw_dir = write_tables(tmp_path / "raw", security_events=events)
    build_and_read_splits(spark, f"{odd_dir}/security_events.parquet", tmp_path)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dataset.Dataset, "write_reports", raise_interrupted)
        build_and_read_splits(spark, raw_dir, tmp_path, target_per_class=20)
    with pytest.raises(dataset.IncompleteDataset):
        dataset.read_dataset(spark, f"{tmp_path}/dataset")

    rerun_splits = build_and_read_splits(spark, raw_dir, tmp_path, target_per_class=20)
    assert rerun_splits == build_and_read_splits(
        spark, raw_dir, tmp_path / "undisturbed", target_per_class=20
    )
    audit_df = dataset.audit_dataset(
        spark, f"{tmp_path}/dataset", f"{tmp_path}/reports"
    )
    assert collect_sorted_rows(audit_df) == [
        (label, 30, 20, 20, 20) for label in sorted(CLASSES)
    ]

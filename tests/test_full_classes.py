"""Tests for jobs with fixed size limits, using enough synthetic rows to reach those limits."""

import pytest

from tests.support import (
    event,
    make_example_line,
    json_lines,
    is_near_expected_count,
    collect_sorted_rows,
    write_tables,
)
from triage_prep.plans import dataset, profiling, training_data

CLASS_SIZES = {"benign": 60_000, "malicious": 10_000, "suspicious": 50_001}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    splits = ["train"] * 50_500 + ["validation"] * 12_000
    return write_tables(
        tmp_path_factory.mktemp("full"),
        security_events=[event(n, label) for n, label in enumerate(labels)],
        example_lines=[
            make_example_line(n, split=split) for n, split in enumerate(splits)
        ],
    )


def test_label_distribution_caps_classes_at_50000(spark, folder):
    assert collect_sorted_rows(profiling.label_distribution(spark, folder)) == [
        (label, size, min(size, 50_000), size / 120_001, min(size, 50_000) / 110_000)
        for label, size in CLASS_SIZES.items()
    ]


def test_subsets_have_expected_sizes_and_are_nested(spark, folder, tmp_path):
    rows = training_data.build_fixed_size_subsets(
        spark, folder, str(tmp_path)
    ).collect()
    sizes = {
        "train_10k": 10_000,
        "train_50k": 50_000,
        "validation_1k": 1000,
        "validation_5k": 5000,
    }
    ids = {
        name: {row.example_id for row in rows if row.subset == name} for name in sizes
    }
    assert {name: len(subset_ids) for name, subset_ids in ids.items()} == sizes
    assert {
        name: len(json_lines(tmp_path / f"{name}.jsonl")) for name in sizes
    } == sizes
    assert (
        ids["train_10k"] < ids["train_50k"]
        and ids["validation_1k"] < ids["validation_5k"]
    )


def test_capped_dataset_matches_preview_and_fills_largest_subsets(
    spark, folder, tmp_path
):
    texts_df = training_data.raw_events_to_training_text(
        spark, folder, str(tmp_path)
    ).distinct()
    assert collect_sorted_rows(texts_df.groupBy("split").count()) == [
        ("train", 50_000),
        ("validation", 5000),
    ]
    malicious_count = texts_df.where(
        "split = 'train' AND label_binary = 'malicious'"
    ).count()
    assert is_near_expected_count(malicious_count, 50_000 / 11)

    grouped_output = dataset.read_dataset(spark, f"{tmp_path}/dataset").groupBy(
        "split", "label_binary"
    )
    preview = collect_sorted_rows(dataset.preview_split_counts(spark, folder))
    assert preview == collect_sorted_rows(grouped_output.count())
    assert sum(count for *_, count in preview) == 110_000

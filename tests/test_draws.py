"""Tests for class balancing, deterministic splits and event sampling."""

from collections import Counter

import pytest

from tests.support import (
    read_csv_lines,
    event,
    json_lines,
    is_near_expected_count,
    write_repartitioned_table,
    collect_sorted_rows,
    read_table_rows,
    usable,
    write_tables,
)
from triage_prep.plans import draws, rendering


def read_usable_events(input_dir):
    return usable(read_table_rows(input_dir, "security_events"))


def test_downsamples_only_classes_above_50000(spark, tmp_path):
    events = [event(n // 2) for n in range(50_020)] + [event(-1, "malicious")] * 3
    sampled_rows = draws.sample_balanced_classes(
        spark, write_tables(tmp_path, security_events=events)
    ).collect()
    assert Counter(row.label_binary for row in sampled_rows) == {
        "benign": 50_000,
        "malicious": 3,
    }
    assert Counter(row.event_id for row in sampled_rows) <= Counter(
        row["event_id"] for row in events
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_downsamples_uniformly_to_smallest_class(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    events = read_usable_events(input_dir)
    class_sizes = Counter(row["label_binary"] for row in events)
    min_class_size = min(class_sizes.values(), default=0)
    sampled_rows = collect_sorted_rows(
        draws.balance_to_smallest_class(spark, input_dir)
    )
    assert Counter(label for _, label in sampled_rows) == dict.fromkeys(
        class_sizes, min_class_size
    )
    assert Counter(sampled_rows) <= Counter(
        (row["event_id"], row["label_binary"]) for row in events
    )

    vendor_by_id = {row["event_id"]: row["vendor_name"] for row in events}
    sampled_counts = Counter(
        (label, vendor_by_id[event_id]) for event_id, label in sampled_rows
    )
    for stratum, size in Counter(
        (row["label_binary"], row["vendor_name"]) for row in events
    ).items():
        assert is_near_expected_count(
            sampled_counts[stratum], size * min_class_size / class_sizes[stratum[0]]
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_content_keys_and_splits_depend_only_on_content(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    ignored_columns = ("event_id", "label_binary", "received_at")
    content_by_id = {
        row["event_id"]: repr(
            [value for name, value in row.items() if name not in ignored_columns]
        )
        for row in read_table_rows(input_dir, "security_events")
    }
    rows = draws.assign_stable_splits(spark, input_dir).collect()
    assignments = {
        (content_by_id[row.event_id], row.content_key, row.split) for row in rows
    }
    assert len(rows) == len(read_usable_events(input_dir))
    assert (
        len(assignments)
        == len({a[0] for a in assignments})
        == len({a[1] for a in assignments})
    )
    for split, fraction in {"train": 0.9, "validation": 0.05, "test": 0.05}.items():
        assert is_near_expected_count(
            sum(a[2] == split for a in assignments), fraction * len(assignments)
        )


def test_splits_are_stable_when_events_are_added(spark, small_dir, tmp_path):
    initial_events = read_table_rows(small_dir, "security_events")[:400]
    initial_dir = write_tables(tmp_path, security_events=initial_events)
    before, after = (
        collect_sorted_rows(draws.assign_stable_splits(spark, d))
        for d in (initial_dir, small_dir)
    )
    assert set(before) < set(after)


def test_length_sample_is_one_percent_and_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    lengths = Counter(
        (row["event_id"], row["label_binary"], len(row["message_sanitized"]))
        for row in read_usable_events(data_dir)
    )
    sample = collect_sorted_rows(
        draws.message_length_sample(spark, data_dir, f"{tmp_path}/report")
    )
    assert Counter(sample) <= lengths
    assert is_near_expected_count(len(sample), 0.01 * lengths.total())
    header = ["label_binary", "message_length_chars"]
    assert [list(line) for line in read_csv_lines(tmp_path / "report")] == [
        header
    ] * len(sample)
    repartitioned_dir = write_repartitioned_table(data_dir, "security_events", tmp_path)
    assert (
        collect_sorted_rows(draws.message_length_sample(spark, repartitioned_dir))
        == sample
    )


def test_length_sample_includes_duplicates_proportionally(spark, tmp_path):
    ids = [*[-1] * 30_000, *[-2 - n for n in range(100)] * 200, *range(50_000)]
    events = [event(n, message="x" * (20 + n % 2)) for n in ids]
    sample_df = draws.message_length_sample(
        spark, write_tables(tmp_path, security_events=events)
    )
    sampled_counts = Counter(row.event_id for row in sample_df.collect())
    small_group_counts = [
        count for event_id, count in sampled_counts.items() if event_id < -1
    ]
    assert is_near_expected_count(sampled_counts[-1], 300) and is_near_expected_count(
        sampled_counts.total(), 1000
    )
    assert (
        is_near_expected_count(sum(small_group_counts), 200)
        and max(small_group_counts) < 12
    )


def test_twenty_samples_include_the_rarest_class(spark, odd_dir, tmp_path):
    sample = draws.sample_instruction_examples(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(row.sample_no for row in sample) == list(range(1, 21))
    assert len({row.label_binary for row in sample}) == 3
    rendered = collect_sorted_rows(
        rendering.render_instruction_examples(spark, odd_dir)
    )
    assert Counter(tuple(row)[1:] for row in sample) <= Counter(rendered)
    (file,) = tmp_path.glob("part-*")
    assert [line["input"] for line in json_lines(file)] == [
        row.input for row in sorted(sample)
    ]


def test_samples_all_events_when_fewer_than_twenty(spark, tmp_path):
    input_dir = write_tables(tmp_path, security_events=[event(1)] * 3)
    sample_df = draws.sample_instruction_examples(spark, input_dir)
    assert collect_sorted_rows(sample_df.select("sample_no", "event_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]

"""Tests for building one epoch of padded training batches."""

from collections import Counter, defaultdict

import pytest

from tests.support import (
    is_near_expected_count,
    write_repartitioned_table,
    collect_sorted_rows,
    read_table_rows,
)
from triage_prep.plans import training_data


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_batches_contain_each_example_once_with_left_padding(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    tokens_by_example = dict(
        training_data.tokenize_training_text(spark, input_dir)
        .drop("token_count")
        .collect()
    )
    rows = training_data.prepare_training_batches(
        spark, input_dir, str(tmp_path)
    ).collect()
    assert sorted(row.example_id for row in rows) == sorted(tokens_by_example)

    padded_lengths = defaultdict(int)
    for row in rows:
        padded_lengths[row.split, row.batch_no] = max(
            padded_lengths[row.split, row.batch_no], row.kept_tokens
        )
    for split, batch_size in {"train": 4, "validation": 2}.items():
        split_rows = sorted(
            (row for row in rows if row.split == split), key=lambda row: row.position
        )
        assert spark.read.parquet(f"{tmp_path}/{split}").count() == len(split_rows)
        assert split == "train" or split_rows == sorted(split_rows)
        for i, row in enumerate(split_rows):
            token_ids = tokens_by_example[row.example_id]
            step = i // 16 + 1 if split == "train" else None
            padding = [0] * (padded_lengths[split, row.batch_no] - len(token_ids))
            assert row[2:6] == (i + 1, i // batch_size + 1, step, len(token_ids))
            assert row[6:] == (padding + token_ids, padding + [1] * len(token_ids))


def test_train_order_is_shuffled_and_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    def get_train_order(input_dir):
        batches_df = training_data.prepare_training_batches(spark, input_dir).where(
            "split = 'train'"
        )
        return [
            example_id
            for _, example_id in sorted(
                collect_sorted_rows(batches_df.select("position", "example_id"))
            )
        ]

    order = get_train_order(data_dir)
    write_repartitioned_table(data_dir, "token_pieces", tmp_path)
    assert (
        get_train_order(write_repartitioned_table(data_dir, "example_lines", tmp_path))
        == order
    )
    file_by_example = {
        row["example_id"]: row["file_name"]
        for row in read_table_rows(data_dir, "example_lines")
    }
    first_half_counts = Counter(
        file_by_example[example_id] for example_id in order[: len(order) // 2]
    )
    total_counts = Counter(file_by_example[example_id] for example_id in order)
    assert order != sorted(order)
    assert all(
        is_near_expected_count(first_half_counts[name], count / 2)
        for name, count in total_counts.items()
    )

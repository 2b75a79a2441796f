"""Tests for jobs that read delivered examples and write training and test files."""

import json
from collections import Counter

from tests.odd_rows import INVALID_LINES
from tests.support import (
    read_csv_lines,
    read_valid_examples,
    make_example_line,
    json_lines,
    is_near_expected_count,
    format_prompt,
    write_repartitioned_table,
    collect_sorted_rows,
    write_tables,
)
from triage_prep.plans import deliveries, prompting, training_data
from triage_prep.plans.training_data import Subset
from triage_prep.sinks.files import read_partitioned_json
from triage_prep.sources.examples import read_example_lines, read_examples
from triage_prep.sources.requests import parse_requests
from triage_prep.sources.tables import read_json_lines, read_table


def fields_of(example):
    return example["instruction"], example["input"], example["output"]


def test_invalid_lines_have_expected_status(spark, odd_dir):
    invalid_df = read_example_lines(spark, odd_dir).where("status <> 'valid'")
    assert dict(invalid_df.select("line", "status").collect()) == INVALID_LINES


def test_missing_splits_are_reported(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path, example_lines=[make_example_line(1, split="train")]
    )
    deliveries.verify_dataset_files(spark, input_dir, f"{tmp_path}/out")
    missing = read_csv_lines(tmp_path / "out/missing_splits")
    assert missing == [{"split": "test"}, {"split": "validation"}]
    assert "no file for the validation split" in caplog.text


def test_drop_label_hints_preserves_instruction_and_output(spark, odd_dir, tmp_path):
    inputs = {
        row[0]: row.input
        for row in deliveries.drop_label_hints(spark, odd_dir).collect()
    }
    deliveries.drop_label_hints(spark, odd_dir, str(tmp_path))
    expected = [
        {**row, "input": inputs[n]}
        for n, row in read_valid_examples(odd_dir, "test").items()
    ]
    written = json_lines(tmp_path / "split=test")
    assert sorted(map(fields_of, written)) == sorted(map(fields_of, expected))


def test_writes_training_text_by_split_and_quarantines_invalid_lines(
    spark, odd_dir, tmp_path
):
    training_data.prepare_finetuning_text(spark, odd_dir, str(tmp_path))
    for split in ("train", "validation"):
        examples = read_valid_examples(odd_dir, split)
        written = {
            line["example_id"]: line["text"] for line in json_lines(tmp_path / split)
        }
        assert written == {
            n: format_prompt(row) + row["output"] for n, row in examples.items()
        }
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_lines")
    assert dict(invalid_df.select("line", "status").collect()) == INVALID_LINES


def test_subsets_are_exact_size_nested_uniform_and_deterministic(
    spark, data_dir, tmp_path
):
    subsets = [
        Subset("few", "train", 100),
        Subset("many", "train", 900),
        Subset("all", "test", 999),
    ]

    def write_subsets(input_dir):
        examples_df = read_examples(spark, input_dir)
        subsets_df = training_data.write_training_subsets(
            examples_df, subsets, f"{tmp_path}/out", "example_id"
        )
        files = {
            name: json_lines(tmp_path / f"out/{name}.jsonl") for name, _, _ in subsets
        }
        return subsets_df.collect(), files

    rows, files = write_subsets(data_dir)
    assert len(files["many"]) == 900 and files["few"] == files["many"][:100]
    assert len(files["all"]) == len(read_valid_examples(data_dir, "test"))

    train_examples = read_valid_examples(data_dir, "train")
    large_subset = {
        row.example_id: train_examples[row.example_id]
        for row in rows
        if row.subset == "many"
    }
    assert sorted(map(fields_of, files["many"])) == sorted(
        map(fields_of, large_subset.values())
    )
    counts_by_file = Counter(example["file_name"] for example in large_subset.values())
    for name, size in Counter(
        example["file_name"] for example in train_examples.values()
    ).items():
        assert is_near_expected_count(
            counts_by_file[name], size * 900 / len(train_examples)
        )

    assert (
        write_subsets(write_repartitioned_table(data_dir, "example_lines", tmp_path))[1]
        == files
    )
    assert not list((tmp_path / "out").glob("_staging*"))


def test_standard_subsets_include_all_rows_of_small_splits(spark, odd_dir, tmp_path):
    rows = collect_sorted_rows(
        training_data.build_fixed_size_subsets(spark, odd_dir, str(tmp_path))
    )
    names = ["train_10k", "train_50k", "validation_1k", "validation_5k"]
    assert [(name, n) for name, n, _ in rows] == [
        (name, n)
        for name in names
        for n in read_valid_examples(odd_dir, name.split("_")[0])
    ]
    assert sorted(file.stem for file in tmp_path.glob("*.jsonl")) == names


def test_raw_events_to_training_text_preserves_special_characters(
    spark, odd_dir, tmp_path
):
    texts_df = training_data.raw_events_to_training_text(spark, odd_dir, str(tmp_path))
    expected = [
        (split, format_prompt(line) + line["output"])
        for split in ("train", "validation")
        for line in json_lines(tmp_path / "dataset" / split)
    ]
    assert sorted(map(tuple, texts_df.select("split", "text").collect())) == sorted(
        expected
    )
    assert any(
        "deny\nall" in text and '"quoted" \u00a0and 😀' in text for _, text in expected
    )


def test_prepare_prompt_test_returns_ten_numbered_examples(spark, data_dir, tmp_path):
    test_examples = read_valid_examples(data_dir, "test")
    prompts = sorted(
        prompting.prepare_prompt_test(spark, data_dir, f"{tmp_path}/out").collect()
    )
    assert [row.prompt_no for row in prompts] == list(range(1, 11))
    assert len({row.example_id for row in prompts}) == 10
    for _, example_id, prompt, expected in prompts:
        instruction, text, output = fields_of(test_examples[example_id])
        assert prompt == f"### Instruction:\n{instruction}\n\n{text}\n\n### Response:\n"
        assert expected == output
    assert json_lines(tmp_path / "out") == [row.asDict() for row in prompts]
    repartitioned_dir = write_repartitioned_table(data_dir, "example_lines", tmp_path)
    assert (
        sorted(prompting.prepare_prompt_test(spark, repartitioned_dir).collect())
        == prompts
    )


def test_requests_are_partitioned_by_model_with_one_body_per_line(
    spark, odd_dir, tmp_path
):
    requests = prompting.export_inference_requests(
        spark, odd_dir, str(tmp_path)
    ).collect()
    for model in ("base", "tuned", "idle"):
        bodies = [json.loads(row.body) for row in requests if row.model == model]
        assert len(bodies) == 4
        assert sorted(json_lines(tmp_path / f"model={model}"), key=str) == sorted(
            bodies, key=str
        )


def test_model_names_map_to_distinct_partition_directories(spark, tmp_path):
    names = [
        "",
        "..",
        "team/model:7b",
        "modèle",
        "a\x00b",
        "%" * 64,
        "x" * 300,
        "x" * 301,
    ]
    served_models = [{"model": name} for name in names]
    input_dir = write_tables(
        tmp_path, example_lines=[make_example_line(1)], served_models=served_models
    )
    prompting.export_inference_requests(spark, input_dir, f"{tmp_path}/out")
    written = [json_lines(path) for path in (tmp_path / "out").glob("model=*")]
    assert sorted(body["model"] for (body,) in written) == sorted(names)


def test_drop_label_hints_round_trips_arbitrary_split_names(spark, tmp_path):
    names = ["train", "prüfung", "", "a/b=c", "007", "x" * 300]
    lines = [
        make_example_line(n, split=name, text=str(n)) for n, name in enumerate(names)
    ]
    input_dir = write_tables(tmp_path, example_lines=lines)
    deliveries.drop_label_hints(spark, input_dir, f"{tmp_path}/out")
    written_df = read_partitioned_json(
        spark, f"{tmp_path}/out", "split", "input string"
    )
    assert collect_sorted_rows(written_df) == [
        (str(n), name) for n, name in enumerate(names)
    ]


def test_parses_json_with_large_strings_deep_nesting_and_long_numbers(spark, tmp_path):
    large_string = "x" * 21_000_000
    extras = ['"extra":' + "[" * 1100 + "]" * 1100, '"extra":' + "7" * 1100]
    json_fragments = [f'"input":"{large_string}","prompt":"{large_string}"']
    json_fragments += [f'"input":"","prompt":"",{extra}' for extra in extras]
    texts = [
        f'{{"instruction":"i","output":"o","model":"m",{fragment}}}'
        for fragment in json_fragments
    ]
    input_dir = write_tables(
        tmp_path,
        example_lines=[make_example_line(n, line=text) for n, text in enumerate(texts)],
        inference_requests=[
            {"request_id": n, "body": text} for n, text in enumerate(texts)
        ],
    )
    expected_lengths = [(0, len(large_string)), (1, 0), (2, 0)]
    examples_df = read_examples(spark, input_dir)
    assert (
        collect_sorted_rows(examples_df.selectExpr("example_id", "length(input)"))
        == expected_lengths
    )
    requests_df = parse_requests(read_table(spark, input_dir, "inference_requests"))
    assert (
        collect_sorted_rows(requests_df.selectExpr("request_id", "length(prompt)"))
        == expected_lengths
    )
    (tmp_path / "lines.json").write_text("\n".join(texts))
    assert (
        read_json_lines(spark, f"{tmp_path}/lines.json", "input string")
        .dropna()
        .count()
        == 3
    )


def test_excessive_nesting_is_reported_without_stack_overflow(spark, tmp_path):
    # Synthetic adversarial input.
    texts = [
        '{"input":' + "[" * depth + "]" * depth + "}" for depth in (1999, 2010, 200_000)
    ]
    lines = [make_example_line(n, line=text) for n, text in enumerate(texts)]
    parsed_df = read_example_lines(spark, write_tables(tmp_path, example_lines=lines))
    assert [row.status for row in sorted(parsed_df.collect())] == [
        "incomplete",
        *["malformed"] * 2,
    ]

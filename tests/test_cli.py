"""End-to-end CLI tests, from CSV uploads to training files."""

import json
from itertools import product

import pytest

from tests.support import (
    CLASSES,
    make_answer,
    parse_class,
    read_csv_lines,
    read_valid_examples,
    event,
    json_lines,
    response,
    collect_sorted_rows,
    write_tables,
)
from triage_prep import cli
from triage_prep.streaming import scoreboard


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test Spark session and expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command_line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
    )


def test_pipeline_builds_training_files_from_uploads(command, tmp_path, capsys):
    records = [f"{CLASSES[i % 3]},made-up log record number {i}\n" for i in range(600)]
    (tmp_path / "uploads/site").mkdir(parents=True)
    csv_content = "Label_Binary,Message_Sanitized\n" + "".join(records)
    (tmp_path / "uploads/site/export.csv").write_text(csv_content)

    for command_line in (
        "land-uploads --input @uploads --output @raw/monday --quarantine @quarantine",
        "build-dataset --input @raw --output @data --reports @reports --target-per-class 100",
        "audit-dataset --dataset @data --reports @reports",
        "figure-data --reports @reports --output @figures",
        "verify-dataset --dataset @data --output @checks",
        "subsets --dataset @data --output @cut",
        "training-texts --train @cut/train_10k.jsonl --validation @data/validation --output @texts",
        "prompt-test --test-file @data/test --num-examples 3 --output @prompts",
    ):
        assert command(command_line) == 0

    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|benign|200|100|100|100|" in stdout
        and "true|" in stdout
        and "false|" not in stdout
    )
    assert len(json_lines(tmp_path / "texts/train")) == len(
        json_lines(tmp_path / "data/train")
    )
    assert [record["prompt_no"] for record in json_lines(tmp_path / "prompts")] == [
        1,
        2,
        3,
    ]


def test_file_and_table_evaluation_produce_same_scorecard(command, small_dir, tmp_path):
    assert command(f"run drop_label_hints --data-dir {small_dir} --output @data") == 0
    assert command("index-dataset --dataset @data --data-dir @tables") == 0
    examples = read_valid_examples(tmp_path / "tables", "test")
    labels = {
        example_id: parse_class(row["output"])
        for example_id, row in examples.items()
        if parse_class(row["output"])
    }
    # Synthetic responses: the base model gives no classification, and the tuned model always predicts benign.
    answers = {"base": "Let me think.", "tuned": make_answer("benign")}
    responses = [
        response(i, example_id, answers[model], model)
        for i, (example_id, model) in enumerate(product(labels, answers))
    ]
    write_tables(tmp_path / "tables", model_responses=responses)

    file_args = (
        "--responses @tables/model_responses.parquet --test-file @data/split=test"
    )
    assert command(f"evaluate {file_args} --output @by_file") == 0
    assert command("run evaluate_models --data-dir @tables --output @by_table") == 0
    base, tuned = read_csv_lines(tmp_path / "by_file/scorecard")
    assert read_csv_lines(tmp_path / "by_table/scorecard") == [base, tuned]
    assert base["unparsed"] == tuned["scored"] == str(len(labels))
    assert (base["correct"], int(tuned["correct"])) == (
        "0",
        [*labels.values()].count("benign"),
    )


def test_custom_prompts_are_numbered_in_file_order(command, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "100")
    # Synthetic analyst questions.
    prompts = [
        "",
        "Is this bad?\nSeverity: 9",
        *(f"question {i}" for i in range(20, 0, -1)),
    ]
    lines = [json.dumps({"prompt": text}) for text in prompts]
    (tmp_path / "typed.jsonl").write_text("\n\n".join(lines))
    assert command("prompt-test --prompts @typed.jsonl --output @prompts") == 0
    assert json_lines(tmp_path / "prompts") == [
        {
            "prompt_no": prompt_no,
            "prompt": f"### Instruction:\n{text}\n\n### Response:\n",
        }
        for prompt_no, text in enumerate(prompts, 1)
    ]


def test_ingested_csv_and_parquet_exports_build_one_dataset(command, tmp_path):
    records = [f"{i},benign,made-up record from a CSV file,80\n" for i in range(7)]
    header = "event_id,label_binary,message_sanitized,src_port\n"
    (tmp_path / "dataset.csv").write_text(header + "".join(records) + "too,short\n")
    write_tables(
        tmp_path / "raw", security_events=[event(i, "malicious") for i in range(5)]
    )
    (tmp_path / "raw/notes.txt").write_text("not events")
    for _ in range(2):
        assert command("land-export --input @dataset.csv --raw @raw") == 0
    assert command("build-dataset --input @raw --output @data --reports @reports") == 0
    counts = read_csv_lines(tmp_path / "reports/label_distribution_after")
    assert [tuple(row.values()) for row in counts] == [
        ("benign", "7"),
        ("malicious", "5"),
    ]


def test_table_job_writes_its_result(spark, command, odd_dir, tmp_path):
    assert command(f"run split_label_matrix --data-dir {odd_dir} --result @matrix") == 0
    assert ("test", 1, 0, 1, 2) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/matrix")
    )


def test_stream_processes_available_data_and_stops(spark, command, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/model_responses.parquet").write.parquet(
        f"{tmp_path}/log"
    )
    examples_path = f"{odd_dir}/example_lines.parquet"
    assert (
        command(
            f"stream-scoreboard --responses @log --examples {examples_path} --job-dir @job"
        )
        == 0
    )
    assert ("tuned", 4, 2, 1, 0.5) in collect_sorted_rows(
        scoreboard.read(spark, f"{tmp_path}/job")
    )


def test_invalid_export_fails_and_logs_missing_columns(command, odd_dir, caplog):
    command_line = f"build-dataset --input {odd_dir}/served_models.parquet --output @data --reports @notes"
    assert command(command_line) == 1
    assert "lacks label_binary, message_sanitized" in caplog.text


def test_build_dataset_requires_reports_path(command, capsys):
    with pytest.raises(SystemExit):
        command("build-dataset --input @raw --output @data")
    assert "--reports" in capsys.readouterr().err

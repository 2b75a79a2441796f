"""Test helpers for building small tables, reading output files and comparing results."""

import csv
import json
import math
import re
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from triage_prep.session import build_session

CLASSES = ("benign", "suspicious", "malicious")
NOON = datetime(2025, 3, 4, 12)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
    "list": pa.list_(pa.string()),
    "": pa.string(),
}
_TABLE_COLUMNS = {
    "security_events": """event_id:long timestamp:time message_type vendor_name product_name src_ip
        dst_ip src_port:int dst_port:int action severity message_sanitized label_binary
        label_confidence:double suspicion_score:double lifecycle_stage matched_rules:list
        received_at:time""",
    "legacy_events": """event_id:long sensor_name label_binary timestamp vendor_name message_type
        severity:int action src_ip src_port dst_ip dst_port suspicion_score:double matched_rules
        message_sanitized""",
    "upload_files": "file_id:long file_name content",
    "example_lines": "example_id:long split file_name line",
    "report_files": "file_id:long run_id:long report file_name content",
    "inference_requests": "request_id:long sent_at:time body",
    "model_responses": """response_id:long example_id:long request_id:long model temperature:double
        created_at:time done_reason response received_at:time""",
    "chat_messages": "message_id:long chat_id:long turn:int role content sent_at:time",
    "served_models": """model base_model train_examples:int system_prompt num_predict:int
        temperature:double num_ctx:int""",
    "token_pieces": "piece token_id:long score:double",
}


def start_session(shared_dir):
    """Start a local Spark session in a DST time zone, since results must be time zone independent."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_arrow_table(table_name, rows):
    fields = [column.partition(":") for column in _TABLE_COLUMNS[table_name].split()]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, _, dtype in fields])
    )


def create_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of ``table_name``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), get_spark_schema(table_name)
    )


def get_spark_schema(table_name):
    spark_types = {"time": "timestamp_ntz", "list": "array<string>", "": "string"}
    fields = [column.partition(":") for column in _TABLE_COLUMNS[table_name].split()]
    return ", ".join(
        f"{name} {spark_types.get(dtype, dtype)}" for name, _, dtype in fields
    )


def write_parquet_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        write_parquet_file(Path(data_dir, f"{table_name}.parquet"), table_name, rows)
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_repartitioned_table(source_dir, table_name, target_dir, num_files=5):
    """Copy a table to ``target_dir`` in reverse row order, split across ``num_files`` files."""
    rows = read_table_rows(source_dir, table_name)[::-1]
    for i in range(num_files):
        write_parquet_file(
            Path(target_dir, f"{table_name}.parquet", f"{i}.parquet"),
            table_name,
            rows[i::num_files],
        )
    return str(target_dir)


def event(event_id, label="benign", message=None, **overrides):
    """Build a synthetic security event that is valid by default."""
    return {
        "event_id": event_id,
        "timestamp": NOON,
        "received_at": NOON + timedelta(seconds=2),
        "label_binary": label,
        "message_sanitized": message or f"made-up log record number {event_id}",
        **overrides,
    }


def make_answer(label):
    return f"Classification: {label}\nRisk level: low\nExplanation: e\nRecommended action: a"


def make_example_line(
    example_id, label="benign", split="test", text="Message: made up", **overrides
):
    line = json.dumps(
        {"instruction": "Sort it.", "input": text, "output": make_answer(label)}
    )
    row = {
        "example_id": example_id,
        "split": split,
        "file_name": "a.json",
        "line": line,
    }
    return row | overrides


def response(response_id, example_id, text, model="tuned", seconds=0, **overrides):
    """Build a synthetic model response created ``seconds`` after ``NOON``."""
    created_at = NOON + timedelta(seconds=seconds)
    return {
        "response_id": response_id,
        "example_id": example_id,
        "model": model,
        "response": text,
        "created_at": created_at,
        "received_at": created_at,
        **overrides,
    }


def usable(events):
    """Filter to valid events and normalize their labels and whitespace in plain Python."""
    return [
        {
            **row,
            "label_binary": row["label_binary"].lower(),
            "message_sanitized": re.sub(
                r"\s+", " ", row["message_sanitized"], flags=re.ASCII
            ),
        }
        for row in events
        if (row["label_binary"] or "").lower() in CLASSES
        and len(row["message_sanitized"] or "") >= 20
    ]


def read_valid_examples(data_dir, *splits):
    """Return the valid examples in ``splits``, parsed in plain Python and keyed by example ID."""
    examples = {}
    for row in read_table_rows(data_dir, "example_lines"):
        try:
            record = json.loads(row["line"])
            fields = {name: record[name] for name in ("instruction", "input", "output")}
        except (ValueError, TypeError, KeyError):
            continue
        if row["split"] in splits and all(
            isinstance(value, str) for value in fields.values()
        ):
            examples[row["example_id"]] = {**row, **fields}
    return examples


def format_prompt(example):
    return (
        f"### Instruction:\n{example['instruction']}\n\n"
        f"### Cybersecurity Event:\n{example['input']}\n\n### Response:\n"
    )


def parse_class(text):
    raw_labels = [
        line[16:] for line in text.split("\n") if line.startswith("Classification: ")
    ]
    label = raw_labels[0].strip(" \t\n\x0b\f\r").lower() if raw_labels else None
    return label if label in CLASSES else None


def json_lines(path):
    """Read records from a JSON Lines file or a directory of part files."""
    files = sorted(Path(path).glob("part-*")) if Path(path).is_dir() else [Path(path)]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_csv_lines(report_dir):
    """Read the data rows of a report's CSV shards as dicts keyed by column name."""
    shards = [
        file.read_text().splitlines()
        for file in sorted(Path(report_dir).glob("part-*.csv"))
    ]
    return [row for shard in shards for row in csv.DictReader(shard)]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    def sort_key(row):
        return repr([f"{abs(v):.6f}" if isinstance(v, float) else v for v in row])

    return sorted(rows, key=sort_key)


def is_near_expected_count(count, expected):
    """Return whether a sampled count is within about six standard deviations of its expected value."""
    return abs(count - expected) <= 6 * math.sqrt(expected) + 3


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the columns and rows of a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        relation = conn.sql(query)
        columns = list(relation.columns)
        expected = sort_rows(relation.fetchall())
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} instead of {expected_row}"

"""Tests for ingesting raw directory trees, exports with schema drift and CSV uploads."""

import csv
import io
import random
import re
import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_rows import UPLOADS
from tests.support import (
    NOON,
    create_arrow_table,
    event,
    create_df,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
    write_parquet_file,
)
from triage_prep.plans import ingest
from triage_prep.schemas import EVENT_COLUMNS
from triage_prep.sources.csv_files import read_records
from triage_prep.sources.events import (
    cast_events_to_text,
    conform_schema,
    describe_columns,
)
from triage_prep.sources.uploads import parse_csv_files, parse_uploads

csv.field_size_limit(2**24)


def read_csv_uploads(input_dir):
    """Yield each CSV upload's ID, lowercased header and records, parsed with ``csv.reader``."""
    for upload in read_table_rows(input_dir, "upload_files"):
        if upload["file_name"].endswith(".csv"):
            content = (upload["content"] or "").removeprefix("\ufeff")
            header, *records = list(
                filter(None, csv.reader(io.StringIO(content, "")))
            ) or [[]]
            yield upload["file_id"], [name.lower() for name in header], records


def loadable(header):
    return "label_binary" in header and "message_sanitized" in header


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_ingested_uploads_match_python_csv_reader(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    accepted, rejected = [], []
    for file_id, header, records in read_csv_uploads(input_dir):
        if not loadable(header):
            rejected.append(
                (file_id, None, "missing_essential_column" if header else "empty_file")
            )
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) != len(header):
                rejected.append((file_id, record_no, "wrong_field_count"))
                continue
            values = dict(zip(header[::-1], record[::-1]))
            accepted.append(
                (file_id, *[values.get(c, "unknown") or None for c in EVENT_COLUMNS])
            )

    assert collect_sorted_rows(
        ingest.ingest_csv_uploads(spark, input_dir, str(tmp_path))
    ) == sort_rows(accepted)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("file_id", "record_no", "reason")
    ) == sort_rows(rejected)


def test_ingestion_is_idempotent_and_preserves_rejected_text(spark, odd_dir, tmp_path):
    first_run = collect_sorted_rows(
        ingest.ingest_csv_uploads(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(ingest.ingest_csv_uploads(spark, odd_dir, str(tmp_path)))
        == first_run
    )
    rejected_texts = {
        row.rejected for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    }
    assert {"short", "a,b,c", UPLOADS["unlabelled.csv"]} <= rejected_texts


def test_export_ingestion_handles_empty_quoted_and_duplicate_values(spark, tmp_path):
    # Synthetic fields, some with malformed quoting.
    values = {
        "": None,
        '""': None,
        '""""': '"',
        '""""""': '""',
        '" "': " ",
        '""x': '""x',
    }
    values |= {'"a,\r\nb"': "a,\r\nb", 'a"b"': 'a"b"'}
    records = [f"7,,{field}" for field in values] * 2 + [",,", "8,short"]
    file = tmp_path / "export.csv"
    file.write_bytes(
        "\r\n".join(["event_id,label_binary,message_sanitized", *records]).encode()
    )
    ingested_df = ingest.land_export(spark, str(file), f"{tmp_path}/raw")
    expected = [(7, "unknown", value) for value in values.values()] * 2 + [
        (None, "unknown", None)
    ]
    assert collect_sorted_rows(
        ingested_df.select("event_id", "action", "message_sanitized")
    ) == sort_rows(expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/raw/_quarantine/export.csv")
    assert collect_sorted_rows(quarantine_df.select("record_no", "rejected")) == [
        (len(records), "8,short")
    ]


def test_parser_codegen_stays_within_jit_method_size_limit(
    spark, settings, tmp_path, capsys
):
    settings("spark.sql.adaptive.enabled", "false")
    (tmp_path / "export.csv").write_text("label_binary,message_sanitized\na,b\n")
    parse_csv_files(spark, str(tmp_path), ("event_id", *EVENT_COLUMNS)).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8000 bytes.
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_reports_schema_drift_in_upload_headers(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    required = set(EVENT_COLUMNS)
    expected = [
        (
            file_id,
            len(header),
            sorted(required - {*header}),
            sorted({*header} - required),
            loadable(header),
        )
        for file_id, header, _ in read_csv_uploads(input_dir)
    ]
    assert collect_sorted_rows(
        ingest.upload_schema_drift(spark, input_dir)
    ) == sort_rows(expected)


def test_conform_schema_is_case_insensitive_and_fills_only_missing_columns(spark):
    export_df = spark.sql(
        "SELECT 7 AS Severity, NULL AS action, 1 AS `odd.name`,"
        " timestamp'2025-03-04T05:06:07Z' AS TIMESTAMP"
    )
    row = cast_events_to_text(conform_schema(export_df)).first().asDict()
    source_values = {
        "severity": "7",
        "action": None,
        "timestamp": "2025-03-04 05:06:07",
    }
    assert row == {**dict.fromkeys(EVENT_COLUMNS, "unknown"), **source_values}
    assert ("odd.name", False, True, "int", 1, 0) in collect_sorted_rows(
        describe_columns(export_df)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_schema_report_counts_nulls_in_existing_columns(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for source in ("security_events", "legacy_events"):
        table = pq.read_table(f"{input_dir}/{source}.parquet")
        for name in {*EVENT_COLUMNS, *table.column_names}:
            is_present = name in table.column_names
            null_count = table[name].null_count if is_present else None
            expected.append(
                (
                    source,
                    name,
                    name in EVENT_COLUMNS,
                    is_present,
                    len(table),
                    null_count,
                )
            )
    report_df = ingest.event_schema_report(spark, input_dir)
    assert collect_sorted_rows(report_df.drop("data_type")) == sort_rows(expected)


def test_recursive_read_merges_schemas_and_skips_non_parquet_files(spark, tmp_path):
    narrow_table = create_arrow_table("security_events", [event(1)] * 2).drop_columns(
        ["lifecycle_stage"]
    )
    pq.write_table(narrow_table, tmp_path / "a.parquet")
    later_event = event(
        2,
        received_at=NOON + timedelta(days=1),
        lifecycle_stage="",
        label_confidence=1.0,
    )
    write_parquet_file(
        tmp_path / "site=x/deep/z.parquet", "security_events", [later_event]
    )
    shutil.copy(tmp_path / "a.parquet", tmp_path / "a.parquet.bak")
    (tmp_path / "notes.txt").write_text("not events")
    assert collect_sorted_rows(ingest.daily_coverage(spark, str(tmp_path))) == [
        (date(2025, 3, 4), 2, 0, 0),
        (date(2025, 3, 5), 1, 1, 1),
    ]


@pytest.mark.parametrize(("split_bytes", "batch_lines"), [(700, 10_000), (2**20, 7)])
def test_parsing_file_splits_matches_parsing_uploads_table(
    spark, settings, tmp_path, split_bytes, batch_lines
):
    settings("spark.sql.files.maxPartitionBytes", str(split_bytes))
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines))
    rng = random.Random(0)
    header = 'label_binary,"x\ny",message_sanitized\n'
    # Synthetic fuzz input with many unbalanced quotes and line breaks.
    noise = "".join(
        rng.choices(['"', '""', ",", ",", "\n", "\r\n", "é\x00\\", "a"], k=6000)
    )
    long_field = 'a,b,"' + 'say ""hi"",\n\n' * 200 + '"\nlast,,one'
    contents = {
        name: text for name, text in UPLOADS.items() if text and name != "long.csv"
    }
    contents |= {"noise.csv": f'{header}{noise}a"\n', "a b.csv": header + long_field}
    contents["blank.csv"] = "\n\r\n"
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())

    uploads = [
        {"file_id": 0, "file_name": n, "content": text} for n, text in contents.items()
    ]
    expected_df = parse_uploads(create_df(spark, "upload_files", uploads))
    name = F.url_decode(F.substring_index("file_name", "/", -1))
    parsed_df = parse_csv_files(spark, str(tmp_path)).withColumn("file_name", name)
    # A rejected file stays at its source path, so its full text is not copied to the quarantine.
    column_overrides = {
        "file_id": F.lit(0),
        "rejected": F.expr("IF(record_no IS NULL, '', rejected)"),
    }
    assert collect_sorted_rows(
        parsed_df.withColumns(column_overrides)
    ) == collect_sorted_rows(expected_df.withColumns(column_overrides))


@pytest.mark.parametrize(
    "field", ['"one\r\n\ntwo, ""2""\nthree"', "no quotes in the whole file"]
)
def test_file_with_multiple_splits_is_scanned_twice(spark, settings, tmp_path, field):
    settings("spark.sql.files.maxPartitionBytes", str(2**20))
    file = tmp_path / "export.csv"
    file_size = file.write_bytes(
        ("a,b\r\n" + f"{'x' * 50},{field}\r\n" * 60_000).encode()
    )
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics

    def get_bytes_read():
        return sum(fs_stats.getBytesRead() for fs_stats in get_statistics())

    bytes_before = get_bytes_read()
    body_df = read_records(spark, str(file)).body
    counts_df = body_df.groupBy("record").agg(
        F.count("*"), F.count_distinct("record_no")
    )
    assert collect_sorted_rows(counts_df) == [(f"{'x' * 50},{field}", 60_000, 60_000)]
    assert file_size <= get_bytes_read() - bytes_before < 2.6 * file_size


@pytest.mark.parametrize(("split_bytes", "long_lines"), [(64, 20), (2**21, 300_000)])
def test_headers_and_records_may_span_splits(
    spark, settings, tmp_path, split_bytes, long_lines
):
    settings("spark.sql.files.maxPartitionBytes", str(split_bytes))
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(long_lines // 10))
    long_field = '"' + 'say ""hé"",\r\n\n' * long_lines + '"'
    # Synthetic files; the last is truncated inside a quoted field.
    files = [
        [f"{long_field},b", "1,2", "1,2", ",", long_field, long_field, '"\n"', "end"],
        ["only,a header"],
        [],
        ["a,b", "1,2", '3,"never closed' + "\nmore" * 40],
    ]
    for file_index, records in enumerate(files):
        content = "\n" * 150 + "\r\n\n".join(records)
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())

    headers_df, body_df = read_records(spark, str(tmp_path))
    assert collect_sorted_rows(headers_df.select("record")) == sort_rows(
        (file[0],) for file in files if file
    )
    expected = [
        numbered_record
        for file in files
        for numbered_record in enumerate(file[1:], start=1)
    ]
    assert collect_sorted_rows(body_df.select("record_no", "record")) == sort_rows(
        expected
    )

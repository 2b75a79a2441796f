"""Tests for incrementally updated tables."""

import shutil
from datetime import date, timedelta

import pytest

from tests.support import NOON, event, create_df, collect_sorted_rows, response
from triage_prep.plans import daily_examples, response_store
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.sources.tables import create_local_df

SCHEMA = "key bigint, value string"


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=2),
        {},
    )
    assert table.read().isEmpty() and table.next_version() == 0
    for version in range(8):
        previous_rows = sorted(expected.items())
        changes, deleted_key = {
            key: f"v{version}" for key in (0, version, version + 1)
        }, version - 4 or -9
        changes_df = create_local_df(spark, changes.items(), SCHEMA)
        stored_df = table.upsert(
            changes_df,
            version,
            deleted=create_local_df(spark, [(deleted_key,)], "key bigint"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert collect_sorted_rows(stored_df) == sorted(changes.items())
        assert collect_sorted_rows(table.read(before=version)) == previous_rows
    assert collect_sorted_rows(table.read()) == sorted(expected.items())

    keys_df = create_local_df(spark, [(4,), (4,), (7,), (1,), (99,)], "key bigint")
    assert collect_sorted_rows(table.lookup(keys_df, before=7)) == [
        (4, "v4"),
        (7, "v6"),
    ]
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_directory_count_and_lookup_scan_stay_bounded_after_many_upserts(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=4)
    dir_counts = []
    for version in range(40):
        keys_df = spark.range(1000 * version, 1000 * (version + 1), numPartitions=1)
        table.upsert(keys_df.selectExpr("id AS key", "'new' AS value"), version)
        dir_counts.append(len(list(tmp_path.iterdir())))
    assert max(dir_counts) <= 9 and not table.superseded()

    matched_df = table.lookup(create_local_df(spark, [(3,), (39_999,)], "key bigint"))
    # Without data skipping, scanning the range between the two keys would read all 40,000 rows.
    assert 0 < count_scanned_rows(matched_df) < 4000
    assert collect_sorted_rows(matched_df) == [(3, "new"), (39_999, "new")]


def test_superseded_directories_from_another_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    def open_table(subdir):
        return KeyedTable(spark, f"{tmp_path}/{subdir}", SCHEMA, ["key"])

    df = create_local_df(spark, [(1, "one")], SCHEMA)
    open_table("first").replace(df, 0)
    shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    for version in (1, 2, 3):
        open_table("inherited").replace(df, version)
    assert [
        int(path.name[:10]) for path in sorted((tmp_path / "inherited").iterdir())
    ] == [0, 2, 3]
    assert open_table("inherited").superseded() == [
        f"{tmp_path}/inherited/0000000000-snapshot"
    ]


def test_partial_write_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([(1, "kept")], SCHEMA), 0)
    # Simulate a truncated file left by an interrupted writer.
    (tmp_path / "0000000001-changes").mkdir()
    (tmp_path / "0000000001-changes/part-0.parquet").write_bytes(b"PAR1 cut off")
    assert (
        collect_sorted_rows(table.read()) == [(1, "kept")] and table.next_version() == 1
    )
    table.upsert(spark.createDataFrame([(2, "new")], SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "new")]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_keeps_latest_response_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            response(1, 1, "first"),
            response(5, 2, "tie, higher id"),
            response(6, None, "live"),
        ],
        [response(2, 1, "latest", seconds=5)] * 2 + [response(4, 2, "tie, lower id")],
        [
            response(3, 1, None, seconds=9),
            response(7, 1, "late", seconds=1),
            response(8, 1, "", "b"),
        ],
    ]

    def merge_batch(index):
        batch_df = create_df(spark, "model_responses", batches[index])
        return response_store.merge_responses(batch_df, str(tmp_path))

    for index in order:
        merge_batch(index)
    assert merge_batch(order[0]).isEmpty()
    stored_df = response_store.get_response_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(stored_df.select("model", "example_id", "response")) == [
        ("b", 1, ""),
        ("tuned", 1, "latest"),
        ("tuned", 2, "tie, higher id"),
    ]


def test_load_days_overwrites_only_affected_partitions(spark, tmp_path):
    def load_events(*days_and_labels):
        events = [
            event(n, label, "x" * 20, received_at=NOON + timedelta(days=day))
            for n, (day, label) in enumerate(days_and_labels)
        ]
        daily_examples.load_days(
            create_df(spark, "security_events", events), str(tmp_path)
        )

    load_events((0, "benign"), (1, "benign"), (2, "benign"))
    original_files = set((tmp_path / "received_day=2025-03-04").iterdir())
    for _ in range(2):
        load_events((1, "malicious"), (1, "malicious"), (2, "withdrawn"), (3, "benign"))
        assert collect_sorted_rows(
            daily_examples.daily_totals(spark, str(tmp_path))
        ) == [
            (date(2025, 3, 4), "benign", 1, 20),
            (date(2025, 3, 5), "malicious", 2, 40),
            (date(2025, 3, 7), "benign", 1, 20),
        ]
    assert set((tmp_path / "received_day=2025-03-04").iterdir()) == original_files

"""Tests for intermediate storage: checkpoints, scratch tables and the shared directory."""

import time
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from triage_prep import workspace


def test_checkpoints_and_unique_paths_use_configured_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    first, second = (workspace.make_unique_path(spark, "job") for _ in range(2))
    assert first.startswith(f"{shared_dir}/job-") and first != second


def test_scratch_table_cleanup_preserves_other_data(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_entries = set(shared_dir.iterdir())
    with workspace.scratch_tables(spark) as store:
        stored_df = store(spark.range(5))
        assert all(str(shared_dir) in file for file in stored_df.inputFiles())
        checkpointed_df = workspace.checkpoint(stored_df)
    assert set(shared_dir.iterdir()) == original_entries
    assert checkpointed_df.count() == 5


@pytest.mark.parametrize("size", [0, 1000])
@pytest.mark.parametrize("as_table", [False, True])
def test_aggregates_do_not_double_count_when_sort_rereads_input(spark, size, as_table):
    sorted_df = spark.range(size).distinct().orderBy(F.desc("id"))
    aggregates = [F.count_if(F.col("id") >= min_id) for min_id in range(12)]
    with workspace.scratch_tables(spark) as write_scratch_table:
        store = write_scratch_table if as_table else workspace.checkpoint
        stored_df, counts = workspace.store_with_aggregates(
            sorted_df, *aggregates, store=store
        )
        assert stored_df.count() == size
    assert counts == [max(size - min_id, 0) for min_id in range(12)]


def test_aggregates_fall_back_to_stored_rows_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TOTALS_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(
        workspace.Observation, "get", property(lambda _: time.sleep(5) or {})
    )
    assert workspace.store_with_aggregates(spark.range(5), F.count("*"), F.max("id"))[
        1
    ] == [5, 4]


def test_local_session_temp_directory_is_removed_at_exit(monkeypatch):
    checkpoint_dirs, exit_stack = [None], ExitStack()
    monkeypatch.setattr(workspace.atexit, "register", exit_stack.callback)
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with exit_stack:
        shared_dir = Path(
            workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
        )
        (shared_dir / "checkpoint").touch()
    assert not shared_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_directory_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

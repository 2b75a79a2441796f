"""Manage the shared directory for checkpoints and intermediate files.

Intermediate results must survive executor loss, so they are written to the directory configured
in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from triage_prep import filesystem
from triage_prep.sinks.files import write_table

# Materializes a DataFrame in the shared directory and returns one backed by the stored data.
Store = Callable[[DataFrame], DataFrame]

# Timeout for observed metrics. They arrive as a listener event, which Spark may drop under load.
TOTALS_WAIT_SECONDS = 30


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="triage-prep-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def store_with_aggregates(
    rows: DataFrame, *aggregates: Column, store: Store = checkpoint
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect ``aggregates`` as observed metrics to avoid a second pass."""
    observation, metrics = Observation(), {}
    stored = store(
        rows.observe(
            observation, *[agg.alias(str(i)) for i, agg in enumerate(aggregates)]
        )
    )
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(TOTALS_WAIT_SECONDS)
    return stored, list(metrics.values() or stored.agg(*aggregates).first())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes temporary tables to the shared directory, deleted on context exit.

    Use this instead of ``checkpoint`` for iterative self-joins. A checkpoint inherits its plan's
    size estimate and joins multiply estimates, so after a dozen iterations the estimates have
    millions of digits and planning takes longer than execution. A table reports its actual size.
    """
    with filesystem.staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        yield lambda df: write_table(df, f"{staging_dir}/{uuid.uuid4().hex}")

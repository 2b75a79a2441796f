"""Maintain a table of the latest response per model and example."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.operators.scoring import (
    PAIR_KEYS,
    RECENCY_COLUMNS,
    answered,
    get_latest_attempts,
)
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.workspace import checkpoint

TABLE_SCHEMA = """
    model string, example_id bigint, response_id bigint, created_at timestamp_ntz, response string
"""


def get_response_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of latest responses at ``table_dir``."""
    return KeyedTable(spark, table_dir, TABLE_SCHEMA, PAIR_KEYS)


def filter_newer_attempts(
    attempts: DataFrame, table: KeyedTable, version: int
) -> DataFrame:
    """Return the attempts that have a new key or are newer than the row stored before ``version``.

    ``attempts`` must have one row per (model, example) key. The added ``replaces`` column holds
    the stored row being replaced, or null for a new key.
    """
    stored = table.lookup(attempts.select(*PAIR_KEYS), before=version)
    existing_rows = stored.select(
        *PAIR_KEYS, F.struct(*stored.columns).alias("replaces")
    )
    is_newer = F.struct(*RECENCY_COLUMNS) > F.struct(
        *[f"replaces.{name}" for name in RECENCY_COLUMNS]
    )
    return attempts.join(existing_rows, list(PAIR_KEYS), "left").where(
        F.col("replaces").isNull() | is_newer
    )


def merge_responses(batch: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a batch of logged responses into the table, and return the inserted or updated rows.

    A response replaces the stored one only if it is newer, so batches may arrive late, out of
    order or more than once.
    """
    table = get_response_table(batch.sparkSession, table_dir)
    latest_attempts = checkpoint(get_latest_attempts(answered(batch), "response"))
    version = table.next_version()
    return table.upsert(filter_newer_attempts(latest_attempts, table, version), version)

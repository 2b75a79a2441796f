"""Maintain running counts of usable events per event-time hour and label.

Lateness is computed from each event's timestamp and arrival time rather than from a watermark. A
watermark would make the counts depend on micro-batch boundaries, and one device whose clock runs
ahead would advance it past the events of all other devices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage_prep import filesystem
from triage_prep.functions.times import hour_start
from triage_prep.operators.cleaning import filter_usable_events
from triage_prep.schemas import EVENT_SCHEMA, LABEL
from triage_prep.sinks.files import run_concurrently, write_table
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.sources.tables import create_local_df
from triage_prep.streaming.common import deduplicate_stream, start_foreach_batch
from triage_prep.workspace import checkpoint

LATE_AFTER_HOURS = 1
REJECT_AFTER_HOURS = 24

_KEY_COLUMNS = ("hour_start", LABEL)
_COUNT_COLUMNS = ("events", "late_events")


def start(
    events: DataFrame,
    job_dir: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start counting each event once; ``forget_after`` is the state TTL for ``deduplicate_stream``."""
    reject_reason = F.when(F.col("timestamp").isNull(), "no_timestamp").when(
        _arrival_delay_exceeds(REJECT_AFTER_HOURS), "too_late"
    )
    # Only the few rejected events are shuffled with all their columns.
    projected = filter_usable_events(events).select(
        "event_id",
        hour_start(F.col("timestamp")).alias("hour_start"),
        LABEL,
        _arrival_delay_exceeds(LATE_AFTER_HOURS).alias("is_late"),
        F.when(
            reject_reason.isNotNull(), F.struct("*", reject_reason.alias("reason"))
        ).alias("set_aside"),
    )
    return start_foreach_batch(
        deduplicate_stream(projected, "event_id", forget_after),
        job_dir,
        _process_batch,
        every,
    )


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the event counts per hour and label, including how many arrived over an hour late."""
    return _counts_table(spark, job_dir).read()


def read_rejected_events(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the usable events that were excluded from the counts, each with its ``reason``."""
    rejected_dir = f"{job_dir}/set_aside"
    schema = f"{EVENT_SCHEMA}, reason string"
    if not filesystem.exists(spark, rejected_dir):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(rejected_dir, recursiveFileLookup=True)


def _arrival_delay_exceeds(hours: int) -> Column:
    return F.col("received_at") > F.timestamp_add(
        "HOUR", F.lit(hours), F.col("timestamp")
    )


def _counts_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    schema = (
        f"hour_start timestamp_ntz, {LABEL} string, events bigint, late_events bigint"
    )
    return KeyedTable(spark, f"{job_dir}/counts", schema, _KEY_COLUMNS)


def _process_batch(batch: DataFrame, batch_id: int, job_dir: str) -> None:
    spark = batch.sparkSession
    new_events = checkpoint(batch)
    is_accepted = F.col("set_aside").isNull()

    def upsert_counts() -> None:
        table = _counts_table(spark, job_dir)
        accepted_events = new_events.where(is_accepted)
        increments = accepted_events.select(
            *_KEY_COLUMNS,
            F.lit(1).alias("events"),
            F.col("is_late").cast("int").alias("late_events"),
        )
        previous_counts = table.lookup(
            accepted_events.select(*_KEY_COLUMNS), before=batch_id
        )
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        table.upsert(
            previous_counts.unionByName(increments).groupBy(*_KEY_COLUMNS).agg(*sums),
            batch_id,
        )

    def write_rejected_events() -> None:
        rejected_events = new_events.where(~is_accepted).select("set_aside.*")
        write_table(rejected_events, f"{job_dir}/set_aside/{batch_id:010d}")

    run_concurrently(spark, upsert_counts, write_rejected_events)

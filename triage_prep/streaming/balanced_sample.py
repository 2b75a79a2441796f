"""Maintain a class-balanced reservoir sample of all events seen so far.

Every incoming row gets a random priority, and the sample keeps the lowest-priority rows of each
class. This gives a uniform sample of the whole stream at any time. The only state is the sample
and the row count per class, so neither batch cost nor state size grows with the stream's history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage_prep.functions.hashing import fingerprint
from triage_prep.operators import sampling
from triage_prep.operators.cleaning import filter_usable_events
from triage_prep.operators.examples import TARGET_PER_CLASS, class_seed
from triage_prep.operators.tickets import COPY_NO, PRIORITY, sample_candidates
from triage_prep.schemas import EVENT_SCHEMA, LABEL
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.streaming.common import start_foreach_batch

_KEY = "event_key"
_SEEN_IN_CLASS = "seen_in_class"


class QuotaRaised(ValueError):
    """Raised when increasing the size of an existing sample would make it non-uniform."""


def start(
    events: DataFrame,
    job_dir: str,
    every: str | None = None,
    per_class: int = TARGET_PER_CLASS,
) -> StreamingQuery:
    """Start sampling ``per_class`` usable events of each class into ``job_dir/sample``.

    A restart may lower ``per_class``. Increasing it fails once events have been discarded: they
    can't be recovered, so the larger sample would be biased towards later events.
    """
    class_counts = (
        _sample_table(events.sparkSession, job_dir)
        .read()
        .groupBy(LABEL, _SEEN_IN_CLASS)
        .count()
    )
    for label, seen_count, sampled_count in class_counts.collect():
        if sampled_count < min(seen_count, per_class):
            raise QuotaRaised(
                f"only {sampled_count} of {seen_count} {label} events were kept; start a new job"
            )
    return start_foreach_batch(
        filter_usable_events(events), job_dir, partial(_process_batch, per_class), every
    )


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the sampled events with all their event columns."""
    return _sample_table(spark, job_dir).read().drop(COPY_NO, PRIORITY, _SEEN_IN_CLASS)


def _sample_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    schema = (
        f"{EVENT_SCHEMA}, {COPY_NO} bigint, {PRIORITY} double, {_SEEN_IN_CLASS} bigint"
    )
    return KeyedTable(
        spark, f"{job_dir}/sample", schema, ["event_id", COPY_NO, PRIORITY]
    )


def _process_batch(
    per_class: int, batch: DataFrame, batch_id: int, job_dir: str
) -> None:
    table = _sample_table(batch.sparkSession, job_dir)
    key = fingerprint(batch.schema.fields)
    batch = batch.withColumn(_KEY, key)
    previous_sample = table.read(before=batch_id).withColumn(_KEY, key)
    partial_counts = (
        previous_sample.select(LABEL, _SEEN_IN_CLASS)
        .distinct()
        .union(batch.select(LABEL, F.lit(1)))
    )
    class_sizes = dict(partial_counts.groupBy(LABEL).sum(_SEEN_IN_CLASS).collect())
    sample_sizes = sampling.resolve_sample_sizes(per_class, class_sizes)
    strata = sampling.Strata.named(LABEL, class_sizes, sample_sizes)

    # Include the batch id in the seed so that a duplicate in a later batch is sampled independently.
    seed = F.xxhash64(class_seed(), F.lit(batch_id))
    new_candidates = sample_candidates(
        batch.select(_KEY, LABEL), _KEY, seed, strata.high
    )
    candidates = new_candidates.unionByName(
        previous_sample.select(*new_candidates.columns)
    )
    selected = sampling.select_bottom_k(candidates, strata)
    events = batch.unionByName(previous_sample.select(*batch.columns))
    sample = sampling.fetch_sampled_rows(
        events, _KEY, candidates, selected, sum(sample_sizes.values())
    )
    table.replace(sample.withColumn(_SEEN_IN_CLASS, strata.size), batch_id)

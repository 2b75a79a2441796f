"""Standalone jobs for the main job's randomised steps: balancing, splitting and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.operators import examples
from triage_prep.operators.cleaning import (
    clean,
    filter_usable_events,
    with_clean_message,
)
from triage_prep.operators.length_sample import sample_events
from triage_prep.schemas import EXAMPLE_FIELDS, LABEL
from triage_prep.sinks.files import write_csv, write_json_lines
from triage_prep.sources.events import read_events
from triage_prep.sources.tables import create_local_df
from triage_prep.workspace import checkpoint, make_unique_path


def sample_balanced_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample at most 50,000 usable events per class, the same events that the main job renders."""
    usable = filter_usable_events(read_events(spark, data_dir)).select(
        "event_id", LABEL
    )
    return examples.downsample_classes(usable, "event_id").select(*usable.columns)


def balance_to_smallest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the usable events in each class to the size of the smallest class."""
    usable = filter_usable_events(read_events(spark, data_dir)).select(
        "event_id", LABEL
    )
    return examples.downsample_classes(
        usable, "event_id", examples.smallest_class
    ).select(*usable.columns)


def assign_stable_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split usable events deterministically by content key, so duplicates share a split."""
    usable = filter_usable_events(read_events(spark, data_dir))
    keyed = usable.select(
        "event_id", LABEL, examples.content_key(usable).alias("content_key")
    )
    return keyed.withColumn("split", examples.assign_split("content_key"))


def message_length_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV report of cleaned message lengths for a 1% random sample of usable events."""
    sampled_events = sample_events(clean(read_events(spark, data_dir)), "event_id")
    sample = checkpoint(sampled_events.hint("rebalance"))
    write_csv(
        sample.drop("event_id"), output or make_unique_path(spark, "message-lengths")
    )
    return sample


def sample_instruction_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write twenty rendered examples, sampled round-robin across classes, to one report file."""
    usable = filter_usable_events(read_events(spark, data_dir))
    # Rank only the IDs. Filtering on the few selected IDs lets the second scan skip most files.
    ranked_rows = (
        examples.showcase(usable.select("event_id", LABEL), "event_id")
        .drop(LABEL)
        .collect()
    )
    events = usable.where(
        F.col("event_id").isin([row["event_id"] for row in ranked_rows])
    )
    sample_numbers = F.broadcast(
        create_local_df(spark, ranked_rows, "sample_no int, event_id bigint")
    )
    sampled_events = events.dropDuplicates(["event_id"]).join(
        sample_numbers, "event_id"
    )
    ordered = sampled_events.coalesce(1).sortWithinPartitions("sample_no")
    rendered = examples.with_example_columns(with_clean_message(ordered))
    sample = checkpoint(
        rendered.select("sample_no", "event_id", LABEL, *EXAMPLE_FIELDS)
    )
    write_json_lines(
        sample.select(*EXAMPLE_FIELDS, LABEL),
        output or make_unique_path(spark, "samples"),
    )
    return sample

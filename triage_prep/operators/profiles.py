"""Data profiles of conformed events, each computed in a single scan."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import explode_rows
from triage_prep.operators.cleaning import (
    OUTCOMES,
    clean,
    cleaning_outcome,
    filter_usable_events,
)
from triage_prep.operators.distributions import (
    count_by_value,
    histogram,
    label_dependence,
)
from triage_prep.operators.examples import TARGET_PER_CLASS
from triage_prep.schemas import LABEL, LABELS, MESSAGE, MESSAGE_LENGTH, UNKNOWN
from triage_prep.workspace import checkpoint

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**16 HyperLogLog registers per distinct count, for a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16

CATEGORY_FIELDS = (
    "message_type",
    "vendor_name",
    "product_name",
    "severity",
    "action",
    "lifecycle_stage",
)
SCORE_FIELDS = ("label_confidence", "suspicion_score")


def class_sizes(events: DataFrame) -> DataFrame:
    """Return a single row of usable event counts, with one column named after each class."""
    return filter_usable_events(events).agg(*count_by_value(LABEL, LABELS))


def label_shares(events: DataFrame, per_class: int = TARGET_PER_CLASS) -> DataFrame:
    """Compute each label's count and share before and after balancing to ``per_class``."""
    before = {label: F.col(label) for label in LABELS}
    after = {label: F.least(size, F.lit(per_class)) for label, size in before.items()}
    rows = [
        {
            LABEL: label,
            "count_before": before[label],
            "count_after": after[label],
            "share_before": F.try_divide(before[label], reduce(add, before.values())),
            "share_after": F.try_divide(after[label], reduce(add, after.values())),
        }
        for label in LABELS
    ]
    return (
        class_sizes(events).select(explode_rows(rows)).where(F.col("count_before") > 0)
    )


def count_cleaning_outcomes(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's events by cleaning outcome; a null in ``by`` counts as ``unknown``."""
    group_cols = [F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in by]
    return (
        events.withColumn("outcome", cleaning_outcome())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("events"), *count_by_value("outcome", OUTCOMES))
    )


def length_histogram(events: DataFrame) -> DataFrame:
    """Compute an equal-width histogram of cleaned message length over all usable events."""
    counts = checkpoint(clean(events).groupBy(MESSAGE_LENGTH).count())
    return histogram(counts, MESSAGE_LENGTH).withColumnRenamed("rows", "events")


def length_quantiles(
    events: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of cleaned message length, using one mergeable sketch per label."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(MESSAGE_LENGTH, probabilities, QUANTILE_ACCURACY)
    return (
        clean(events)
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("events"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select(
            LABEL, F.explode("quantiles").alias("percent", "length_chars"), "events"
        )
        .select(LABEL, "percent", "events", "length_chars")
    )


def estimate_class_cardinality(events: DataFrame) -> DataFrame:
    """Estimate distinct message, source and destination counts for each class and for ``all``.

    The ``all`` row merges the three per-class sketches instead of scanning the events twice.
    """
    columns_by_metric = {
        "distinct_messages": MESSAGE,
        "distinct_sources": "src_ip",
        "distinct_destinations": "dst_ip",
    }

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS)

    sketches = [
        build_sketch(column).alias(name) for name, column in columns_by_metric.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    return (
        clean(events)
        .groupBy(LABEL)
        .agg(F.count("*").alias("events"), *sketches)
        .withColumn(LABEL, F.explode(F.array(LABEL, F.lit("all"))))
        .groupBy(LABEL)
        .agg(F.sum("events").alias("events"), *estimates)
    )


def label_leakage(events: DataFrame) -> DataFrame:
    """Measure label leakage for each prompt field; scores are binned in steps of 0.1."""
    fields = {name: F.col(name).cast("string") for name in CATEGORY_FIELDS}
    # Serialize as JSON to distinguish ["a", "b"] from ["a, b"].
    fields["matched_rules"] = F.to_json(F.struct("matched_rules"))
    for name in SCORE_FIELDS:
        score = F.col(name).try_cast("double")
        fields[name] = F.when(score.between(0, 1), F.floor(10 * score)).cast("string")
    return label_dependence(filter_usable_events(events), fields)

"""Aggregate events that share a source IP within a time window, without a self-join.

A range join would pair each event of a high-volume gateway with thousands of others, so the counts
come from running sums over time instead. A low-volume source is shuffled once and aggregated in a
single task. Hot sources use a sweep line: each event increments a count on entering the window and
decrements it on leaving. That prefix sum is computed within short time blocks and then across the
block totals, so no single task receives all of a hot source's events.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.columns import explode_rows
from triage_prep.functions.times import epoch_micros
from triage_prep.operators.cleaning import has_min_message_length, normalised_label
from triage_prep.operators.joins import ROWS_PER_SALT, find_hot_keys, join_lookup
from triage_prep.workspace import checkpoint

WINDOW_RADIUS_MICROS = 3_600 * 10**6
BLOCK_MICROS = 10 * 10**6


def correlate_suspicious(events: DataFrame) -> DataFrame:
    """For each usable suspicious event, summarize other events from its source within one hour.

    Returns their count and message types, how many share its type and action, and how many are
    malicious. Duplicate events count once, and a null source or timestamp matches nothing.
    """
    label = normalised_label()
    projected = events.select(
        "event_id",
        "src_ip",
        "message_type",
        "action",
        epoch_micros(F.col("timestamp")).alias("at"),
        label.eqNullSafe("malicious").cast("int").alias("is_malicious"),
        ((label == "suspicious") & has_min_message_length()).alias("asks"),
    )
    source_keys = ["src_ip"]
    attempt_keys = ["src_ip", "message_type", "action"]
    source_metrics = {"related": F.lit(1), "malicious": F.col("is_malicious")}
    attempt_metrics = {"attempts": F.lit(1)}
    regular, skewed = _split_by_source_skew(checkpoint(projected))

    # A single shuffle by source covers both the deduplication and all window functions.
    regular = regular.repartition(*source_keys).distinct()
    regular = _with_window_sums(
        regular, source_keys, {**source_metrics, "askers": F.col("asks").cast("int")}
    )
    near_anchors = regular.where(F.col("askers") > 0).drop("askers")
    regular = checkpoint(_with_window_sums(near_anchors, attempt_keys, attempt_metrics))

    skewed = checkpoint(skewed.distinct())
    anchors = skewed.where("asks")
    anchors = join_lookup(
        anchors,
        compute_window_sums(skewed, source_keys, source_metrics),
        [*source_keys, "at"],
        "left",
    )
    anchors = join_lookup(
        anchors,
        compute_window_sums(skewed, attempt_keys, attempt_metrics),
        [*attempt_keys, "at"],
        "left",
    )

    anchors = anchors.unionByName(regular.where("asks"))
    anchors = anchors.withColumn(
        "period", _time_bucket(F.col("at"), WINDOW_RADIUS_MICROS)
    )
    neighbours = skewed.union(
        regular.where(F.col("related") > 1).select(*skewed.columns)
    )
    anchors = join_lookup(
        anchors,
        _collect_adjacent_period_types(neighbours),
        ["src_ip", "period"],
        "left",
    )

    def is_related(type_stats: Column) -> Column:
        event_time = F.col("at")
        same_type = type_stats["message_type"].eqNullSafe(F.col("message_type"))
        includes_self = same_type & event_time.between(
            type_stats["first"], type_stats["last"]
        )
        in_window = event_time.between(
            type_stats["first"] - WINDOW_RADIUS_MICROS,
            type_stats["last"] + WINDOW_RADIUS_MICROS,
        )
        return in_window & (type_stats["events"] > includes_self.cast("int"))

    related_types = F.sort_array(
        F.array_distinct(F.filter("types", is_related)["message_type"])
    )
    return anchors.select(
        "event_id",
        F.coalesce(F.col("related") - 1, F.lit(0)).alias("related_events"),
        F.coalesce(related_types, F.array()).alias("related_types"),
        F.coalesce(F.col("attempts") - 1, F.lit(0)).alias("repeated_attempts"),
        F.coalesce("malicious", F.lit(0)).alias("related_malicious"),
    )


def compute_window_sums(
    events: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Sum ``metrics`` by ``keys`` over the window around each anchor (``asks``) event's ``at``."""

    def make_delta(offset: int, sign: int, is_anchor: Column | bool) -> dict:
        signed_metrics = {name: sign * metric for name, metric in metrics.items()}
        return {"at": F.col("at") + offset, "asks": is_anchor, **signed_metrics}

    boundary_deltas = [
        make_delta(-WINDOW_RADIUS_MICROS, 1, False),
        make_delta(WINDOW_RADIUS_MICROS + 1, -1, False),
    ]
    valid = events.dropna(subset=[*keys, "at"])
    sweep_points = valid.select(*keys, explode_rows(boundary_deltas))
    sweep_points = sweep_points.union(
        valid.where("asks").select(*keys, explode_rows([make_delta(0, 0, True)]))
    )
    aggregates = [
        F.bool_or("asks").alias("asks"),
        *[F.sum(name).alias(name) for name in metrics],
    ]
    deltas = sweep_points.groupBy(*keys, "at").agg(*aggregates)
    deltas = deltas.withColumn("block", _time_bucket(F.col("at"), BLOCK_MICROS))

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = deltas.groupBy(*keys, "block").agg(*aggregates)
    block_offsets = block_totals.withColumns(
        {name: F.sum(name).over(preceding_blocks) for name in metrics}
    )
    # Each block's starting offset is added as a row with a null timestamp, which sorts first.
    offset_rows = block_offsets.where("asks").drop("asks")
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    running_sums = deltas.unionByName(
        offset_rows, allowMissingColumns=True
    ).withColumns({name: F.sum(name).over(block_window) for name in metrics})
    return running_sums.where("asks").select(*keys, "at", *metrics)


def _split_by_source_skew(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into those whose source fits in a single task and those from hot sources.

    Events with a null source or timestamp are kept only if they are anchors (``asks``). Their
    number is unbounded, so they are grouped with the hot sources.
    """
    hot_keys = checkpoint(find_hot_keys(events, ["src_ip"], ROWS_PER_SALT))
    is_valid = F.col("src_ip").isNotNull() & F.col("at").isNotNull()
    flagged = events.where(is_valid | F.col("asks")).join(
        F.broadcast(hot_keys), "src_ip", "left"
    )
    is_regular = is_valid & F.col("key_rows").isNull()
    return flagged.where(is_regular).drop("key_rows"), flagged.where(~is_regular).drop(
        "key_rows"
    )


def _with_window_sums(
    events: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Add the sums of ``metrics`` over each event's time window, or nulls if any key is null."""
    time_window = Window.partitionBy(*keys).orderBy("at")
    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    through_end = time_window.rangeBetween(
        Window.unboundedPreceding, WINDOW_RADIUS_MICROS
    )
    before_start = time_window.rangeBetween(
        Window.unboundedPreceding, -WINDOW_RADIUS_MICROS - 1
    )
    has_keys = reduce(and_, [F.col(key).isNotNull() for key in keys])

    def sum_over_window(metric: Column) -> Column:
        preceding_sum = F.coalesce(F.sum(metric).over(before_start), F.lit(0))
        return F.when(has_keys, F.sum(metric).over(through_end) - preceding_sum)

    return events.withColumns(
        {name: sum_over_window(metric) for name, metric in metrics.items()}
    )


def _collect_adjacent_period_types(events: DataFrame) -> DataFrame:
    """Per source, collect the message types in and adjacent to each period with an anchor event.

    Each entry holds a type's event count and first and last timestamp in one period. A period is
    one window radius long, so a window containing any of these events contains the first or last.
    """
    period = _time_bucket(F.col("at"), WINDOW_RADIUS_MICROS)
    has_anchor = F.bool_or("asks").alias("asks")
    valid = events.dropna(subset=["src_ip", "at"]).withColumn("period", period)
    per_type = valid.groupBy("src_ip", "period", "message_type").agg(
        has_anchor,
        F.count("*").alias("events"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    type_stats = F.struct("message_type", "events", "first", "last")
    type_stats_list = F.collect_list(
        F.when(F.col("message_type").isNotNull(), type_stats)
    ).alias("types")
    per_period = (
        per_type.repartition("src_ip")
        .groupBy("src_ip", "period")
        .agg(has_anchor, type_stats_list)
    )
    adjacent_periods = (
        Window.partitionBy("src_ip").orderBy("period").rangeBetween(-1, 1)
    )
    adjacent_types = per_period.withColumn(
        "types", F.flatten(F.collect_list("types").over(adjacent_periods))
    )
    return adjacent_types.where("asks").drop("asks")


def _time_bucket(at: Column, bucket_size: int) -> Column:
    return F.call_function("div", at - F.pmod(at, bucket_size), F.lit(bucket_size))

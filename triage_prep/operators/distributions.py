"""Histograms, frequent values and the dependence of labels on fields."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.columns import explode_rows
from triage_prep.operators.joins import join_lookup
from triage_prep.schemas import LABEL, LABELS

HISTOGRAM_BINS = 50


def count_by_value(column: str, values: Sequence[str]) -> list[Column]:
    """Return one aggregate per value, aliased to that value, that counts the matching rows."""
    return [F.count_if(F.col(column) == value).alias(value) for value in values]


def histogram(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of an integer column per group, including empty bins.

    ``counts`` holds the ``count`` of each value; it is read twice, so it should be materialized.
    The result has ``bin``, ``bin_start``, ``bin_end`` and ``rows``. Bins span the minimum to the
    maximum, and the last bin includes its upper edge. If all values are equal, the range extends
    0.5 to either side.
    """
    min_value = F.col("extremes.low")
    max_value = F.col("extremes.high")
    bounds = counts.groupBy(*by).agg(
        F.struct(F.min(value_col).alias("low"), F.max(value_col).alias("high")).alias(
            "extremes"
        )
    )
    if by:
        with_bounds = join_lookup(counts, bounds, by)
    else:
        with_bounds = counts.withColumn("extremes", bounds.scalar())

    # Use integer division so rounding error can't put a value on a bin edge in the previous bin.
    scaled = (F.col(value_col).cast("bigint") - min_value) * num_bins
    position = F.least(
        F.lit(num_bins - 1), F.call_function("div", scaled, max_value - min_value)
    )
    bin_index = (
        F.when(min_value == max_value, num_bins // 2).otherwise(position).cast("int")
    )
    bin_counts = with_bounds.groupBy(*by, "extremes", bin_index.alias("bin")).agg(
        F.sum("count").alias("rows")
    )
    count_maps = bin_counts.groupBy(*by, "extremes").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("heights")
    )

    start = F.when(min_value == max_value, min_value - 0.5).otherwise(min_value)
    span = F.when(min_value == max_value, 1.0).otherwise(max_value - min_value)
    return count_maps.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    ).select(
        *by,
        "bin",
        (start + F.col("bin") * span / num_bins).alias("bin_start"),
        (start + (F.col("bin") + 1) * span / num_bins).alias("bin_end"),
        F.coalesce(F.try_element_at("heights", "bin"), F.lit(0)).alias("rows"),
    )


def frequent_values(
    events: DataFrame, fields: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return exactly the values in at least ``min_share`` of a class's rows, with exact counts.

    Counting every value would shuffle nearly all messages. Instead, a first scan builds a small
    Misra-Gries summary per class and field, which has no false negatives, and a second scan counts
    only the candidates in these summaries.
    """
    in_class = {label: F.col(LABEL) == label for label in LABELS}
    hashes = events.select(
        *[
            F.when(in_class[label], F.xxhash64(column)).alias(f"{name}_{label}")
            for name, column in fields.items()
            for label in LABELS
        ]
    )
    # Other classes' rows form one null item that occupies a counter; halve the support to allow it.
    summaries = (
        hashes.freqItems(hashes.columns, min_share / 2).toDF(*hashes.columns).first()
    )

    def get_candidate_value(name: str) -> Column:
        value = F.col(fields[name])
        in_summary = [
            in_class[label] & F.xxhash64(value).isin(summaries[f"{name}_{label}"])
            for label in LABELS
        ]
        return F.when(reduce(or_, in_summary), value)

    counts = (
        events.select(
            LABEL,
            explode_rows(
                {"field": name, "value": get_candidate_value(name)} for name in fields
            ),
        )
        .groupBy(LABEL, "field", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "share",
            F.col("rows") / F.sum("rows").over(Window.partitionBy(LABEL, "field")),
        )
    )
    return counts.where(
        F.col("value").isNotNull() & (F.col("share") >= min_share)
    ).drop("share")


def label_dependence(events: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Measure how well each string field predicts the label; null counts as a value.

    ``information_bits`` is the mutual information of value and label. ``majority_accuracy`` is the
    accuracy of always predicting each value's most common label.
    """
    per_value = (
        events.select(
            LABEL,
            explode_rows({"field": name, "value": v} for name, v in fields.items()),
        )
        .groupBy("field", "value")
        .agg(*count_by_value(LABEL, LABELS))
    )
    counts = [F.col(label) for label in LABELS]
    totals = [F.sum(count) for count in counts]
    total_events = reduce(add, totals)
    entropy_reduction = _total_entropy_bits(totals) - F.sum(_total_entropy_bits(counts))
    return per_value.groupBy("field").agg(
        F.count("*").alias("distinct_values"),
        F.greatest(entropy_reduction / total_events, F.lit(0.0)).alias(
            "information_bits"
        ),
        (F.sum(F.greatest(*counts)) / total_events).alias("majority_accuracy"),
    )


def _total_entropy_bits(counts: Sequence[Column]) -> Column:
    """Return the entropy of the label distribution multiplied by the total count."""
    total = reduce(add, counts)
    return reduce(
        add, [F.when(n > 0, n * F.log2(total / n)).otherwise(0.0) for n in counts]
    )

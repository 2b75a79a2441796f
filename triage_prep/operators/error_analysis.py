"""Model error analysis: accuracy by slice, fine-tuning gains and expected production errors."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import explode_rows
from triage_prep.functions.text import extract_field_value
from triage_prep.operators import scoring
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.operators.profiles import class_sizes
from triage_prep.schemas import LABELS
from triage_prep.workspace import checkpoint

SLICE_CAPTIONS = ("Vendor", "Message type", "Lifecycle stage")


def accuracy_by_field(
    responses: DataFrame,
    examples: DataFrame,
    field_names: Sequence[str] = SLICE_CAPTIONS,
) -> DataFrame:
    """Compute each model's accuracy per value of each of ``field_names`` in the example inputs."""
    # Extract the values before the join to avoid shuffling the full inputs.
    values = F.array(
        *[extract_field_value(F.col("input"), field_name) for field_name in field_names]
    )
    projected = examples.select("example_id", "actual", values.alias("values"))
    slices = explode_rows(
        {"field": name, "value": F.col("values")[index]}
        for index, name in enumerate(field_names)
    )
    sliced = scoring.score(responses, projected).select("*", slices)
    return scoring.accuracy(sliced, ["model", "field", "value"]).drop("unparsed")


def missed_threats(responses: DataFrame, examples: DataFrame) -> DataFrame:
    """Return malicious examples predicted benign by any model; ``missed_by`` lists those models."""
    missed_by = F.collect_list(F.when(F.col("predicted") == "benign", F.col("model")))
    predicted_benign = (
        scoring.get_latest_predictions(responses)
        .groupBy("example_id")
        .agg(
            F.count("*").alias("models_scored"),
            F.sort_array(missed_by).alias("missed_by"),
        )
        .where(F.size("missed_by") > 0)
    )
    threats = examples.where(F.col("actual") == "malicious")
    return threats.select("example_id", "input").join(predicted_benign, "example_id")


def side_by_side(
    responses: DataFrame, examples: DataFrame, tuned_models: DataFrame
) -> DataFrame:
    """Pair each tuned ``model``'s prediction and response with those of its ``base_model``."""
    ground_truth = examples.select("example_id", "actual")
    scored = checkpoint(
        scoring.score(responses, ground_truth, "response").drop(
            *scoring.RECENCY_COLUMNS
        )
    )
    base_predictions = scored.select(
        "example_id",
        *[F.col(c).alias(f"base_{c}") for c in ("model", "predicted", "response")],
    )
    tuned_predictions = join_lookup(
        scored, tuned_models, ["model"], lookup_bytes=compute_size_bytes(tuned_models)
    )
    return tuned_predictions.join(base_predictions, ["example_id", "base_model"])


def tuning_gains(pairs: DataFrame, tuned_models: DataFrame) -> DataFrame:
    """Per tuned model, count the ``side_by_side`` pairs by which of the two models was correct."""
    tuned_correct = scoring.is_correct()
    base_correct = F.col("base_predicted") == F.col("actual")
    outcome_counts = pairs.groupBy("model").agg(
        F.count("*").alias("paired"),
        F.count_if(tuned_correct & base_correct).alias("both_right"),
        F.count_if(tuned_correct & ~base_correct).alias("only_tuned"),
        F.count_if(~tuned_correct & base_correct).alias("only_base"),
        F.count_if(~tuned_correct & ~base_correct).alias("neither"),
    )
    gain = F.try_divide(F.col("only_tuned") - F.col("only_base"), F.col("paired"))
    return (
        tuned_models.join(outcome_counts, "model", "left")
        .fillna(0)
        .withColumn("accuracy_gain", gain)
    )


def reweight_by_label_distribution(scored: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate each model's accuracy, false alarms and missed threats on the usable ``events``.

    Models that weren't scored on all three classes are excluded.
    """

    def compute_rate(actual: str, *predicted_labels: str) -> Column:
        match_count = reduce(
            add, [scoring.cell(actual, predicted) for predicted in predicted_labels]
        )
        return F.try_divide(match_count, F.count_if(F.col("actual") == actual))

    rates = (
        scored.groupBy("model")
        .agg(
            *[compute_rate(label, label).alias(f"recall_{label}") for label in LABELS],
            compute_rate("benign", "suspicious", "malicious").alias("false_alarm_rate"),
            compute_rate("malicious", "benign").alias("miss_rate"),
        )
        .where(reduce(and_, [F.col(f"recall_{label}").isNotNull() for label in LABELS]))
        .withColumn("live", class_sizes(events).select(F.struct(*LABELS)).scalar())
    )
    class_counts = {label: F.col("live")[label] for label in LABELS}
    expected_correct = reduce(
        add, [class_counts[label] * F.col(f"recall_{label}") for label in LABELS]
    )
    return rates.select(
        "model",
        F.try_divide(expected_correct, reduce(add, class_counts.values())).alias(
            "expected_accuracy"
        ),
        (class_counts["benign"] * F.col("false_alarm_rate")).alias(
            "expected_false_alarms"
        ),
        (class_counts["malicious"] * F.col("miss_rate")).alias("expected_missed"),
    )

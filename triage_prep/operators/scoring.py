"""Join model responses to their examples and compute evaluation metrics."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.answers import UNPARSED, parse_answer_class
from triage_prep.functions.columns import explode_rows
from triage_prep.schemas import LABELS

PAIR_KEYS = ("example_id", "model")

# Sort order of a model's attempts at an example; only the latest is scored.
RECENCY_COLUMNS = ("created_at", "response_id")


def answered(responses: DataFrame) -> DataFrame:
    """Return the responses of successful evaluation calls."""
    return responses.where(
        F.col("example_id").isNotNull() & F.col("response").isNotNull()
    )


def get_latest_attempts(attempts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest attempt per model and example, including ``extra_cols``.

    This uses an aggregate rather than a window, so a skewed pair with many attempts is partially
    aggregated before the shuffle.
    """
    latest = F.max(F.struct(*RECENCY_COLUMNS, *extra_cols)).alias("latest")
    return attempts.groupBy(*PAIR_KEYS).agg(latest).select(*PAIR_KEYS, "latest.*")


def get_latest_predictions(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each model's latest prediction for each example, as ``predicted``."""
    predicted = parse_answer_class(F.col("response"), default=UNPARSED)
    return get_latest_attempts(
        answered(responses).withColumn("predicted", predicted), "predicted", *extra_cols
    )


def score(responses: DataFrame, examples: DataFrame, *extra_cols: str) -> DataFrame:
    """Join the latest predictions to their examples, which have an ``actual`` class."""
    return get_latest_predictions(responses, *extra_cols).join(examples, "example_id")


def is_correct() -> Column:
    """Return whether a scored row's prediction matches its actual class."""
    return F.col("predicted") == F.col("actual")


def accuracy(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``scored``, ``correct``, ``unparsed``, ``accuracy`` and ``extra_aggs`` per group."""
    correct = F.count_if(is_correct())
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("scored"),
        correct.alias("correct"),
        F.count_if(F.col("predicted") == UNPARSED).alias("unparsed"),
        (correct / F.count("*")).alias("accuracy"),
        *extra_aggs,
    )


def scorecard(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``accuracy`` and macro F1 over the three classes; an absent class counts as 0."""
    f1 = [
        F.coalesce(_class_metric_columns(label)["f1"], F.lit(0.0)) for label in LABELS
    ]
    return accuracy(
        scored, group_cols, (reduce(add, f1) / len(LABELS)).alias("macro_f1")
    )


def cell(actual: str, predicted: str) -> Column:
    """Return an aggregate that counts one cell of the confusion matrix."""
    return F.count_if((F.col("actual") == actual) & (F.col("predicted") == predicted))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the scored examples by predicted class, per model and actual class."""
    columns = {**{f"predicted_{label}": label for label in LABELS}, UNPARSED: UNPARSED}
    rows = [
        {
            "actual": actual,
            **{name: cell(actual, predicted) for name, predicted in columns.items()},
        }
        for actual in LABELS
    ]
    return scored.groupBy("model").agg(explode_rows(rows))


def compute_class_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and class; null where the denominator is 0."""
    return scored.groupBy("model").agg(explode_rows(map(_class_metric_columns, LABELS)))


def _class_metric_columns(label: str) -> dict:
    support = F.count_if(F.col("actual") == label)
    predictions = F.count_if(F.col("predicted") == label)
    true_positives = cell(label, label)
    return {
        "label": label,
        "support": support,
        "predictions": predictions,
        "hits": true_positives,
        "precision": F.try_divide(true_positives, predictions),
        "recall": F.try_divide(true_positives, support),
        "f1": F.try_divide(2 * true_positives, support + predictions),
    }


def bootstrap_interval(scored: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each model's accuracy with its percentile bootstrap confidence interval.

    Resampling n predictions with accuracy p gives Binomial(n, p) correct ones, so the interval is
    computed from that distribution without resampling. It is enumerated over twelve standard
    deviations on either side, about 12 * sqrt(n) rows; the mass beyond is below double precision.
    """
    n = F.col("scored")
    correct = F.col("correct")
    k = F.col("k")
    margin = F.when(
        (correct > 0) & (correct < n),
        F.ceil(12 * F.sqrt(correct * (1 - correct / n))) + 12,
    )
    min_k = F.greatest(F.lit(0), correct - margin)
    max_k = F.least(n, correct + margin)
    outcomes = F.when(margin.isNull(), F.array(correct)).otherwise(
        F.sequence(min_k, max_k)
    )

    model_window = Window.partitionBy("model")
    running_window = model_window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    # Log of the probability of k correct predictions relative to that of k - 1.
    log_ratio = F.when(
        margin.isNotNull() & (k > 0), F.log((n - k + 1) / k * correct / (n - correct))
    )
    distribution = (
        accuracy(scored, ["model"])
        .withColumn("k", F.explode(outcomes))
        .withColumn(
            "log_mass", F.sum(F.coalesce(log_ratio, F.lit(0.0))).over(running_window)
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(model_window))
        )
        .withColumn(
            "share_up_to_k",
            F.sum("mass").over(running_window) / F.sum("mass").over(model_window),
        )
    )

    def quantile(level: float) -> Column:
        return F.min(F.when(F.col("share_up_to_k") >= level, k / n))

    tail = (1 - confidence) / 2
    return distribution.groupBy("model", "scored", "accuracy").agg(
        quantile(tail).alias("ci_low"), quantile(1 - tail).alias("ci_high")
    )

"""Train cheap baseline classifiers to benchmark tuned chat models and measure the value of data."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.prompts import (
    EVENT_FIELD_COLUMNS,
    HINT_FIELD_NAMES,
    event_text,
)
from triage_prep.functions.text import remove_field_lines
from triage_prep.operators import cleaning
from triage_prep.operators.classifier import (
    TriageClassifier,
    compute_num_partitions,
    with_features,
)
from triage_prep.operators.sampling import stratified_sample, shortlist
from triage_prep.operators.tickets import PRIORITY
from triage_prep.schemas import HELD_OUT_SPLITS, SPLITS
from triage_prep.sinks.files import run_concurrently, write_table
from triage_prep.sources.events import read_events
from triage_prep.sources.examples import (
    filter_labelled_examples,
    examples_in,
    read_lines,
)
from triage_prep.sources.tables import ensure_min_parallelism
from triage_prep.workspace import checkpoint, make_unique_path

TRAINING_SIZES = (1_000, 10_000, 50_000)
TRAINING_SIZE_SEED = 42
NEW_EVENT_DAYS = 7

# Label confidence is only known after labelling, so it can't be a feature for new events.
LIVE_CAPTIONS = tuple(
    name for name in EVENT_FIELD_COLUMNS if name != "Label confidence"
)


def train_baseline_from_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a classifier on the train split's inputs, save it, and classify the held-out splits."""
    train, held_out = _load_featurised_splits(spark, data_dir)
    classifier = TriageClassifier.fit(train)
    classifier.save(output or make_unique_path(spark, "example-classifier"))
    return classifier.predict(held_out).drop("confidence")


def train_baseline_without_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and predict on the event alone, excluding the fields that leak the label."""
    train, held_out = _load_featurised_splits(spark, data_dir, hidden=HINT_FIELD_NAMES)
    return TriageClassifier.fit(train).predict(held_out).drop("confidence")


def train_baselines_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out examples with models trained on 1,000, 10,000 and 50,000 examples.

    The training sets are nested subsets, so the models differ only in training set size.
    """
    quota = {"train": max(TRAINING_SIZES)}
    seed = TRAINING_SIZE_SEED
    lines = ensure_min_parallelism(read_lines(spark, data_dir, "train"))
    train = shortlist(lines, "example_id", "split", quota, seed, _featurise_examples)
    sampled = checkpoint(
        stratified_sample(
            train, "example_id", "split", ["train"], quota, seed, unique=True
        )
    )
    held_out = checkpoint(
        _featurise_examples(read_lines(spark, data_dir, *HELD_OUT_SPLITS))
    )
    sample_size = sampled.count()

    def fit_and_predict(target_size: int) -> DataFrame:
        subset = sampled
        if target_size < sample_size:
            subset = checkpoint(
                sampled.orderBy(PRIORITY, "example_id").limit(target_size)
            )
        predictions = TriageClassifier.fit(subset).predict(held_out)
        return predictions.select(
            F.lit(target_size).alias("target_size"),
            "example_id",
            F.lit(min(target_size, sample_size)).cast("bigint").alias("train_rows"),
            "actual",
            "predicted",
        )

    results = run_concurrently(
        spark, *[partial(fit_and_predict, size) for size in TRAINING_SIZES]
    )
    return reduce(DataFrame.unionByName, results)


def classify_new_events(
    events: DataFrame, output: str, days: int = NEW_EVENT_DAYS
) -> DataFrame:
    """Train on earlier labelled events; write the model and predictions for the last ``days``."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.max("received_at"))
    texts = cleaning.with_clean_message(
        events.where(cleaning.has_min_message_length())
    ).select(
        "event_id",
        F.when(cleaning.has_known_label(), cleaning.normalised_label()).alias("actual"),
        (F.col("received_at") > events.agg(cutoff).scalar()).alias("is_new"),
        event_text(LIVE_CAPTIONS).alias("input"),
    )
    new_or_labelled = texts.where(F.col("is_new") | F.col("actual").isNotNull())
    num_partitions = compute_num_partitions(
        events.count(), events.sparkSession.sparkContext.defaultParallelism
    )
    featurised = checkpoint(
        with_features(
            new_or_labelled.distinct().repartition(num_partitions, "event_id")
        )
    )

    classifier = TriageClassifier.fit(featurised.where(~F.col("is_new")))
    classifier.save(f"{output}/model")
    predictions = classifier.predict(featurised.where("is_new").drop("is_new"))
    return write_table(predictions, f"{output}/predictions")


def train_baseline_for_new_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier labelled events, and classify the last week's events, labelled or not."""
    events = read_events(spark, data_dir)
    return classify_new_events(
        events, output or make_unique_path(spark, "event-classifier")
    )


def _featurise_examples(lines: DataFrame, hidden: Sequence[str] = ()) -> DataFrame:
    """Featurise the labelled examples, excluding the ``hidden`` fields from their input."""
    examples = filter_labelled_examples(examples_in(lines)).select(
        "example_id", "split", "actual", "input"
    )
    if hidden:
        examples = examples.withColumn(
            "input", remove_field_lines(F.col("input"), hidden)
        )
    return with_features(examples)


def _load_featurised_splits(
    spark: SparkSession, data_dir: str, hidden: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    featurised = checkpoint(
        _featurise_examples(
            ensure_min_parallelism(read_lines(spark, data_dir, *SPLITS)), hidden
        )
    )
    is_train = F.col("split") == "train"
    return featurised.where(is_train), featurised.where(~is_train)

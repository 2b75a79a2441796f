"""Build class-balanced instruction examples from cleaned events and assign them to splits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.answers import answer_for
from triage_prep.functions.columns import map_lookup
from triage_prep.functions.hashing import content_digest, random_fraction, random_long
from triage_prep.functions.prompts import INSTRUCTION, event_text
from triage_prep.operators.sampling import Quota, stratified_sample
from triage_prep.schemas import EVENT_COLUMNS, LABEL, LABELS

# Default dataset configuration: size, seeds, split boundaries and sampling.
TARGET_PER_CLASS = 50_000
CLASS_SEEDS = {"benign": 42, "suspicious": 43, "malicious": 44}
SPLIT_SEED = 123
SPLIT_BOUNDS = (0.90, 0.95)
SAMPLE_SEED = 42
SHOWCASE_SIZE = 20

# Up to this rank, Spark applies a window group limit within each task, before the shuffle.
MAX_SHOWCASE_SIZE = 1000


def with_example_columns(cleaned: DataFrame) -> DataFrame:
    """Add ``instruction``, ``input`` and ``output`` to cleaned events."""
    return cleaned.withColumns(
        {
            "instruction": F.lit(INSTRUCTION),
            "input": event_text(),
            "output": answer_for(F.col(LABEL)),
        }
    )


def class_seed(seeds: Mapping[str, int] = CLASS_SEEDS) -> Column:
    """Return the sampling seed for a usable event's class."""
    return map_lookup(F.col(LABEL), seeds)


def smallest_class(sizes: Mapping[str, int]) -> int:
    """Return the quota that downsamples every class to the size of the minority class."""
    return min(sizes.values())


def downsample_classes(
    usable_events: DataFrame,
    key: str,
    per_class: Quota = TARGET_PER_CLASS,
    seeds: Mapping[str, int] = CLASS_SEEDS,
) -> DataFrame:
    """Sample ``per_class`` events from each class; smaller classes are kept in full."""
    return stratified_sample(
        usable_events, key, LABEL, LABELS, per_class, class_seed(seeds)
    )


def assign_split(*key_cols: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Assign train, validation or test deterministically from ``key_cols`` and the seed."""
    random_value = random_fraction("split", seed, *key_cols)
    train_end, validation_end = SPLIT_BOUNDS
    return (
        F.when(random_value < train_end, "train")
        .when(random_value < validation_end, "validation")
        .otherwise("test")
    )


def content_key(events: DataFrame) -> Column:
    """Return a hash of each event's content, ignoring its id, label and arrival time."""
    return content_digest(
        [events.schema[name] for name in EVENT_COLUMNS if name != LABEL]
    )


def showcase(
    df: DataFrame, *key_cols: str, size: int = SHOWCASE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``size`` random rows round-robin across classes, numbered by ``sample_no``.

    Each task emits only its top ``size`` rows per class, so a large class isn't shuffled in full.
    """
    if size > MAX_SHOWCASE_SIZE:
        raise ValueError(
            f"a showcase has at most {MAX_SHOWCASE_SIZE} rows; use balance() for more"
        )
    sort_key = random_long("showcase", seed, *key_cols)
    class_window = Window.partitionBy(LABEL).orderBy(sort_key, *key_cols)
    sample_no = F.row_number().over(Window.orderBy("place", LABEL))
    return (
        df.withColumn("place", F.row_number().over(class_window))
        .where(F.col("place") <= size)
        .orderBy("place", LABEL)
        .limit(size)
        .select(sample_no.alias("sample_no"), *df.columns)
    )

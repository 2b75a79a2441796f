"""Assign random priorities to rows, and find the lowest without shuffling the rest.

A *candidate* is a row's key, its index among that row's duplicates, and a ``priority``. Priorities
are independent and uniform in [0, 1), even among duplicates, and depend only on the seed and the
rows: not on files, partitions or task retries.

Duplicates can only be distinguished by counting them, and counting every key would shuffle the
whole table. Instead, a key's uniform hash ``u`` determines the minimum of its ``c`` priorities,
which is distributed as ``1 - (1 - u) ** (1 / c)``, and the others are uniform above it. A key then
has a priority below ``t`` only if ``u < c * t``: either its hash is low, which is a row-level
check, or it is a *hot key* with many duplicates, which a small sample of the rows detects. For
50,000 candidates out of a trillion rows, about thirty million narrow rows are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.hashing import random_fraction
from triage_prep.operators.joins import prefilter
from triage_prep.workspace import checkpoint, store_with_aggregates

COPIES = "copies"
COPY_NO = "copy_no"
PRIORITY = "priority"

# One task numbers at most about this many copies of a row; more are split across tasks in blocks.
COPY_BLOCK_SIZE = 4096

# A key with a low priority has all of its rows sampled, or this many on average. It is counted in
# full if it is sampled at least MIN_SAMPLE_HITS times, which fails with probability below 1e-10.
EXPECTED_SAMPLE_HITS = 42
MIN_SAMPLE_HITS = 8


def count_copies(df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct row, with partial aggregation before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def expand_copies(counts: DataFrame) -> DataFrame:
    """Explode materialised ``count_copies`` output to one row per copy, with ``copy_no`` from 0.

    Numbering copies with a window would sort all of them in one task.
    """
    copies = F.col(COPIES)
    block_start = F.col("first_copy")
    block_size = F.greatest(F.lit(COPY_BLOCK_SIZE), F.ceil(F.sqrt(copies)))
    single_block = counts.where(copies <= COPY_BLOCK_SIZE).withColumn(
        "first_copy", F.lit(0).cast("bigint")
    )
    multi_block = (
        counts.where(copies > COPY_BLOCK_SIZE)
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, block_size))
        )
        .repartition(
            counts.sparkSession.sparkContext.defaultParallelism,
            *counts.columns,
            block_start
        )
    )
    copy_numbers = F.sequence(
        block_start, F.least(block_start + block_size, copies) - 1
    )
    return single_block.unionByName(multi_block).select(
        *counts.columns, F.explode(copy_numbers).alias(COPY_NO)
    )


def sample_candidates(
    df: DataFrame,
    key: str,
    seed: int | Column,
    below: float | Column = 1.0,
    unique: bool = False,
) -> DataFrame:
    """Materialise the candidates of a narrow table whose priority is at most ``below``.

    Each row is included with that probability. Rows with the same ``key`` must be equal. Keys that
    are known to be ``unique`` need no shuffle.
    """
    key_hash = _uniform_from_key(key, seed)
    if unique:
        prioritised = df.withColumns(
            {COPY_NO: F.lit(0).cast("bigint"), PRIORITY: key_hash}
        )
        return checkpoint(prioritised.where(key_hash <= below))

    # rand() only decides which keys are counted in full; no priority depends on it.
    hash_threshold = F.lit(below) * EXPECTED_SAMPLE_HITS
    has_low_hash = key_hash <= hash_threshold
    has_candidate = _min_priority(key, seed) <= below
    sample_counts = count_copies(df.where(F.rand(0) * key_hash <= hash_threshold))
    is_hot_key = ~has_low_hash & (F.col(COPIES) >= MIN_SAMPLE_HITS)
    candidate_keys = sample_counts.where((has_low_hash & has_candidate) | is_hot_key)
    counts, (has_hot_keys,) = store_with_aggregates(
        candidate_keys, F.bool_or(~has_low_hash)
    )

    if has_hot_keys:
        hot_keys = counts.where(~has_low_hash).select(key)
        hot_key_counts = count_copies(
            prefilter(df.where(~has_low_hash), hot_keys)
        ).where(has_candidate)
        counts = checkpoint(counts.where(has_low_hash).unionByName(hot_key_counts))
    return checkpoint(sample_candidates_from_counts(counts, key, seed, below))


def sample_candidates_from_counts(
    counts: DataFrame, key: str | Column, seed: int | Column, below: float | Column
) -> DataFrame:
    """Expand materialised ``count_copies`` output to candidates with priority at most ``below``."""
    min_priority = F.col(PRIORITY)
    copy_priority = min_priority + (1 - min_priority) * random_fraction(
        "copy", seed, key, COPY_NO
    )
    priority = F.when(F.col(COPY_NO) == 0, min_priority).otherwise(copy_priority)
    copies = expand_copies(counts.withColumn(PRIORITY, _min_priority(key, seed)))
    return (
        copies.withColumn(PRIORITY, priority)
        .where(F.col(PRIORITY) <= below)
        .drop(COPIES)
    )


def _uniform_from_key(key: str | Column, seed: int | Column) -> Column:
    return random_fraction("luck", seed, key)


def _min_priority(key: str | Column, seed: int | Column) -> Column:
    return -F.expm1(F.log1p(-_uniform_from_key(key, seed)) / F.col(COPIES))

"""Draw a 1% random sample of message lengths for the length distribution plot.

Events with the same label and length are interchangeable in that report, so the sample is drawn
from their counts without shuffling events. Sampled rows are mapped back to events only on request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.hashing import random_fraction, random_long
from triage_prep.operators.examples import SAMPLE_SEED
from triage_prep.operators.joins import join_lookup
from triage_prep.operators.sampling import Strata, select_bottom_k
from triage_prep.operators.tickets import (
    COPIES,
    count_copies,
    sample_candidates_from_counts,
)
from triage_prep.schemas import LABEL, LABELS, MESSAGE_LENGTH
from triage_prep.workspace import checkpoint, store_with_aggregates

FRACTION = 0.01

# The candidate pool is sized as the target count times the factor, plus the margin. Sampling fails
# in the extremely unlikely case that the pool is still too small.
_OVERSAMPLE_FACTOR = 4
_OVERSAMPLE_MARGIN = 64

_STRATUM_COLUMNS = [LABEL, MESSAGE_LENGTH]


def count_lengths(cleaned: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return materialized ``copies`` counts per label and length, and the non-zero label totals."""
    per_label = [
        F.sum(F.when(F.col(LABEL) == label, F.col(COPIES))) for label in LABELS
    ]
    counts, totals = store_with_aggregates(
        count_copies(cleaned.select(*_STRATUM_COLUMNS)), *per_label
    )
    return counts, {label: total for label, total in zip(LABELS, totals) if total}


def sample_lengths(counts: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample each counted event with probability ``FRACTION``, returning its label and length."""
    return sample_candidates_from_counts(
        counts, F.struct(*_STRATUM_COLUMNS), seed, FRACTION
    ).select(*_STRATUM_COLUMNS)


def sample_events(cleaned: DataFrame, key: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return the rows of ``sample_lengths``, each with the ``key`` of a random matching event.

    In each (label, length) stratum, a hash filter on the key selects a few times the target count,
    and only these candidates are shuffled and sampled. Duplicates pass or fail the filter together,
    so its pass rate is scaled by the stratum's duplication factor.
    """
    aggregates = F.count("*").alias(COPIES), _estimate_duplication_factor(
        key, seed
    ).alias("clumping")
    counts = checkpoint(cleaned.groupBy(*_STRATUM_COLUMNS).agg(*aggregates))
    target_counts = (
        sample_lengths(counts, seed)
        .groupBy(*_STRATUM_COLUMNS)
        .agg(F.count("*").alias("wanted"))
    )
    oversample_size = F.col("clumping") * (
        _OVERSAMPLE_FACTOR * F.col("wanted") + _OVERSAMPLE_MARGIN
    )
    pool_size = F.least(oversample_size, F.col(COPIES))
    stratum_rates = target_counts.join(counts, _STRATUM_COLUMNS).select(
        *_STRATUM_COLUMNS,
        "wanted",
        pool_size.alias("listed"),
        (pool_size / F.col(COPIES)).alias("share")
    )
    # Make the length non-nullable, or the join's null check would clean each message a second time.
    length = F.coalesce(MESSAGE_LENGTH, F.lit(0)).alias(MESSAGE_LENGTH)
    events = join_lookup(
        cleaned.select(key, LABEL, length), stratum_rates, _STRATUM_COLUMNS
    )
    candidate_pool = events.where(
        random_fraction("shortlist", seed, key) < F.col("share")
    )
    strata = Strata.of(_STRATUM_COLUMNS, F.col("listed"), F.col("wanted"))
    candidates = sample_candidates_from_counts(
        checkpoint(count_copies(candidate_pool)), key, seed, strata.high
    )
    return select_bottom_k(checkpoint(candidates), strata).select(
        key, *_STRATUM_COLUMNS
    )


def _estimate_duplication_factor(key: str, seed: int) -> Column:
    """Return an aggregate that estimates how many rows share the key of an average row.

    Uses an AMS sketch: each key gets a random weight centered on zero, so the expected square of
    the total weight is proportional to the sum of squared key counts (Alon, Matias and Szegedy,
    "The space complexity of approximating the frequency moments", 1996). The result is the mean of
    twelve such estimates.
    """
    hashes = [random_long("clumping", seed + i, key) for i in range(3)]
    weights = [
        F.shiftright(F.shiftleft(h, shift), 48)
        for h in hashes
        for shift in (0, 16, 32, 48)
    ]
    mean_square = sum(F.pow(F.sum(weight), 2) for weight in weights) / len(weights)
    weight_variance = 2**32 / 12
    return F.greatest(mean_square / weight_variance / F.count("*"), F.lit(1))

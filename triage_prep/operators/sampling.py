"""Exact-size, deterministic random sampling from tables of any size.

The ``n`` candidates (see ``operators.tickets``) with the lowest priorities in a stratum are a
uniform sample without replacement, and the stratum's size gives a close estimate of the cutoff
(Meng, "Scalable simple random sampling and stratified sampling", 2013). Priorities well above the
cutoff are rejected, those well below it are accepted immediately, and only the ``16 * sqrt(n)`` or
so in between are ranked by one task. Full rows are fetched only for the selected candidates.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.columns import map_lookup
from triage_prep.functions.hashing import random_fraction
from triage_prep.operators.joins import prefilter, salted_join
from triage_prep.operators.tickets import COPY_NO, PRIORITY, sample_candidates
from triage_prep.workspace import checkpoint, store_with_aggregates

# The cutoff lies more than this many standard deviations from its expected value with probability
# below 1e-13. In that case sampling fails rather than returning too few or too many rows.
MARGIN_STDDEVS = 8

# Up to this many sampled keys, of a few dozen bytes each, are broadcast to fetch their rows.
MAX_BROADCAST_TICKETS = 1_000_000

# Sample size: the same for all strata, per stratum, or computed from the stratum sizes.
Quota = int | Mapping[str, int] | Callable[[Mapping[str, int]], int]


class Strata(NamedTuple):
    """The stratification ``columns``, with each stratum's ``size`` and sample size (``wanted``).

    The stratum's cutoff, its largest selected priority, lies between ``low`` and ``high``.
    """

    columns: Sequence[str]
    size: Column
    wanted: Column
    low: Column
    high: Column

    @classmethod
    def named(
        cls, column: str, sizes: Mapping[str, int], sample_sizes: Mapping[str, int]
    ) -> "Strata":
        """Build a small set of strata identified by their value in one column."""
        size_cols = [
            map_lookup(F.col(column), counts).cast("bigint")
            for counts in (sizes, sample_sizes)
        ]
        return cls.of([column], *size_cols)

    @classmethod
    def of(cls, columns: Sequence[str], size: Column, sample_size: Column) -> "Strata":
        """Build any number of strata from per-row stratum size and sample size expressions."""
        margin = MARGIN_STDDEVS * (F.sqrt(sample_size) + MARGIN_STDDEVS)
        return cls(
            columns,
            size,
            sample_size,
            (sample_size - margin) / size,
            (sample_size + margin) / size,
        )


def stratified_sample(
    rows: DataFrame,
    key: str,
    stratum_col: str,
    strata: Sequence[str] | Mapping[str, int],
    quota: Quota,
    seed: int | Column,
    unique: bool = False,
) -> DataFrame:
    """Sample ``quota`` rows from each of ``strata``, adding ``copy_no`` and ``priority``.

    Rows with the same ``key`` must be exact duplicates, and each is sampled independently.
    Passing the non-empty ``strata`` with their sizes avoids the scan that counts them.
    """
    sizes = (
        strata
        if isinstance(strata, Mapping)
        else _count_by_stratum(rows, stratum_col, strata)
    )
    sample_sizes = resolve_sample_sizes(quota, sizes)
    keys = rows.select(key, stratum_col)
    strata_spec = Strata.named(stratum_col, sizes, sample_sizes)
    candidates = sample_candidates(keys, key, seed, strata_spec.high, unique)
    selected = (
        candidates
        if sample_sizes == sizes
        else select_bottom_k(candidates, strata_spec)
    )
    if len(rows.columns) == len(keys.columns):
        return selected
    return fetch_sampled_rows(
        rows, key, candidates, selected, sum(sample_sizes.values()), unique
    )


def shortlist(
    rows: DataFrame,
    key: str,
    stratum_col: str,
    quotas: Mapping[str, int],
    seed: int,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialise a random subset of ``filter_fn(rows)`` that fills ``quotas``, or else all of it.

    A uniform sample of the subset is a uniform sample of all rows that pass the filter, but the
    expensive filter only runs on about twice as many rows as are sampled. Keys must be unique.
    """
    sizes = _count_by_stratum(rows, stratum_col, quotas)
    random_value = random_fraction("shortlist", seed, key)
    fractions = {name: 2 * (quotas[name] + 1) / size for name, size in sizes.items()}
    count_exprs = [F.count_if(F.col(stratum_col) == name) for name in quotas]
    while True:
        candidates = filter_fn(
            rows.where(random_value < map_lookup(F.col(stratum_col), fractions))
        )
        materialised, counts = store_with_aggregates(candidates, *count_exprs)
        stratum_counts = dict(zip(quotas, counts))
        underfilled = [
            name
            for name, frac in fractions.items()
            if frac < 1 and stratum_counts[name] < quotas[name]
        ]
        if not underfilled:
            return materialised
        fractions |= {name: 8 * fractions[name] for name in underfilled}


def resolve_sample_sizes(quota: Quota, sizes: Mapping[str, int]) -> dict[str, int]:
    """Return each stratum's sample size: its quota, capped at its row count."""
    if callable(quota):
        quota = quota(sizes) if sizes else 0
    quotas = quota if isinstance(quota, Mapping) else dict.fromkeys(sizes, quota)
    if any(sample_size < 0 for sample_size in quotas.values()):
        raise ValueError(f"can't draw a negative number of rows: {quota}")
    return {name: min(quotas[name], size) for name, size in sizes.items()}


def select_bottom_k(candidates: DataFrame, strata: Strata) -> DataFrame:
    """Select each stratum's bottom k by priority from materialised candidates that include them."""
    accepted = candidates.where(F.col(PRIORITY) < strata.low)
    accepted_counts = accepted.groupBy(*strata.columns).agg(F.count("*").alias("sure"))
    waitlist = candidates.where(F.col(PRIORITY).between(strata.low, strata.high))

    stratum_window = Window.partitionBy(*strata.columns)
    rank = F.row_number().over(stratum_window.orderBy(PRIORITY, *candidates.columns))
    remaining = strata.wanted - F.coalesce("sure", F.lit(0))
    is_selected = F.when(
        remaining.between(0, F.count("*").over(stratum_window)), rank <= remaining
    )
    size_error = F.raise_error(
        "the tickets don't fit the strata's sizes; did the rows change?"
    )
    accepted_from_waitlist = (
        waitlist.join(accepted_counts, list(strata.columns), "left")
        .withColumn("wins", is_selected.otherwise(size_error))
        .where("wins")
    )
    return accepted.unionByName(accepted_from_waitlist.select(*candidates.columns))


def fetch_sampled_rows(
    rows: DataFrame,
    key: str,
    candidates: DataFrame,
    selected: DataFrame,
    max_selected: int,
    unique: bool = False,
) -> DataFrame:
    """Return one row of ``rows`` per selected candidate, with its ``copy_no`` and ``priority``.

    Rows with the same ``key`` must be equal, keys must be short, and ``max_selected`` bounds the
    size of ``selected``. The materialised ``candidates`` it came from are at most about twice as
    many. They prefilter the scan, so that it neither waits for the ranking nor recomputes it.
    """
    sampled_keys = selected.select(key, COPY_NO, PRIORITY)
    if max_selected > MAX_BROADCAST_TICKETS:
        sampled_keys = checkpoint(sampled_keys)
        return salted_join(
            sampled_keys,
            prefilter(rows, sampled_keys.select(key)).distinct(),
            [key],
            "inner",
        )
    unique_rows = (
        rows
        if unique
        else rows.join(F.broadcast(candidates), key, "left_semi").distinct()
    )
    return unique_rows.join(F.broadcast(sampled_keys), key)


def _count_by_stratum(
    rows: DataFrame, stratum_col: str, strata: Iterable[str]
) -> dict[str, int]:
    return dict(
        rows.where(F.col(stratum_col).isin(*strata))
        .groupBy(stratum_col)
        .count()
        .collect()
    )

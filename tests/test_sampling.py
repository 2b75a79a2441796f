"""Tests that sampling is exact, uniform and independent of partitioning, even with a hot key."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import sort_rows, is_near_expected_count, collect_sorted_rows
from triage_prep.operators import joins, sampling
from triage_prep.operators.tickets import (
    count_copies,
    sample_candidates,
    sample_candidates_from_counts,
)

HOT_KEY_COPIES = 10_000
STRATA = ["big", "small"]


@pytest.fixture(scope="module")
def rows(spark):
    """Two strata: one of 30,000 rows, a third of them duplicates of key 0, and one of 30 rows."""
    key = F.greatest(F.col("id") - HOT_KEY_COPIES + 1, F.lit(0))
    stratum = F.when(F.col("id") < 30_000, "big").otherwise("small")
    keyed_df = spark.range(30_030).select(key.alias("key"), stratum.alias("stratum"))
    return keyed_df.withColumn(
        "payload", F.concat(F.lit("row "), F.col("key").cast("string"))
    )


@pytest.fixture(scope="module")
def tickets(rows):
    return sample_candidates(rows.drop("payload"), "key", seed=1)


def test_hot_key_copies_are_numbered_contiguously_across_partitions(tickets):
    hot_key_rows = (
        tickets.where("key = 0").select("copy_no", F.spark_partition_id()).collect()
    )
    assert sorted(copy_no for copy_no, _ in hot_key_rows) == list(range(HOT_KEY_COPIES))
    assert len({partition_id for _, partition_id in hot_key_rows}) > 1
    assert tickets.count() == 30_030


@pytest.mark.parametrize("quota", [0, 1, 700, 4321, 29_999, 10**6])
def test_stratified_sample_matches_full_sort_by_priority(rows, tickets, quota):
    sorted_candidates = sorted(
        tickets.collect(), key=lambda candidate: candidate.priority
    )
    expected = [
        tuple(candidate)
        for stratum in STRATA
        for candidate in [row for row in sorted_candidates if row.stratum == stratum][
            :quota
        ]
    ]

    def quota_fn(sizes):
        assert sizes == {"big": 30_000, "small": 30}
        return quota

    strata = [*STRATA, "absent"]
    sample_df = sampling.stratified_sample(
        rows.drop("payload"), "key", "stratum", strata, quota_fn, 1
    )
    assert collect_sorted_rows(sample_df) == sort_rows(expected)


@pytest.fixture(scope="module")
def crowds(spark):
    """3,000 keys with 1 to 300 copies each."""
    copies = F.explode(F.sequence(F.lit(0), F.col("id") % 300))
    return spark.range(3000).select(F.col("id").alias("key"), copies).select("key")


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS], ids=["many crowds", "few"])
def test_sampled_and_full_key_counts_yield_same_candidates(crowds, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    expected = collect_sorted_rows(
        sample_candidates_from_counts(count_copies(crowds), "key", 7, below=0.002)
    )
    assert (
        collect_sorted_rows(
            sample_candidates(crowds.repartition(5), "key", 7, below=0.002)
        )
        == expected
    )
    assert is_near_expected_count(len(expected), 0.002 * crowds.count())


def test_duplicates_are_sampled_independently(spark):
    duplicates_df = spark.range(60_000).select((F.col("id") % 20_000).alias("key"))
    key_counts_df = (
        sample_candidates(duplicates_df, "key", 3, below=0.25).groupBy("key").count()
    )
    histogram = Counter(row["count"] for row in key_counts_df.collect())
    for num_sampled, probability in {1: 27 / 64, 2: 9 / 64, 3: 1 / 64}.items():
        assert is_near_expected_count(histogram[num_sampled], 20_000 * probability)


def test_small_sample_counts_duplicates_in_a_small_fraction_of_rows(spark, monkeypatch):
    input_row_counts = []

    def count_copies_spy(rows):
        input_row_counts.append(rows.count())
        return count_copies(rows)

    monkeypatch.setattr("triage_prep.operators.tickets.count_copies", count_copies_spy)
    large_df = spark.range(5_000_000).withColumn("stratum", F.lit("big"))
    assert (
        sampling.stratified_sample(
            large_df, "id", "stratum", STRATA, 100, seed=1
        ).count()
        == 100
    )
    assert sum(input_row_counts) < 100_000


def test_sampling_is_uniform_over_rows_including_duplicates(rows):
    sample = sampling.stratified_sample(
        rows, "key", "stratum", ["big"], 900, seed=2
    ).collect()
    counts = Counter(row.key for row in sample)
    assert len(sample) == 900
    assert all(row.payload == f"row {row.key}" for row in sample)
    assert is_near_expected_count(counts.pop(0), 300)
    assert set(counts.values()) == {1}
    assert is_near_expected_count(sum(key > 10_000 for key in counts), 300)
    candidates_df = sample_candidates(rows, "key", seed=1, below=0.02)
    assert is_near_expected_count(candidates_df.where("key = 0").count(), 200)


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(
    rows, monkeypatch
):
    def collect_sample(df, seed):
        sample_df = sampling.stratified_sample(df, "key", "stratum", STRATA, 600, seed)
        return collect_sorted_rows(sample_df.select(*sorted(sample_df.columns)))

    expected = collect_sample(rows, seed=3)
    assert collect_sample(rows, seed=4) != expected
    monkeypatch.setattr(sampling, "MAX_BROADCAST_TICKETS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    assert collect_sample(rows.repartition(7), seed=3) == expected


@pytest.mark.parametrize("one_in, most", [(1, 300), (40, 1000), (4000, 25)])
def test_shortlist_grows_until_it_can_fill_the_quota(spark, one_in, most):
    def filter_eligible(df):
        return df.where(F.col("id") % one_in == 0)

    large_df = spark.range(100_000).withColumn("stratum", F.lit("big"))
    shortlist_df = sampling.shortlist(
        large_df, "id", "stratum", {"big": 100, "absent": 5}, 1, filter_eligible
    )
    ids = [row.id for row in shortlist_df.collect()]
    assert min(100, 100_000 // one_in) <= len(set(ids)) == len(ids) <= most
    assert all(row_id % one_in == 0 for row_id in ids)
    assert is_near_expected_count(sum(row_id < 50_000 for row_id in ids), len(ids) / 2)


def test_negative_quota_raises(rows):
    with pytest.raises(ValueError, match="negative"):
        sampling.stratified_sample(rows, "key", "stratum", STRATA, -1, seed=1)


@pytest.mark.parametrize("claimed_size", [10_000, 90_000])
def test_incorrect_stratum_size_raises(rows, claimed_size):
    with pytest.raises(SparkRuntimeException, match="did the rows change"):
        sampling.stratified_sample(
            rows, "key", "stratum", {"big": claimed_size}, 3000, seed=1
        ).collect()

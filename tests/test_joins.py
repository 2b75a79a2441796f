"""Tests that broadcast and salted lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from triage_prep.operators import joins


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are 0, a ninth are null, and some are unmatched."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 9 != 1, F.col("id") % 500)
    return spark.range(9000).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(400).select(F.col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit", [0, joins.MAX_BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_lookup_join_matches_plain_join(facts, names, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    joined_df = joins.join_lookup(facts, names, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(names, "key", how)
    )


def test_prefilter_keeps_matching_rows_across_key_types(facts, names):
    filtered_df = joins.prefilter(
        facts, names.union(names).select(F.col("key").cast("int"))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        facts.where("key < 400")
    )


@pytest.mark.parametrize("words, most", [(1, 100_000), (256, 2_500)])
def test_undersized_prefilter_has_false_positives_only(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    filtered_df = joins.prefilter(spark.range(100_000), spark.range(1000))
    assert filtered_df.where("id < 1000").count() == 1000 < filtered_df.count() <= most


@pytest.mark.parametrize(
    "all_equal", [False, True], ids=["different rows", "equal rows"]
)
def test_salting_spreads_hot_key_across_partitions(
    facts, names, monkeypatch, settings, all_equal
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = facts.repartition(200).select("key") if all_equal else facts
    joined_df = joins.salted_join(df, names, ["key"], "left")
    partition_sizes = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 9000 / 5


def test_size_includes_nested_string_bytes(spark):
    nested_df = spark.range(10).select(
        F.struct(F.repeat(F.lit("é"), 1000)).alias("nested")
    )
    assert 20_000 < joins.compute_size_bytes(nested_df) < 21_000
    assert joins.compute_size_bytes(nested_df.limit(0)) == 0

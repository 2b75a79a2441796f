"""Tests for global row numbers and prefix sums."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from triage_prep.operators.ordering import with_row_number, with_exclusive_prefix_sum


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("count", [0, 3, 500])
def test_row_numbers_are_contiguous(spark, count):
    numbered_df = with_row_number(
        spark.range(count).repartition(5), [F.desc("id")], "place"
    )
    assert dict(numbered_df.collect()) == {
        value: count - value for value in range(count)
    }


@pytest.mark.parametrize("count", [0, 3, 500])
def test_prefix_sum_accumulates_across_partitions(spark, count):
    amounts_df = spark.range(count).repartition(5).withColumn("amount", F.col("id") % 7)
    rows = (
        with_exclusive_prefix_sum(amounts_df, ["id"], "amount", "before")
        .orderBy("id")
        .collect()
    )
    expected = list(accumulate((value % 7 for value in range(count)), initial=0))
    assert [row.before for row in rows] == expected[:-1]

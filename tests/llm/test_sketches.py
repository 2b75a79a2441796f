"""Tests for scaled MinHash (FracMinHash) sketches, using exact shingle sets as the reference."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    generate_text,
    table,
)
from triage_prep.llm import sketches


def get_shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compare_text_pairs(spark, pairs, fraction):
    df = spark.createDataFrame(pairs, "first string, second string").coalesce(1)
    for column in df.columns:
        df = sketches.with_fingerprints(df, fraction, text=column, name=column)
    first, second = F.col("first"), F.col("second")
    return df.select(
        sketches.containment(first, second).alias("contained"),
        sketches.resemblance(first, second).alias("alike"),
        (sketches.to_hex(first) == sketches.to_hex(second)).alias("equal"),
    ).collect()


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000), "again and " * 50]
    docs = sketches.with_fingerprints(table(spark, texts), 1, name="whole")
    rows = collect_by_id(sketches.with_fingerprints(docs, 1 / 8))
    for doc_id, text in enumerate(texts):
        all_hashes = rows[doc_id].whole.sketch
        assert len(all_hashes) == len(get_shingles(text or ""))
        assert rows[doc_id].fingerprint.sketch == sorted(
            h for h in all_hashes if h < 2**60
        )


def test_unscaled_sketches_give_exact_containment_and_jaccard_similarity(spark):
    pairs = [
        (generate_text(1, 40), generate_text(1, 100)),
        (generate_text(1, 30) + " " + generate_text(2, 30), generate_text(2, 45)),
    ]
    for (first, second), row in zip(pairs, compare_text_pairs(spark, pairs, 1)):
        left = get_shingles(first)
        right = get_shingles(second)
        assert row.contained == pytest.approx(len(left & right) / len(left))
        assert row.alike == pytest.approx(len(left & right) / len(left | right))


def test_estimates_containment_in_much_longer_text(spark):
    long_text = generate_text(1, 100_000)
    pairs = [
        (generate_text(1, 2000), long_text),
        (f"{generate_text(1, 1000)} {generate_text(2, 1000)}", long_text),
    ]
    full_overlap, half_overlap = compare_text_pairs(spark, pairs, 1 / 8)
    assert full_overlap.contained == 1 and full_overlap.alike == pytest.approx(
        0.02, abs=0.005
    )
    assert half_overlap.contained == pytest.approx(0.5, abs=0.1)


def test_texts_with_empty_sketches_match_only_if_equal_after_normalization(spark):
    pairs = [
        (None, " "),
        ("Hi there", "hi\nthere"),
        ("hi", "ho"),
        ("", generate_text(1, 50)),
    ]
    rows = compare_text_pairs(spark, pairs, 1e-9)
    assert [tuple(row) for row in rows] == [(1, 1, True)] * 2 + [(0, 0, False)] * 2


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(1, 600).split()
    texts = words[:304], words[300:], words
    prefix, suffix, full = (
        sketches.fingerprint(F.lit(" ".join(part))) for part in texts
    )
    merged = sketches.merge(prefix, suffix), sketches.merge(suffix, prefix)
    row = spark.range(1).select(*merged, full).first()
    assert row[0] == row[1] and row[0].sketch == row[2].sketch


def test_containment_in_collection(spark):
    collection = sketches.with_fingerprints(
        table(spark, [generate_text(1, 500), generate_text(2, 500), None]), 1
    )
    texts = [
        f"{generate_text(1, 52)} {generate_text(2, 52)}",
        generate_text(3, 50),
        None,
    ]
    docs = sketches.with_fingerprints(table(spark, texts), 1)
    containment_by_id = dict(
        sketches.containment_in_collection(docs, collection).collect()
    )
    assert containment_by_id == {0: 0.96, 1: 0, 2: None}


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        sketches.with_fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan

"""Tests for quality filtering by importance resampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_text, table
from tests.support import read_table_rows
from triage_prep.llm import quality
from triage_prep.llm.labelled import sample_ids, assign_fold, join_texts
from triage_prep.sources.tables import read_table


def buckets_of(text):
    return quality.features(pa.array([text or ""])).values


def test_weights_are_likelihood_ratios_and_top_k_gumbel_keys_are_selected(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 12, "abc") for seed in range(60)),
        generate_text(0, 50_000, "abcd"),
    ]
    target = [generate_text(seed, 3000, "ab") for seed in range(5)]
    raw_counts, target_counts = (
        np.bincount(
            np.concatenate([*map(buckets_of, corpus)]), minlength=2**quality.BUCKET_BITS
        )
        for corpus in (texts, target)
    )
    log_ratios = quality.compute_log_ratios(target_counts, raw_counts)
    result = quality.resample(
        table(spark, texts), table(spark, target), k=20, allowance=0
    )
    rows = collect_by_id(result.verdicts)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].log_weight == pytest.approx(
            log_ratios[buckets_of(text)].sum(), 1e-6, 1e-4
        )
    ranked = sorted(
        (row for row in rows.values() if row.n_features), key=lambda r: -r.gumbel_key
    )
    top_ids = {row.doc_id for row in ranked[:20]}
    assert (
        {doc_id for doc_id, row in rows.items() if row.selected}
        == top_ids
        == set(collect_by_id(result.selected))
    )


def test_selection_probability_is_proportional_to_weight(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'yes', 'no') AS text"
    )
    target = spark.range(90_000).selectExpr("IF(id % 4 = 0, 'no', 'yes') AS text")
    selected = quality.resample(docs, target, k=1000).verdicts.where("selected")
    (low, low_count), (high, high_count) = sorted(
        selected.groupBy("log_weight").count().collect()
    )
    assert low_count + high_count == 1000 and high - low > 1
    assert low_count / 1000 == pytest.approx(1 / (1 + np.exp(high - low)), abs=0.02)


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(
        (F.col("quality") == 1) & (assign_fold("doc_id", 2) == 0)
    )
    predictions = quality.resample(
        docs, join_texts(docs, sample_ids(train_labels, 1000))
    ).verdicts
    held_out = collect_by_id(predictions.where(assign_fold("doc_id", 2) == 1))
    test_labels = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] in held_out
    ]
    for label, min_recall in [(0, 0.9), (1, 0.99)]:
        correct = [
            held_out[r["doc_id"]].selected == label
            for r in test_labels
            if r["quality"] == label
        ]
        assert np.mean(correct) >= min_recall


def test_empty_target_drops_only_null_and_blank_texts(spark):
    rows = [(1, "one"), (1, "one"), (None, "two"), (3, None), (4, " ")]
    selected = quality.resample(table(spark, rows), table(spark, [])).selected
    assert sorted(row.text for row in selected.collect()) == ["one", "one", "two"]


def test_sampling_is_independent_of_partitioning(spark):
    docs = table(spark, [generate_text(seed, 5) for seed in range(50)])
    target = table(spark, ["abc"])
    samples = [
        quality.resample(df, target, k=10).selected
        for df in (docs, docs.repartition(7))
    ]
    assert set(collect_by_id(samples[0])) == set(collect_by_id(samples[1]))
    assert quality.resample(docs, target, k=0).selected.isEmpty()

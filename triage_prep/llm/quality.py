"""Select documents that resemble a target corpus, using importance resampling.

Two generative models are fitted on hashed unigram and bigram counts: one on the target corpus and
one on the full raw corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights (Xie et al., "Data selection for language models via importance
resampling", 2023).

Text is never shuffled: tasks emit only bucket counts and one small row per document.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.hashing import random_fraction
from triage_prep.llm.batches import (
    RaggedArray,
    to_struct_array,
    apply_text_kernel,
    iter_text_slices,
    sanitize_text,
)
from triage_prep.llm.words import bucketize_hashes, chained, split_words_and_punctuation
from triage_prep.operators.ordering import with_row_number
from triage_prep.workspace import store_with_aggregates

BUCKET_BITS = 16

# Additive smoothing: the pseudocount added to each bucket after scaling both models to the target's
# size. This dampens sampling noise from a small target, and makes an empty target neutral.
PRIOR_COUNTS = 20

# Added to the log ratio of every n-gram. Without it, a long text whose language or topic is slightly
# underrepresented in the target would accumulate a lower weight than a short, low-quality text.
ALLOWANCE = 0.25

# Sentinel hashes for the start of a text, and for a token that repeats the previous one.
_START, _DITTO = 1, 2

# Log ratios are quantized to multiples of this, so that their sums are deterministic.
_FIXED_POINT_UNIT = 2.0**-24

_WEIGHT_TYPE = pa.struct({"n_features": pa.int64(), "log_weight": pa.float64()})


class ResamplingResult(NamedTuple):
    """Per-row sampling decisions and the sampled rows."""

    # ``doc_id``, ``n_features``, ``log_weight``, ``gumbel_key`` and ``selected`` for every row.
    verdicts: DataFrame
    # The selected rows, with all their columns.
    selected: DataFrame


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    allowance: float = ALLOWANCE,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ResamplingResult:
    """Sample ``k`` rows of ``docs``, weighted by how closely their full text resembles ``target``.

    ``k`` defaults to the number of documents with a weight of at least 1. With the ``allowance``,
    this excludes only documents clearly unlike the target, so a clean corpus is kept in full.

    Null and blank texts have a null Gumbel key and are never sampled. The noise is derived from the
    id and seed, so duplicate rows tie; all rows tied with the k-th are kept. Rows with null ids are
    sampled normally, empty input gives empty output, and no column names are reserved.
    """
    if k is not None and k < 0:
        raise ValueError("k must not be negative")
    ratios = (
        compute_log_ratios(
            count_features(target, text_col), count_features(docs, text_col)
        )
        + allowance
    )
    weight = apply_text_kernel(
        partial(
            _compute_log_weights, np.round(ratios / _FIXED_POINT_UNIT).astype(np.int64)
        ),
        _WEIGHT_TYPE,
        text_col,
    )
    uniform = F.greatest(random_fraction("gumbel", seed, id_col), F.lit(2.0**-54))
    gumbel_key = F.when(
        weight["n_features"] > 0, weight["log_weight"] - F.log(-F.log(uniform))
    )

    weight_cols = [weight[field.name].alias(field.name) for field in _WEIGHT_TYPE]
    has_key = F.col("n_features") > 0
    scored, (default_k,) = store_with_aggregates(
        docs.select(
            F.col(id_col).alias("doc_id"), *weight_cols, gumbel_key.alias("gumbel_key")
        ),
        F.count_if(has_key & (F.col("log_weight") >= 0)),
    )
    cutoff = _kth_largest_key(scored.where(has_key), default_k if k is None else k)
    decisions = scored.withColumn(
        "selected", F.coalesce(F.col("gumbel_key") >= cutoff, F.lit(False))
    )
    # Recomputing the weights is cheaper than shuffling the texts to join them with the decisions.
    return ResamplingResult(decisions, docs.where(gumbel_key >= cutoff))


def count_features(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Count n-gram occurrences per hash bucket across all texts."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_partition, "bucket bigint, count bigint")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), 2**BUCKET_BITS
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of target to raw probability for each bucket."""
    scaled_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + PRIOR_COUNTS) / (scaled_counts + PRIOR_COUNTS))


def features(texts: pa.Array) -> RaggedArray:
    """Return two hash buckets per token: its unigram, and its bigram with the previous token."""
    tokens = split_words_and_punctuation(texts)
    hashes = tokens.hashes()
    text_starts = tokens.offsets[:-1][np.diff(tokens.offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = _START
        return shifted

    # Consecutive repetition is the same defect for any token, so all repeats share one feature.
    hashes[hashes == lag(hashes)] = _DITTO
    ngrams = np.column_stack([hashes, chained(lag(hashes), hashes)]).ravel()
    return RaggedArray(bucketize_hashes(ngrams, BUCKET_BITS), 2 * tokens.offsets)


def _kth_largest_key(scored: DataFrame, k: int) -> float:
    # Salt with the source partition id to spread heavily duplicated keys across range partitions.
    salted = scored.select("gumbel_key", F.spark_partition_id().alias("origin"))
    ranked = with_row_number(salted, [F.desc("gumbel_key"), "origin"], "rank")
    cutoff = ranked.where(F.col("rank") <= k).agg(F.min("gumbel_key")).first()[0]
    return math.inf if cutoff is None else cutoff


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**BUCKET_BITS, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            counts += np.bincount(features(texts).values, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def _compute_log_weights(ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    buckets = features(texts)
    return to_struct_array(
        _WEIGHT_TYPE, buckets.sizes(), buckets.sums(ratios) * _FIXED_POINT_UNIT
    )

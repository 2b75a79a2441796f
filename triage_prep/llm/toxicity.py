"""Toxicity scoring with averaged subword embeddings.

Each text is represented as a bag of its words' hashed character n-grams. Their embeddings are
averaged and fed to a linear softmax, and both layers are trained jointly (Joulin et al., "Bag of
tricks for efficient text classification", 2017). An unseen misspelling still shares most of its
n-grams, and therefore most of its vectors, with the correct spelling.

A few insults make a long text toxic, but a plain average dilutes that signal. Each n-gram's
learning rate is therefore scaled by how much its frequency differs between the two labels, and
n-grams that are similarly frequent in both get no embedding.

Spark draws a bounded sample, counts its n-grams and builds its bags; gradient descent then runs on
those bags in NumPy. Scoring is a single pass over the corpus, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.llm.batches import (
    RaggedArray,
    to_struct_array,
    sizes_to_offsets,
    iter_text_slices,
    sanitize_text,
    with_kernel_columns,
)
from triage_prep.llm.labelled import sample_ids, join_texts
from triage_prep.llm.words import hash_char_ngrams, split_alphanumeric_words
from triage_prep.workspace import checkpoint

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20

# Additive smoothing for n-gram odds: a pseudocount of documents for the minority label, scaled
# proportionally for the majority label. An n-gram gets an embedding only if its log odds differ from
# the overall log odds by more than _MIN_LOG_ODDS, which a single document cannot cause regardless
# of class imbalance.
_PRIOR_DOCUMENTS = 2.5
_MIN_LOG_ODDS = 0.5

_BAG_TYPE = pa.struct({"rows": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())})
_SCORE_TYPE = pa.struct({"score": pa.float64(), "predicted": pa.int32()})


class TrainingConfig(NamedTuple):
    """Training sample limits and hyperparameters."""

    # Per-label limits on sampled documents and on the total bag entries used for training.
    max_documents: int = 4_000
    max_entries: int = 2_000_000
    dimensions: int = 8
    steps: int = 80
    learning_rate: float = 0.05
    weight_decay: float = 1e-6
    seed: int = 42


class ToxicityModel(NamedTuple):
    # Hash buckets that have an embedding; all others map to the zero vector.
    buckets: np.ndarray
    embeddings: np.ndarray
    # Output layer weights of shape (dimensions, 2), and one bias per label.
    output: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the documents whose id has ``toxic`` set to 0 or 1 in ``labels``.

    Both labels are weighted equally in the loss, and texts are deduplicated within each label. If
    either label has no examples, the model scores every text with the smoothed toxic class prior.
    """

    def sample_ids_for_label(label: int) -> DataFrame:
        labelled = labels.where(F.col("toxic") == label)
        ids = sample_ids(labelled, config.max_documents, config.seed, doc_id)
        return ids.withColumn("label", F.lit(label))

    sampled_docs = join_texts(
        docs, sample_ids_for_label(0).union(sample_ids_for_label(1)), doc_id, text
    )
    grouped = sampled_docs.groupBy("label", sanitize_text("text").alias("text"))
    sample = checkpoint(grouped.agg(F.min("priority").alias("priority")))

    abs_log_odds = np.abs(_compute_log_odds(sample))
    buckets = np.flatnonzero(abs_log_odds > _MIN_LOG_ODDS).astype(np.int32)
    bags = with_kernel_columns(
        sample, partial(_build_embedding_bags, buckets), _BAG_TYPE, "text"
    ).drop("text")
    priority_window = Window.partitionBy("label").orderBy("priority", "rows")
    cumulative_entries = F.sum(F.size("rows") + 1).over(priority_window)
    capped_bags = bags.withColumn("entries", cumulative_entries).where(
        F.col("entries") <= config.max_entries
    )
    examples = capped_bags.toArrow().sort_by(
        [("label", "ascending"), ("entries", "ascending")]
    )
    return ToxicityModel(
        buckets, *_train_with_adam(examples, abs_log_odds[buckets] ** 3, config)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability of the full text) and ``predicted`` (1 if score >= 0.5).

    Text that is null or has no words averages to zero, so its score depends only on the biases.
    Returns one row per input row, including duplicates; empty input produces empty output. Existing
    ``score`` and ``predicted`` columns are replaced, and all other columns pass through.
    """
    # Both layers are linear, so each n-gram's contribution to the log odds can be precomputed.
    logit_weights = (
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    ).astype(np.float32)
    kernel = partial(
        _score_texts, model.buckets, logit_weights, model.bias[1] - model.bias[0]
    )
    return with_kernel_columns(docs, kernel, _SCORE_TYPE, text)


def _extract_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return word indices per text, n-gram buckets per distinct word, and bag size per text."""
    vocabulary, words = split_alphanumeric_words(texts).distinct()
    ngrams = hash_char_ngrams(vocabulary, NGRAM_SIZES, BUCKET_BITS)
    return words, ngrams, np.maximum(words.sums(ngrams.sizes()), 1)


def _count_occurrences(
    words: RaggedArray, ngrams: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, bucket and count, sorted by text index and bucket."""
    bucket_lists = pa.LargeListArray.from_arrays(ngrams.offsets, ngrams.values)
    text_indices = np.repeat(np.arange(len(words.sizes())), words.sums(ngrams.sizes()))
    packed_keys = (
        text_indices << BUCKET_BITS
        | bucket_lists.take(words.values).flatten().to_numpy()
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return packed_keys >> BUCKET_BITS, packed_keys & 2**BUCKET_BITS - 1, counts


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * 2**BUCKET_BITS, np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            text_indices, buckets, _ = _count_occurrences(*_extract_subwords(texts)[:2])
            counts += np.bincount(
                labels[text_indices] << BUCKET_BITS | buckets, minlength=len(counts)
            )
            labels = labels[len(texts) :]
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})


def _compute_log_odds(sample: DataFrame) -> np.ndarray:
    """Return each bucket's smoothed toxic-to-clean log odds, relative to those of all n-grams."""
    partial_counts = sample.select("label", "text").mapInArrow(
        _count_documents, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        cell_counts["cell"].to_numpy(),
        cell_counts["count"].to_numpy(),
        2 * 2**BUCKET_BITS,
    )
    counts = counts.reshape(2, -1)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(2**BUCKET_BITS)
    log_clean, log_toxic = np.log(counts * (totals.min() / totals) + _PRIOR_DOCUMENTS)
    return log_toxic - log_clean


def _build_embedding_bags(buckets: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Return each text's embedding table indices and their relative frequencies in its bag."""
    words, ngrams, bag_sizes = _extract_subwords(texts)
    has_embedding = np.isin(ngrams.values, buckets, kind="table")
    ngrams = RaggedArray(
        ngrams.values[has_embedding], sizes_to_offsets(has_embedding)[ngrams.offsets]
    )
    text_indices, used_buckets, counts = _count_occurrences(words, ngrams)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    columns = buckets.searchsorted(used_buckets), counts / bag_sizes[text_indices]
    return to_struct_array(
        _BAG_TYPE, *(pa.ListArray.from_arrays(offsets, column) for column in columns)
    )


def _train_with_adam(
    examples: pa.Table, feature_scales: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, output layer and biases with full-batch Adam on softmax cross-entropy."""
    labels = examples["label"].to_numpy()
    index_lists = examples["rows"].combine_chunks()
    embedding_indices = index_lists.flatten().to_numpy()
    frequencies = examples["shares"].combine_chunks().flatten()
    text_indices = index_lists.value_parent_indices().to_numpy()
    label_counts = np.bincount(labels, minlength=2)
    embeddings = np.zeros((len(feature_scales), config.dimensions), np.float32)
    output = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    output /= np.sqrt(config.dimensions)
    if not label_counts.all() or not len(embedding_indices):
        return [embeddings, output, np.log(label_counts + [1.0, 0.1])]

    # Normalise the scales so that a text's inputs sum to 1 on average.
    feature_scales = (
        feature_scales
        * len(labels)
        / (feature_scales[embedding_indices] @ frequencies.to_numpy())
    )
    inputs = feature_scales[embedding_indices] * frequencies.to_numpy()
    bias = np.zeros(2)
    params = [embeddings, output, bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, config.steps + 1):
        # A two-class softmax depends only on the difference between its logits.
        contrast = np.array([-1, 1])
        output_diff = (output @ contrast).astype(np.float32)
        log_odds = np.bincount(
            text_indices,
            inputs * (embeddings @ output_diff)[embedding_indices],
            len(labels),
        )
        errors = (_sigmoid(log_odds + bias @ contrast) - labels) / (
            2 * label_counts[labels]
        )
        bucket_gradients = np.bincount(
            embedding_indices, inputs * errors[text_indices], len(feature_scales)
        ).astype(np.float32)
        gradients = [
            np.outer(bucket_gradients, output_diff) + config.weight_decay * embeddings,
            np.outer(bucket_gradients @ embeddings, contrast)
            + config.weight_decay * output,
            errors.sum() * contrast,
        ]
        for param, (first_moment, second_moment), gradient in zip(
            params, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= config.learning_rate / (1 - 0.9**step) * first_moment / denominator
    return [(embeddings * feature_scales[:, None]).astype(np.float32), output, bias]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(
    buckets: np.ndarray, leanings: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    words, ngrams, bag_sizes = _extract_subwords(texts)
    weight_table = np.zeros(2**BUCKET_BITS, np.float32)
    weight_table[buckets] = leanings
    scores = _sigmoid(
        words.sums(ngrams.sums(weight_table).astype(np.float64)) / bag_sizes + bias
    )
    return to_struct_array(_SCORE_TYPE, scores, (scores >= 0.5).astype(np.int32))

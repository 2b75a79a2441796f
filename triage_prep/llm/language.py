"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two groups and has its own
binary classifier: the likelihood ratio of the groups' character n-grams. A text is decoded to the
codeword with the lowest loss over the classifier margins, which tolerates some classifier errors
(Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting output codes",
1995). Each bit's loss is weighted by its accuracy on the candidate language (Escalera, Pujol and
Radeva, "Loss-weighted decoding for error-correcting output coding", 2008).

Training runs three aggregations over a sample. Prediction is a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import map_lookup
from triage_prep.functions.hashing import random_fraction
from triage_prep.llm.batches import (
    to_struct_array,
    apply_text_kernel,
    iter_text_slices,
    sanitize_text,
    with_kernel_columns,
)
from triage_prep.llm.words import hash_char_ngrams, split_alphabetic_words
from triage_prep.sources.tables import collect_config_rows
from triage_prep.workspace import checkpoint

UNDETERMINED = "und"

NGRAM_SIZES = (1, 2, 3, 4, 5)
BUCKET_BITS = 17

# Languages with more labelled documents are randomly downsampled to about this many.
DOCUMENTS_PER_LANGUAGE = 4_000

# Caps the model size at 64 MB.
MAX_LANGUAGES = 128

# A prediction is ambiguous if the top two scores differ by less than this.
MIN_SCORE_GAP = 0.1

# Fraction of each language's n-gram probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


class LanguageModel(NamedTuple):
    languages: list[str]
    # Shape (languages, bits), with values +1 and -1.
    codewords: np.ndarray
    # Shape (bits, buckets). A bit's margin is the mean weight of a text's n-grams, and is about
    # +1 or -1 for a confident prediction.
    weights: np.ndarray
    # Shape (languages, bits). Each bit's accuracy on the language, normalized to sum to 1 per row.
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss against each codeword, shape (texts, languages)."""
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * margins) for sign in (-1, 1)
        )
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.loss_weights * is_positive).T
            + negative_loss @ (self.loss_weights * ~is_positive).T
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build rows of +1 and -1 such that any two differ in more than half their positions.

    Uses an exhaustive code for up to six languages, and rows of a Hadamard matrix otherwise.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= 6:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> rows & 1
    else:
        bits = (
            np.bitwise_count(np.arange(1, 1 << (n_languages - 1).bit_length()) & rows)
            & 1
        )
    return np.where(bits == 1, 1, -1)


def fit_languages(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    seed: int = 42,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter of text.

    Rows are sampled deterministically by text content and deduplicated within each language.
    """
    sanitized = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = sanitized.where(F.col("lang").isNotNull() & _has_letter("text"))
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    doc_counts = dict(
        sorted(
            collect_config_rows(distinct_counts, MAX_LANGUAGES, "the list of languages")
        )
    )
    languages = list(doc_counts)
    codewords = build_codewords(len(doc_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((0, 0), np.float32), codewords
        )

    sampling_rates = {
        name: documents_per_language / count for name, count in doc_counts.items()
    }
    random_value = random_fraction("languages", seed, "text")
    sampled_docs = labelled.where(
        random_value < map_lookup(F.col("lang"), sampling_rates)
    )
    language_index = map_lookup(
        F.col("lang"), {name: i for i, name in enumerate(languages)}
    )
    sample = checkpoint(
        sampled_docs.select(language_index.alias("language"), "text").distinct()
    )

    partial_counts = sample.mapInArrow(
        _count_partition, "language int, bucket bigint, count double"
    )
    counts = _collect_matrix(
        partial_counts, "bucket", F.sum("count"), (len(languages), 2**BUCKET_BITS)
    )
    probs = (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs += _SMOOTHING / 2**BUCKET_BITS
    positive_probs, negative_probs = (
        (mask / mask.sum(0)).T @ probs for mask in (codewords > 0, codewords < 0)
    )
    return _calibrate_model(
        sample,
        languages,
        codewords,
        np.log(positive_probs / negative_probs).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns based on each full text.

    Null texts and texts without letters get ``und`` with score 0 and are not ambiguous. The same
    applies to every text if the model has no languages. Ties go to the language that sorts first.
    Returns exactly one row per input row, including duplicates. Other columns pass through, unless
    their names collide with the three output columns.
    """
    return with_kernel_columns(docs, partial(_predict, model), _PREDICTION_TYPE, text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows unambiguously in one of ``languages``, preserving all columns and duplicate rows.

    Defaults to all of the model's languages. Null texts and texts without letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter(text))
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def is_accepted(texts: pa.Array) -> pa.Array:
        language, score, ambiguous = _predict(model, texts).flatten()
        return pc.and_not(
            pc.and_(pc.is_in(language, allowed_languages), pc.greater(score, 0)),
            ambiguous,
        )

    return docs.where(apply_text_kernel(is_accepted, pa.bool_(), text))


def _has_letter(text: str) -> Column:
    # Checking a short prefix first avoids decoding the full text for nearly all rows.
    return F.substring(text, 1, 16).rlike(r"\p{L}") | F.col(text).rlike(r"\p{L}")


def _calibrate_model(
    sample: DataFrame,
    languages: list[str],
    codewords: np.ndarray,
    log_ratios: np.ndarray,
) -> LanguageModel:
    """Calibrate each bit's classifier and derive its loss weights from its accuracy.

    Margins are rescaled so that the closest languages on either side average +1 and -1.
    """

    def compute_raw_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_margins(log_ratios, texts)[0]), pa.list_(pa.float64())
        )

    margins_col = apply_text_kernel(compute_raw_margins, pa.list_(pa.float64()), "text")
    margins = checkpoint(
        sample.select("language", F.posexplode(margins_col).alias("bit", "margin"))
    )
    # Aggregate as decimals so the result does not depend on row order.
    mean = F.avg(F.col("margin").cast("decimal(18, 9)")).cast("double")
    means = _collect_matrix(margins, "bit", mean, codewords.shape)
    min_positive = np.where(codewords > 0, means, np.inf).min(axis=0)
    max_negative = np.where(codewords < 0, means, -np.inf).max(axis=0)
    thresholds = (min_positive + max_negative) / 2
    half_gap = np.maximum(min_positive - max_negative, 0.1) / 2

    predicted_positive = F.col("margin") > F.lit(thresholds.tolist())[F.col("bit")]
    positive_rates = _collect_matrix(
        margins, "bit", F.avg(predicted_positive.cast("int")), codewords.shape
    )
    accuracy = np.maximum(
        np.where(codewords > 0, positive_rates, 1 - positive_rates), 0.01
    )
    weights = ((log_ratios - thresholds[:, None]) / half_gap[:, None]).astype(
        np.float32
    )
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def _collect_matrix(
    df: DataFrame, column: str, agg_expr: Column, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate by language and a bounded-cardinality ``column``, and collect as a dense matrix."""
    cells = df.groupBy("language", column).agg(agg_expr.alias("value")).toArrow()
    matrix = np.zeros(shape)
    matrix[cells["language"].to_numpy(), cells[column].to_numpy()] = cells[
        "value"
    ].to_numpy()
    return matrix


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                vocabulary, words = split_alphabetic_words(texts).distinct()
                ngrams = hash_char_ngrams(vocabulary, NGRAM_SIZES, BUCKET_BITS)
                bucket_counts = ngrams.spread(np.bincount(words.values), 2**BUCKET_BITS)
                counts[language] = counts.get(language, 0.0) + bucket_counts
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        language_indices = np.full(len(buckets), language, np.int32)
        yield pa.record_batch(
            {
                "language": language_indices,
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )


def _compute_margins(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean n-gram weights, shape (texts, bits), and each text's n-gram count."""
    vocabulary, words = split_alphabetic_words(texts).distinct()
    ngrams = hash_char_ngrams(vocabulary, NGRAM_SIZES, BUCKET_BITS)
    ngram_counts = words.sums(ngrams.sizes())
    sums = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        sums[:, bit] = words.sums(ngrams.sums(bit_weights).astype(np.float64))
    return sums / np.maximum(ngram_counts, 1)[:, None], ngram_counts


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    labels = np.array([*model.languages, UNDETERMINED], object)
    margins, ngram_counts = _compute_margins(model.weights, texts)
    # The standard error of a mean falls as 1/sqrt(n), so longer texts get more confident scores.
    losses = model.decode(margins) * np.sqrt(ngram_counts)[:, None]
    odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    scores = np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (0, 2)))
    second_score, best_score = np.sort(scores)[:, -2:].T
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (best_score > 0)
    label_indices = np.where(is_classifiable, scores.argmax(axis=1), -1)
    ambiguous = is_classifiable & (best_score - second_score < MIN_SCORE_GAP)
    return to_struct_array(
        _PREDICTION_TYPE, labels[label_indices], best_score * is_classifiable, ambiguous
    )

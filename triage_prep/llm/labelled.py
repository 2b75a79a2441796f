"""Fold assignment and bounded sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.hashing import random_long


def assign_fold(doc_id: str, n_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the id string modulo ``n_folds``. Null ids return null."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n_folds


def sample_ids(
    df: DataFrame, max_ids: int, seed: int = 42, doc_id: str = "doc_id"
) -> DataFrame:
    """Sample up to ``max_ids`` distinct non-null ``doc_id`` values with their random ``priority``.

    The sample is independent of row order and partitioning.
    """
    ids = df.select(F.col(doc_id).alias("doc_id")).dropna().distinct()
    ranked = ids.withColumn("priority", random_long("labelled sample", seed, "doc_id"))
    return ranked.orderBy("priority", "doc_id").limit(max_ids)


def join_texts(
    docs: DataFrame, sampled_ids: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Join ``text`` onto the output of ``sample_ids``, which is small enough to broadcast."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sampled_ids), "doc_id")

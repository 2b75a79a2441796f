"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from triage_prep.workspace import Store, checkpoint, store_with_aggregates

MAX_BROADCAST_BYTES = 64 * 2**20

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 100_000

# Caps the broadcast list of hot keys. A key outside the top MAX_HOT_KEYS has less than
# 1/10,000 of the rows and is not salted.
MAX_HOT_KEYS = 10_000

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1%.
FILTER_WORDS = 2**21


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``rows``."""
    row_size = F.lit(16 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            row_size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_size), F.lit(0))


def compute_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in bytes. Triggers a Spark job."""
    return rows.agg(size_in_bytes(rows)).first()[0]


def materialize_with_size(
    rows: DataFrame, store: Store = checkpoint
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and estimate their size in bytes as part of the same operation."""
    materialized, (size,) = store_with_aggregates(
        rows, size_in_bytes(rows), store=store
    )
    return materialized, size


def find_hot_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the top keys with ``key_rows`` above ``threshold``, capped so they can be broadcast."""
    return _select_top_keys(
        rows.groupBy(*keys).agg(F.count("*").alias("key_rows")), keys, threshold
    )


def _select_top_keys(
    key_counts: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    hot_keys = key_counts.where(F.col("key_rows") > threshold)
    return hot_keys.orderBy(F.desc("key_rows"), *keys).limit(MAX_HOT_KEYS)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    row_counts: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with at most one row per key.

    Uses a broadcast join if the lookup is small and a salted join otherwise. Unless ``lookup_bytes``
    is given, the lookup is checkpointed and measured first. ``how`` is ``inner`` or ``left``. If a
    lookup column holds each key's row count, passing its name as ``row_counts`` saves a scan.
    """
    if lookup_bytes is None:
        lookup, lookup_bytes = materialize_with_size(lookup)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, row_counts)


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys``, plus a few false positives, without shuffling ``rows``.

    This avoids expensive work on rows that a later join would drop. The keys are broadcast as a
    blocked Bloom filter, whose size is bounded regardless of the number of keys.
    """
    cast_keys = [
        F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    ]
    key_hash = F.xxhash64(*cast_keys)
    word_index = F.pmod(key_hash, FILTER_WORDS)
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = keys.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    may_match = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.col("bloom_bits")) == mask
    )
    return rows.join(F.broadcast(bloom), may_match, "left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_counts: str | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates only those keys' lookup rows.

    A row's salt is derived from its values and its source partition. This spreads even identical
    rows across buckets and stays deterministic when a task is retried.
    """
    keys = list(keys)
    key_counts = (
        lookup.select(*keys, row_counts) if row_counts else rows.groupBy(*keys).count()
    )
    hot_keys = F.broadcast(
        _select_top_keys(key_counts.toDF(*keys, "key_rows"), keys, ROWS_PER_SALT)
    )
    num_salts = F.coalesce(F.ceil(F.col("key_rows") / ROWS_PER_SALT), F.lit(1))
    # A row with a null join key never matches, so it can go to any partition.
    has_key = reduce(and_, [F.col(key).isNotNull() for key in keys])
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
    salt = F.when(has_key, F.pmod(row_hash, num_salts)).otherwise(row_hash)
    salted = rows.join(hot_keys, keys, "left").select(*rows.columns, salt.alias("salt"))
    replicated_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")

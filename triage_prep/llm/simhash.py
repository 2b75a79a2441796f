"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Texts are fingerprinted in a single pass. Fingerprints are then deduplicated, so any number of exact
duplicates becomes one node. Distinct fingerprints are joined on their fuzzy keys, and candidate
pairs are verified by Hamming distance. Groups are the connected components of the resulting graph.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.llm import golay
from triage_prep.llm.batches import apply_text_kernel
from triage_prep.llm.words import iter_shingles
from triage_prep.operators.components import connected_components
from triage_prep.operators.joins import join_lookup, size_in_bytes
from triage_prep.workspace import checkpoint, store_with_aggregates

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with up to this many fingerprints are compared pairwise. Larger buckets are split.
MAX_PAIRWISE_BUCKET_SIZE = 8


def simhash(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text shorter than one shingle is
    treated as a single shingle, and a null or blank text has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text_col
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's group.

    A group is a connected component over edges with a Hamming distance of at most ``max_distance``.
    Null and blank texts form a group like any other. Returns one row per input row, including
    duplicates, so empty input gives empty output. Rows with null ids are grouped normally;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select(F.col(id_col).alias("doc_id"), fingerprint))
    representatives = _find_group_representatives(fingerprints, "doc_id", max_distance)
    return join_lookup(
        fingerprints, representatives, ["fingerprint"], "left", row_counts="rows"
    ).select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties on id and text are broken by sorting
    on the row's values. Empty input gives empty output, and no column names are reserved.
    """
    doc_id = F.col(id_col)
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_col).alias("digest"),
    ).alias("identity")
    fingerprints = checkpoint(
        docs.select(row_key, simhash(text_col, shingle_words).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        fingerprints, "identity", max_distance
    )
    members = join_lookup(
        fingerprints, representatives, ["fingerprint"], row_counts="rows"
    )
    key_counts = members.groupBy("identity").agg(
        F.bool_or(F.col("identity") == F.col("leader")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicates = key_counts.where(~F.col("leads") | (F.col("rows") > 1))
    duplicates, (lookup_bytes, has_duplicate_representatives) = store_with_aggregates(
        duplicates, size_in_bytes(duplicates), F.bool_or("leads")
    )

    keyed = docs.select(row_key, F.struct("*").alias("row"))
    joined = join_lookup(
        keyed, duplicates, ["identity"], "left", lookup_bytes, row_counts="rows"
    )
    unique_rows = joined.where("leads IS NULL").select("row.*")
    if not has_duplicate_representatives:
        return unique_rows
    tied_rows = join_lookup(
        keyed, duplicates.where("leads"), ["identity"], row_counts="rows"
    )
    deduplicated = tied_rows.groupBy("identity").agg(
        F.min_by("row", F.expr("string(row)")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values within ``max_distance`` bits.

    Every such pair is connected, either directly or transitively.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the fuzzy keys cover distances from 0 to {MAX_DISTANCE} bits"
        )
    fuzzy_keys = F.arrow_udf(_compute_fuzzy_key_array, "array<bigint>")("fingerprint")
    keyed = fingerprints.select("fingerprint", F.explode(fuzzy_keys).alias("key"))
    # Buckets are bounded for any corpus size: a key has only the distinct values near its two codewords.
    with_bucket_size = keyed.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    collisions = checkpoint(with_bucket_size.where(F.col("size") > 1))

    small_buckets = collisions.where(F.col("size") <= MAX_PAIRWISE_BUCKET_SIZE).select(
        "key", "fingerprint"
    )
    pairs = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .where("a < b")
        .drop("key")
    )
    hot_key_fingerprints = (
        collisions.where(F.col("size") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.union(_link_through_midpoints(hot_key_fingerprints))
    return candidates.where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )


def _link_through_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Split oversized buckets by the value before Golay decoding, and link each part as a star graph.

    Two fingerprints within two bits have a midpoint within one bit of both. At most 65 fingerprints
    share a midpoint, all within two bits of each other, so linking them to the one nearest the
    midpoint preserves connectivity.
    """
    flip_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    exploded = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(flip_masks).alias("flip")
    )
    midpoint_window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    centre = F.first("a").over(midpoint_window.orderBy(F.col("flip") != 0, "a"))
    return exploded.select("a", centre.alias("b")).where("a != b")


def _find_group_representatives(
    fingerprints: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row group with its row count, ``rows``, and ``leader``.

    ``leader`` is the group's representative: its smallest ``id_col`` value.
    """
    by_fingerprint = fingerprints.groupBy("fingerprint")
    nodes = checkpoint(
        by_fingerprint.agg(F.min(id_col).alias("first"), F.count("*").alias("rows"))
    )
    components = connected_components(link_fingerprints(nodes, max_distance), "a", "b")
    component_lookup = components.select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = (
        nodes.join(component_lookup, "fingerprint", "left")
        .where((F.col("rows") > 1) | F.col("component").isNotNull())
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(members, representatives, ["component"]).select(
        "fingerprint", "rows", "leader"
    )


def _compute_fuzzy_key_array(fingerprints: pa.Array) -> pa.Array:
    keys = golay.compute_fuzzy_keys(fingerprints.to_numpy())
    return pa.ListArray.from_arrays(keys.offsets, keys.values)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_index, raw in enumerate(texts.cast(pa.binary()).to_pylist()):
        shingles = map(b" ".join, iter_shingles(raw.lower().split(), shingle_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row_index] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))

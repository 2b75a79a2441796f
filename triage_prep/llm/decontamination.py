"""Detect benchmark contamination in documents.

A passage matches an item if it contains enough of the item's shingles, by weight. Each item's
rarest shingles are its anchors, chosen so that the remaining shingles cannot reach the similarity
threshold on their own. Every match therefore contains an anchor, however it was edited (the prefix
filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", 2006).

Every document shingle is looked up in a hash index of the anchors. Only the passages around the
hits are verified against the actual words, and the result equals that of an exhaustive search.

The search does not shuffle documents. A benchmark too large for one index is processed in blocks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.llm.batches import apply_text_kernel, sanitize_text
from triage_prep.llm.words import (
    Words,
    bucketize_hashes,
    chained,
    split_alphanumeric_words,
    iter_shingles,
)
from triage_prep.operators.joins import join_lookup
from triage_prep.operators.ordering import with_exclusive_prefix_sum
from triage_prep.workspace import checkpoint, store_with_aggregates

# Bytes of benchmark text per index block. Items are assigned to blocks by their start offset.
BLOCK_BYTES = 2**20

_BUCKET_BITS = 22
_SEARCH_SLICE_BYTES = 2**18
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)


class MatchCriteria(NamedTuple):
    """Settings for matching a passage to an item. ``min_similarity`` must be above 0."""

    shingle_words: int = 5
    min_similarity: float = 0.8


class HashIndex:
    """Exact-match index of 64-bit hashes that supports duplicates."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        # Nearly all queries fall into an empty bucket and can skip the binary search.
        self._occupied = np.zeros(1 << _BUCKET_BITS, bool)
        self._occupied[bucketize_hashes(hashes, _BUCKET_BITS)] = True

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a (query index, stored hash index) pair for every match."""
        query_indices = np.flatnonzero(
            self._occupied.take(bucketize_hashes(queries, _BUCKET_BITS))
        )
        cursors = np.searchsorted(self._sorted, queries[query_indices], "left")
        stops = np.searchsorted(self._sorted, queries[query_indices], "right")
        # Advance one entry per query at a time, so duplicate hashes need no extra memory.
        while (active := cursors < stops).any():
            query_indices = query_indices[active]
            cursors = cursors[active]
            stops = stops[active]
            yield from zip(query_indices.tolist(), self._order[cursors].tolist())
            cursors += 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    ``similarity`` is the weighted fraction of the item's shingles found in the best item-length
    passage, which starts at ``first_word``. Ties go to the earliest passage. Words are lowercased
    runs of letters and digits. Shingles are weighted by inverse document frequency (IDF) across
    items, so boilerplate shared by a benchmark's items cannot cause a match.

    An item shorter than one shingle matches only a document with exactly the same words. Null
    texts and texts without words never match, on either side. Duplicate documents produce
    duplicate rows; duplicate items do not. Null ids are preserved, empty input returns no rows,
    and other columns are ignored.
    """
    matches = _find_matches(
        docs, F.col(doc_id).alias("doc_id"), text, _Benchmark(benchmark, criteria)
    )
    return matches.select("doc_id", "item_id", "first_word", "similarity")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    text: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all columns and duplicate rows."""
    items = _Benchmark(benchmark, criteria)
    if items.blocks == 1:
        return docs.where(F.size(items.matches(0, text)) == 0)
    digest = F.md5(sanitize_text(text)).alias("digest")
    match_counts = _find_matches(docs, digest, text, items).groupBy("digest").count()
    joined = join_lookup(
        docs.select(digest, F.struct("*").alias("row")),
        match_counts,
        ["digest"],
        "left",
    )
    return joined.where(F.col("count").isNull()).select("row.*")


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive word ``hashes``."""
    n_shingles = max(len(hashes) - size + 1, 0)
    return reduce(chained, (hashes[i : i + n_shingles] for i in range(size)))


def _select_anchor_shingles(weights: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the indices of enough top-weighted shingles that every match must contain one."""
    ascending_order = np.argsort(weights, kind="stable")
    cumulative_fractions = np.cumsum(weights[ascending_order]) / weights.sum()
    # The tolerance covers a similarity that reaches the threshold only after rounding.
    return ascending_order[cumulative_fractions >= min_similarity - 1e-8]


def _find_matches(
    docs: DataFrame, key: Column, text: str, items: "_Benchmark"
) -> DataFrame:
    block_matches = (
        docs.select(key, F.inline(items.matches(block, text)))
        for block in range(items.blocks)
    )
    # Checkpointing a block's matches releases its index before the next one is loaded.
    return (
        next(block_matches)
        if items.blocks == 1
        else reduce(DataFrame.union, map(checkpoint, block_matches))
    )


class _Benchmark:
    """Benchmark items and their shingle weights, stored in blocks of bounded size."""

    def __init__(self, benchmark: DataFrame, criteria: MatchCriteria):
        if criteria.min_similarity <= 0:
            raise ValueError(
                "min_similarity must be above 0, or every text would match every item"
            )

        def extract_shingles(texts: pa.Array) -> pa.Array:
            words = split_alphanumeric_words(texts)
            word_lists = (
                words.between(start, stop) for start, stop in pairwise(words.offsets)
            )
            shingle_lists = [
                list(map(b" ".join, iter_shingles(w, criteria.shingle_words)))
                for w in word_lists
            ]
            return pa.array(shingle_lists, pa.list_(pa.binary()))

        sanitized = benchmark.select(
            F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        with_sizes = (
            sanitized.where("text != ''")
            .distinct()
            .withColumn("bytes", F.octet_length("text"))
        )
        with_offsets = with_exclusive_prefix_sum(
            with_sizes, ["item_id", "text"], "bytes", "start"
        )
        items, (n_items, last_start) = store_with_aggregates(
            with_offsets, F.count("*"), F.max("start")
        )

        shingles_col = apply_text_kernel(
            extract_shingles, pa.list_(pa.binary()), "text"
        )
        shingles = items.select(
            "start", F.posexplode(shingles_col).alias("place", "shingle")
        )
        idf = F.log1p(n_items / F.count_distinct("start")).alias("weight")
        weighted = join_lookup(
            shingles, shingles.groupBy("shingle").agg(idf), ["shingle"]
        )
        ordered_weights = F.sort_array(F.collect_list(F.struct("place", "weight")))[
            "weight"
        ]
        weights = weighted.groupBy("start").agg(ordered_weights.alias("weights"))

        self.blocks = (last_start or 0) // BLOCK_BYTES + 1
        self._items = checkpoint(items.join(weights, "start"))
        self._criteria = criteria

    def matches(self, block: int, text: str) -> Column:
        """Return an array column of each text's matches against the items in ``block``."""
        items = self._items.where(F.floor(F.col("start") / BLOCK_BYTES) == block)
        matcher = _BenchmarkMatcher(items.toArrow().sort_by("start"), self._criteria)
        return apply_text_kernel(
            matcher.search, _MATCHES_TYPE, text, _SEARCH_SLICE_BYTES
        )


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        self._items = items.select(["item_id", "weights"])
        self._criteria = criteria
        self._words = split_alphanumeric_words(items["text"].combine_chunks())
        self._tiny_items: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        hashes = hash_shingles(self._words.hashes(), criteria.shingle_words)
        anchor_positions, self._owners = [], []
        for item, (start, stop) in enumerate(pairwise(self._words.offsets)):
            if stop - start < criteria.shingle_words:
                self._tiny_items[tuple(self._words.between(start, stop))].append(item)
                continue
            anchors = _select_anchor_shingles(
                items["weights"][item].values.to_numpy(), criteria.min_similarity
            )
            _, unique_indices = np.unique(hashes[start + anchors], return_index=True)
            anchor_positions += (start + anchors[unique_indices]).tolist()
            self._owners += [item] * len(unique_indices)
        self._anchor_hashes = hashes[anchor_positions]

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self._anchor_hashes)

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_alphanumeric_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (row, item), positions in sorted(self._candidates(words).items()):
            passages = self._passages(words, row, item, sorted(positions))
            similarity, first_word = max(
                passages, key=lambda passage: passage[0], default=(0, 0)
            )
            if similarity >= self._criteria.min_similarity:
                matches[row].append(
                    (self._items["item_id"][item].as_py(), first_word, similarity)
                )
        return pa.array(matches, _MATCHES_TYPE)

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map each candidate (row, item) pair to the word positions of its anchor hits."""
        hashes = hash_shingles(words.hashes(), self._criteria.shingle_words)
        lengths = np.diff(words.offsets)
        candidates = defaultdict(set)
        word_to_row = np.repeat(np.arange(len(lengths)), lengths)
        for position, anchor_index in self._index.search(hashes):
            candidates[word_to_row[position], self._owners[anchor_index]].add(position)
        for row in np.flatnonzero(lengths < self._criteria.shingle_words):
            doc_words = tuple(words.between(*words.offsets[row : row + 2]))
            for item in self._tiny_items.get(doc_words, ()):
                candidates[row, item].add(words.offsets[row])
        return candidates

    def _passages(
        self, words: Words, row: int, item: int, positions: list[int]
    ) -> Iterator[tuple[float, int]]:
        """Yield (similarity, word offset) for each item-length passage overlapping a candidate."""
        size, (doc_start, doc_stop) = (
            self._criteria.shingle_words,
            words.offsets[row : row + 2].tolist(),
        )
        item_words = self._words.between(*self._words.offsets[item : item + 2])
        item_shingles = list(iter_shingles(item_words, size))
        item_length = len(item_words)
        weights = dict(zip(item_shingles, self._items["weights"][item].as_py()))
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 3 * item_length) + 1
        ):
            start, stop = max(doc_start, cluster[0] - item_length), min(
                doc_stop, cluster[-1] + 2 * item_length
            )
            doc_shingles = list(iter_shingles(words.between(start, stop), size))
            scores = _iter_containment_scores(item_shingles, weights, doc_shingles)
            yield from (
                (score, start - doc_start + i) for i, score in enumerate(scores)
            )


def _iter_containment_scores(
    item_shingles: list[tuple], weights: dict, doc_shingles: list[tuple]
) -> Iterator[float]:
    """Yield the item's weighted multiset containment in each item-length sliding window."""
    missing = Counter(item_shingles)
    matched_weight = 0.0
    total_weight = sum(map(weights.get, item_shingles))
    window_size = min(len(item_shingles), len(doc_shingles))
    for i, shingle in enumerate(doc_shingles):
        if shingle in missing:
            matched_weight += weights[shingle] * (missing[shingle] > 0)
            missing[shingle] -= 1
        if i >= window_size and (outgoing := doc_shingles[i - window_size]) in missing:
            missing[outgoing] += 1
            matched_weight -= weights[outgoing] * (missing[outgoing] > 0)
        if i >= window_size - 1:
            yield round(matched_weight / total_weight, 9)

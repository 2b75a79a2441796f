"""Vectorized byte-level BPE encoding that applies merges to a batch of words at once.

A word-by-word encoder repeatedly scans each word for its lowest-ranked pair. Here, each task
concatenates the distinct words in its partition and builds an inverted index of the positions of
all mergeable pairs. It then makes a single pass over the merges in rank order. Each merge is
applied at its indexed positions, and only the two pairs adjacent to a merged token are reindexed.

Words repeat throughout a corpus, so a single cluster-wide merge pass would save little and would
require shuffling every word. Texts are therefore encoded within their input partitions.
"""

import base64
import heapq
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.llm import spans
from triage_prep.llm.batches import (
    RaggedArray,
    to_binary_array,
    to_struct_array,
    to_ragged_bytes,
    sizes_to_offsets,
    with_kernel_columns,
)

# Batch size for one merge pass. Each pass visits thousands of merges, so batches should be as large
# as memory allows. A worker needs about 35 times this much memory. Token IDs are unaffected.
REPLAY_BYTES = 3 * 2**20

_NO_MERGE = -1
_ENCODED_TYPE = pa.struct({"token_ids": pa.list_(pa.int32())})
_ROUND_TRIP_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()}
)


class Ranks(NamedTuple):
    """A trained BPE vocabulary in which each token's ID is also its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    # Sorted keys (``left * len(tokens) + right``) of all mergeable pairs, and the merged token IDs.
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Ranks":
        vocab_size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_pos]] * vocab_size + ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        pair_keys, merged_ids = np.array(
            [*merges, (vocab_size * vocab_size, _NO_MERGE)]
        ).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        tokens = pa.array(map(tokens_by_rank.get, range(vocab_size)), pa.binary())
        return cls(tokens, byte_ids, pair_keys.copy(), merged_ids.astype(np.int32))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or -1 if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], _NO_MERGE
        )


def encode(
    docs_df: DataFrame, ranks: Ranks, text: str = "text", decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each ``spans.SPLIT_PATTERN`` match independently.

    The pattern is matched over the whole text, and no special tokens are used. If ``decoded`` is
    true, also add the bytes that ``decode`` would return, avoiding a second round trip to Python.

    Null or empty text yields an empty array. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Other columns are preserved unless they share
    a name with an added column.
    """
    kernel = partial(
        _encode_texts, ranks, spans.create_worker_cache(docs_df.sparkSession), decoded
    )
    return with_kernel_columns(
        docs_df,
        kernel,
        _ROUND_TRIP_TYPE if decoded else _ENCODED_TYPE,
        text,
        REPLAY_BYTES,
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token IDs to bytes. Return null if the array is null or has a null or unknown ID."""

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(ranks, id_lists)

    return decoded(token_ids)


def apply_merges(ranks: Ranks, words: RaggedArray) -> RaggedArray:
    """Apply BPE merges to ``words``, given as non-empty byte sequences, and return token IDs."""
    # Tokens form a linked list over byte positions; a merged token is stored at its first byte.
    token_ids = ranks.byte_ids[words.values]
    num_bytes = len(token_ids)
    next_pos = np.arange(1, num_bytes + 2, dtype="i4")
    prev_pos = np.arange(-1, num_bytes, dtype="i4")
    is_word_start = np.zeros(num_bytes + 1, bool)
    is_active = np.ones(num_bytes, bool)
    is_word_start[words.offsets] = True

    # The inverted index maps merge ranks to pair positions. It uses lazy deletion: an entry is
    # stale once ``pair_ranks`` changes at its position, so it never has to be found and removed.
    pair_ranks = np.full(num_bytes, _NO_MERGE, np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray, merge_ranks: np.ndarray) -> None:
        pair_ranks[positions] = merge_ranks
        order = merge_ranks.argsort()
        positions = positions[order]
        merge_ranks = merge_ranks[order]
        group_starts = (
            merge_ranks != np.concatenate(([_NO_MERGE], merge_ranks[:-1]))
        ).nonzero()[0]
        bounds = [*group_starts.tolist(), len(merge_ranks)]
        for rank, start, stop in zip(
            merge_ranks[group_starts].tolist(), bounds, bounds[1:]
        ):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[start:stop])

    pair_starts = np.flatnonzero(~is_word_start[1:]).astype(np.int32)
    byte_merges = ranks.merge_of(ranks.byte_ids[:, None], ranks.byte_ids)
    index_pairs(
        pair_starts,
        byte_merges[words.values[pair_starts], words.values[pair_starts + 1]],
    )
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left = np.concatenate(positions_by_rank.pop(rank))
        left = left[pair_ranks[left] == rank]
        if not len(left):
            continue
        left = _select_non_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        successors = next_pos[right]
        token_ids[left], next_pos[left], prev_pos[successors], is_active[right] = (
            rank,
            successors,
            left,
            False,
        )
        pair_ranks[left] = pair_ranks[right] = _NO_MERGE
        affected_pos = np.concatenate(
            (prev_pos[left[~is_word_start[left]]], left[~is_word_start[successors]])
        )
        index_pairs(
            affected_pos,
            ranks.merge_of(token_ids[affected_pos], token_ids[next_pos[affected_pos]]),
        )
    return RaggedArray(token_ids[is_active], sizes_to_offsets(is_active)[words.offsets])


def _select_non_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Deduplicate positions and, in overlapping runs ("aaaaa"), keep every other pair from the left."""
    left.sort()
    left = left[np.concatenate(([True], left[1:] != left[:-1]))]
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left[(indices - run_starts) % 2 == 0]


def _encode_spans(ranks: Ranks, new_spans: pa.Array) -> RaggedArray:
    matches = list(
        map(regex.compile(spans.SPLIT_PATTERN).findall, new_spans.to_pylist())
    )
    ids = apply_merges(
        ranks, to_ragged_bytes(pa.array(chain.from_iterable(matches), pa.string()))
    )
    return RaggedArray(
        ids.values,
        ids.offsets[sizes_to_offsets(np.fromiter(map(len, matches), np.int64))],
    )


def _encode_texts(
    ranks: Ranks, known: Broadcast, decoded: bool, texts: pa.Array
) -> pa.Array:
    ids = spans.encode_by_span(texts, partial(_encode_spans, ranks), known.value)
    id_lists = pa.ListArray.from_arrays(ids.offsets, ids.values)
    if decoded:
        return to_struct_array(
            _ROUND_TRIP_TYPE, id_lists, _decode_lists(ranks, id_lists)
        )
    return to_struct_array(_ENCODED_TYPE, id_lists)


def _decode_lists(ranks: Ranks, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = ranks.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(ranks.tokens)))
    )
    unknown_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
    is_invalid[np.searchsorted(offsets, unknown_positions, "right") - 1] = True
    token_bytes = to_ragged_bytes(tokens.fill_null(b""))
    decoded = to_binary_array(token_bytes.values, token_bytes.offsets[offsets])
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))

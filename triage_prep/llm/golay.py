"""Fuzzy hash keys from the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding therefore maps nearby words to the same 12-bit index, except across
the boundary between two codewords. Also decoding a word's 23 neighbours covers that case with at
most six distinct indices (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a
fault-tolerant indexing", 2000).
"""

from itertools import combinations

import numpy as np

from triage_prep.llm.batches import RaggedArray, sizes_to_offsets

LENGTH, INDEX_BITS, CHECK_BITS = 23, 12, 11

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101

# (bit offset, width) for each of the three segments of a 64-bit fingerprint.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks giving a word's own codeword, then five neighbouring ones."""
    bit_masks = [1 << bit for bit in range(LENGTH)]
    error_patterns = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    corrections = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbour_corrections = (
        corrections[_compute_syndromes(corrections[:, None] ^ bit_masks)] ^ bit_masks
    )
    return np.array(
        [
            [primary, *(sorted(set(alternatives) - {primary}) or [primary] * 5)]
            for primary, alternatives in zip(
                corrections.tolist(), neighbour_corrections.tolist()
            )
        ]
    )


_CORRECTIONS = _build_correction_table()


def get_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: its own, then those of its one-bit neighbours."""
    return (words[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]) >> CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> RaggedArray:
    """Return 3 to 33 distinct keys per 64-bit fingerprint.

    Any two fingerprints within Hamming distance 2 share a key. Two differing bits leave at least
    one of the three segments unchanged, so each segment in turn is used as the exact part of a key.
    The rest of the key is the codeword indices of the other two segments after at most one bit
    flip, since one flip on each side makes the fingerprints equal. Keys have 45 bits, and the
    collision probability for two unrelated fingerprints is about 2**-37.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [get_nearby_codeword_indices(segment) for segment in segments]
    columns = []
    for i, segment in enumerate(segments):
        prefix = (segment[:, None] << 2 | i) << 2 * INDEX_BITS
        first = indices[i - 1] << INDEX_BITS
        second = indices[i - 2]
        columns += [
            prefix | first | second[:, :1],
            prefix | first[:, :1] | second[:, 1:],
        ]
    keys = np.sort(np.hstack(columns))
    distinct_mask = np.diff(keys, prepend=-1) != 0
    return RaggedArray(keys[distinct_mask], sizes_to_offsets(distinct_mask.sum(axis=1)))

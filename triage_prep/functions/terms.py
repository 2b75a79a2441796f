"""Vectorized tokenization and feature hashing of Arrow batches, without per-term Python objects."""

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GAP, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if c > "\x7f" or c.isalpha() or c == "_"
        else _DIGIT if c.isdigit() else _GAP
    )
    for c in map(chr, range(256))
)
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)


class Terms(NamedTuple):
    """Strings paired with their row indices in the batch, in ascending row order."""

    rows: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, lists: pa.Array) -> "Terms":
        """Flatten a list array, recording the row index of each element."""
        return cls(pc.list_parent_indices(lists).to_numpy(), lists.flatten())

    def where(self, mask: np.ndarray) -> "Terms":
        """Return the terms for which ``mask`` is true."""
        return Terms(self.rows[mask], self.texts.filter(mask))


def words(lines: Terms) -> Terms:
    """Tokenize lines into runs of letters and underscores, and runs of digits masked with zeros.

    All non-ASCII characters are treated as letters.
    """
    data, offsets = _get_bytes_and_offsets(
        pc.binary_join_element_wise(lines.texts, "", "\n")
    )
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    run_offsets = np.r_[
        0, np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    ].astype(np.int32)
    buffers = pa.py_buffer(run_offsets), pa.py_buffer(data.translate(_DIGITS_TO_ZERO))
    runs = pa.StringArray.from_buffers(len(run_offsets) - 1, *buffers)
    rows = np.repeat(lines.rows, np.diff(np.searchsorted(run_offsets[:-1], offsets)))
    return Terms(rows, runs).where(byte_classes[run_offsets[:-1]] != _GAP)


def build_bigrams(unigrams: Terms) -> Terms:
    """Pair each word with the previous one, using an empty string for a row's first word."""
    is_first = np.diff(unigrams.rows, prepend=-1) > 0
    previous = unigrams.texts.take(
        pa.array(np.arange(len(is_first)) - 1, mask=is_first)
    )
    bigrams = pc.binary_join_element_wise(
        previous, unigrams.texts, " ", null_handling="replace"
    )
    return Terms(unigrams.rows, bigrams)


def build_hashed_vectors(
    term_groups: Iterable[Terms], row_count: int, size: int
) -> pa.Array:
    """Hash each row's terms into a sparse vector, matching the output of a binary ``HashingTF``."""
    flat_indices = []
    for rows, texts in term_groups:
        encoded = texts.dictionary_encode()
        flat_indices.append(
            rows * size
            + (_murmur3(encoded.dictionary) % size)[encoded.indices.to_numpy()]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    offsets = np.searchsorted(flat_indices, np.arange(row_count + 1) * size).astype(
        np.int32
    )
    vector_fields = [
        np.zeros(row_count, np.int8),
        np.full(row_count, size, np.int32),
        pa.ListArray.from_arrays(offsets, (flat_indices % size).astype(np.int32)),
        pa.ListArray.from_arrays(offsets, np.ones(len(flat_indices))),
    ]
    return pa.StructArray.from_arrays(vector_fields, VectorUDT.sqlType().names)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    (joined,) = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")
    return joined.as_buffer().to_pybytes(), offsets


def _murmur3(texts: pa.Array, seed: int = 42) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each text."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    def scramble(blocks: np.ndarray) -> np.ndarray:
        return rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593

    data, offsets = _get_bytes_and_offsets(texts)
    blocks_by_offset = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=1)
    lengths = np.diff(offsets).astype(np.uint32)
    hashes = np.full(len(texts), seed, np.uint32)
    active = np.arange(len(texts))
    for end in range(4, lengths.max(initial=0) + 1, 4):
        active = active[lengths[active] >= end]
        mixed = hashes[active] ^ scramble(blocks_by_offset[offsets[active] + (end - 4)])
        hashes[active] = rotate_left(mixed, 13) * 5 + 0xE6546B64
    tail_lengths = lengths % 4
    hashes ^= (
        scramble(
            blocks_by_offset[offsets[1:] - tail_lengths] & ((1 << 8 * tail_lengths) - 1)
        )
        ^ lengths
    )
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ hashes >> shift) * factor
    return hashes.view(np.int32)

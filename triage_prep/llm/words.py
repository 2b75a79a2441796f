"""Vectorised word splitting, word hashing and character n-gram hashing for batches of texts."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triage_prep.llm.batches import (
    RaggedArray,
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
)

# Constants from the SplitMix64 generator; all are odd.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_NON_ASCII = bytes(range(128, 256))


def _build_byte_class_table(*classes: bytes) -> bytes:
    """Build a translation table mapping each byte to its 1-based class id, or 0 if it has none."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


_LETTER_BYTES = string.ascii_letters.encode() + _NON_ASCII
_WORD_BYTES = _LETTER_BYTES + string.digits.encode()
_LETTER_TABLE = _build_byte_class_table(_LETTER_BYTES)
_WORD_TABLE = _build_byte_class_table(_WORD_BYTES)
_WORD_AND_PUNCTUATION_TABLE = _build_byte_class_table(
    _WORD_BYTES, string.punctuation.encode()
)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word's bytes, computed from prefix sums."""
        powers = np.cumprod(np.full(len(self.data), _GOLDEN, np.uint64))
        prefix_sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(powers * self.data, out=prefix_sums[1:])
        # Make hashes position-independent: scale each to the buffer's end, then divide that out.
        end_aligned = (prefix_sums[self.ends] - prefix_sums[self.starts]) * powers[
            ::-1
        ][self.starts]
        return mix_hashes(end_aligned * np.uint64(pow(_GOLDEN, -len(powers), 2**64)))

    def between(self, start_index: int, stop_index: int) -> list[bytes]:
        """Return the words from ``start_index`` (inclusive) to ``stop_index`` (exclusive)."""
        data = self.data.data
        spans = zip(
            self.starts[start_index:stop_index].tolist(),
            self.ends[start_index:stop_index].tolist(),
        )
        return [bytes(data[start:end]) for start, end in spans]

    def distinct(self) -> tuple[pa.Array, RaggedArray]:
        """Dictionary-encode the words, returning the vocabulary and each text's indices into it."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words = to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), self.offsets)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits, in any script."""
    return _extract_words(_normalize_texts(texts, r"\pL\pM\pN"), _WORD_TABLE)


def split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, in any script."""
    return _extract_words(_normalize_texts(texts, r"\pL\pM"), _LETTER_TABLE)


def split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts into words and ASCII punctuation runs, dropping whitespace and keeping case."""
    return _extract_words(texts, _WORD_AND_PUNCTUATION_TABLE)


def iter_shingles(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over shingles of ``size`` words. Shorter input yields one; empty input yields none."""
    return zip(*(words[offset:] for offset in range(min(size, len(words)))))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(_MIX_1)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(_MIX_2)
    return hashes ^ (hashes >> 31)


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's hash with its next element from ``following``."""
    return hashes * np.uint64(_MIX_1) + following


def bucketize_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2**bits`` buckets."""
    return (hashes * np.uint64(_GOLDEN) >> 64 - bits).astype(np.int32)


def hash_char_ngrams(words: pa.Array, sizes: Sequence[int], bits: int) -> RaggedArray:
    """Return each word's character n-gram buckets, using ``<`` and ``>`` as boundary markers."""
    marked_words = pc.binary_join_element_wise("<", words.view(pa.string()), ">", "")
    lengths = pc.utf8_length(marked_words).to_numpy()
    text = to_ragged_bytes(marked_words).values.tobytes().decode() + " " * max(sizes)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    num_chars = int(lengths.sum())
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(num_chars)

    hashes = np.zeros(num_chars, np.uint64)
    buckets = {}
    for size in range(1, max(sizes) + 1):
        hashes = chained(hashes, code_points[size - 1 : size - 1 + num_chars])
        if size in sizes:
            buckets[size] = bucketize_hashes(hashes, bits)
    fits_in_word = np.column_stack([remaining_chars >= size for size in buckets])
    ngram_counts = sum(np.maximum(lengths - size + 1, 0) for size in buckets)
    return RaggedArray(
        np.column_stack(list(buckets.values()))[fits_in_word],
        sizes_to_offsets(ngram_counts),
    )


def _normalize_texts(texts: pa.Array, allowed_classes: str) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters outside ``allowed_classes`` with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7F{allowed_classes}]", " "
    )


def _extract_words(texts: pa.Array, class_table: bytes) -> Words:
    data, offsets = to_ragged_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, offsets)
    )

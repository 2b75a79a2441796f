"""Cache tokenization so that each distinct text span is encoded once.

A byte-level tokenizer encodes each match of its split pattern independently, and the same matches
recur throughout a corpus. Texts are split with vectorized operations at positions guaranteed to be
match boundaries. Only spans missing from the worker's cache are passed to the tokenizer.
"""

import string
from collections.abc import Callable
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from triage_prep.llm.batches import RaggedArray, to_binary_array, to_ragged_bytes

# The pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limits keep each worker's cache below 100 MB. Uncached spans are encoded once per slice.
MAX_KNOWN_SPANS = 400_000
MAX_CACHED_SPAN_BYTES = 16

_LETTER, _STOP, _OPENING = 1, 2, 4
_BYTE_CLASSES = {
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?",
    # Excludes the UTF-8 lead bytes C2, E1, E2 and E3, which can start a whitespace character.
    _OPENING: (string.ascii_letters + string.digits).encode()
    + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag in _BYTE_CLASSES if byte in _BYTE_CLASSES[flag])
    for byte in range(256)
)


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict, giving each Python worker its own copy that persists across tasks.

    Use it only for caching: a new worker starts with an empty dict and must give the same results.
    """
    return spark.sparkContext.broadcast({})


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans, and return the spans and the index of each text's first span.

    ``SPLIT_PATTERN`` splits each span the same way in isolation as within its text.
    """
    data, offsets = to_ragged_bytes(texts)
    byte_flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_letter, is_punct, can_start_word = (
        byte_flags & flag > 0 for flag in _BYTE_CLASSES
    )
    can_start_word[offsets[offsets < len(data)]] = False
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & 0x1F != 0x17)
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split before a word's leading space, before its trailing punctuation, and between ".\n" and a word.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[2:-1] |= is_punct[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_by_span(
    texts: pa.Array,
    encode: Callable[[pa.Array], RaggedArray],
    cache: dict[bytes, bytes],
) -> RaggedArray:
    """Return each text's 32-bit token ids, calling ``encode`` only on spans missing from ``cache``."""
    spans, offsets = cut(texts)
    dict_encoded = spans.dictionary_encode()
    unique_spans = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    packed_ids = np.fromiter(
        map(cache.get, unique_spans, repeat(b"")), object, len(unique_spans)
    )
    is_cache_miss = ~packed_ids.astype(bool)

    uncached_spans = dict_encoded.dictionary.filter(is_cache_miss).view(pa.string())
    packed_ids[is_cache_miss] = to_binary_array(*encode(uncached_spans)).to_numpy(
        zero_copy_only=False
    )
    new_entries = zip(unique_spans[is_cache_miss], packed_ids[is_cache_miss])
    cacheable_entries = (
        (span, ids) for span, ids in new_entries if len(span) <= MAX_CACHED_SPAN_BYTES
    )
    cache.update(islice(cacheable_entries, MAX_KNOWN_SPANS - len(cache)))

    id_bytes = to_ragged_bytes(
        pa.array(packed_ids, pa.binary()).take(dict_encoded.indices)
    )
    return RaggedArray(id_bytes.values.view(np.int32), id_bytes.offsets[offsets] // 4)

"""Subword (BPE) tokenisation with the models' vocabulary.

Merging pairs by score is a loop that no built-in function expresses, so it runs in an Arrow UDF. It
needs no shuffle: the vocabulary is fixed by the model, and is shipped to every task.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.sources.tables import collect_config_rows

# The vocabulary's reserved token ids, and the marker that represents a space.
START_ID = 1
FIRST_BYTE_ID = 3
SPACE_MARKER = "▁"

# Several times the size of the largest vocabularies in use.
MAX_PIECES = 1_000_000


class Vocabulary:
    """Subword pieces with their ids and scores. The space marker is stored as a plain space."""

    def __init__(self, pieces: Iterable[tuple[str, int, float]]):
        # Texts are split before each space marker, so a piece with a non-leading one never forms.
        self.pieces = {
            piece.replace(SPACE_MARKER, " "): (token_id, score)
            for piece, token_id, score in pieces
            if " " not in piece and SPACE_MARKER not in piece[1:]
        }
        # Whether a token can span two given bytes: inside a character, or inside some piece.
        self._spans = np.zeros((256, 256), dtype=bool)
        self._spans[:, 0x80:0xC0] = True
        for piece in self.pieces:
            encoded = np.frombuffer(piece.encode(), np.uint8)
            self._spans[encoded[:-1], encoded[1:]] = True

    def token_ids(self, text: Column) -> Column:
        """Tokenise ``text`` with a leading space and prepend the start id; null for null input."""

        @F.arrow_udf("array<bigint>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encode_batches(batches)

        return encode(F.concat(F.lit(" "), text))

    def token_count(self, text: Column) -> Column:
        """Return the length of ``token_ids`` without sending the ids back to the JVM."""

        @F.arrow_udf("int")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(pc.list_value_length, self._encode_batches(batches))

        return count(F.concat(F.lit(" "), text))

    def _encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Encode each distinct segment of a batch once, caching common ones across batches."""
        encode_segment = lru_cache(maxsize=2**16)(self._encode_stretch)
        for texts in batches:
            segments, text_offsets = self._cut(texts)
            dict_encoded = segments.dictionary_encode()
            ids_per_segment = [
                encode_segment(segment)
                for segment in dict_encoded.dictionary.to_pylist()
            ]
            ids = pa.array(ids_per_segment, pa.list_(pa.int64())).take(
                dict_encoded.indices
            )
            token_offsets = ids.offsets.to_numpy()[text_offsets]
            yield pa.ListArray.from_arrays(
                (token_offsets + np.arange(len(token_offsets))).astype(np.int32),
                np.insert(ids.values.to_numpy(), token_offsets[:-1], START_ID),
                mask=texts.is_null(),
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts wherever no token can span; return the segments and each text's start index.

        Segments are shorter than words and repeat far more often, even in addresses and timestamps.
        """
        normalised = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ").cast(
            pa.large_string()
        )
        _, offset_buffer, byte_buffer = normalised.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(normalised) + 1)
        content = np.frombuffer(byte_buffer, np.uint8, offsets[-1])
        is_boundary = np.ones(len(content) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._spans[content[:-1], content[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), byte_buffer
        )
        return segments, np.searchsorted(boundaries, offsets)

    def _encode_stretch(self, segment: str) -> list[int]:
        """Merge the top-scoring adjacent pair, leftmost first, until none is in the vocabulary."""
        size = len(segment)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[float, int, int, int]] = []

        def push_pair(middle: int) -> None:
            if 0 < middle < size:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if piece := self.pieces.get(segment[start:end]):
                    heapq.heappush(merge_heap, (-piece[1], start, middle, end))

        for middle in range(size):
            push_pair(middle)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_pair(start)
                push_pair(end)

        ids = []
        for start, end in end_by_start.items():
            symbol = segment[start:end]
            if piece := self.pieces.get(symbol):
                ids.append(piece[0])
            else:
                ids += [
                    FIRST_BYTE_ID + byte
                    for byte in symbol.replace(" ", SPACE_MARKER).encode()
                ]
        return ids


def read_vocabulary(token_pieces: DataFrame) -> Vocabulary:
    """Load the vocabulary from a table of ``piece``, ``token_id`` and ``score``."""
    table = token_pieces.select("piece", "token_id", "score")
    return Vocabulary(collect_config_rows(table, MAX_PIECES, "the vocabulary"))

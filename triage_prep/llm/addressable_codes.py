"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Each level has a bitmap of
continuation bits, and a value's rank (the number of set bits before it) is its index in the next
level. A rank directory limits each rank query to a few word reads (Brisaboa, Ladra and Navarro,
"DACs: bringing direct access to variable-length codes", 2013).
"""

from collections.abc import Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

# Frequent tokens have small ids. The last width is reused for any additional levels.
DEFAULT_CHUNK_WIDTHS = (9, 3, 4)

# Number of 64-bit bitmap words covered by each rank directory entry.
WORDS_PER_RANK_BLOCK = 8


class Level(NamedTuple):
    """A serialized DAC level. Values are little-endian and packed into words from the low bit."""

    width: int
    # 64-bit words of ``64 // width`` chunks each.
    chunks: bytes
    # 64-bit words of continuation bits; empty for the last level.
    bitmap: bytes
    # For each block of ``WORDS_PER_RANK_BLOCK`` bitmap words, the 32-bit count of earlier set bits.
    ranks: bytes


def encode(
    values: np.ndarray, widths: Sequence[int] = DEFAULT_CHUNK_WIDTHS
) -> list[Level]:
    """Encode unsigned 32-bit ``values`` as DAC levels."""
    levels, remaining = [], values.astype(np.uint32)
    width_iter = chain(widths, repeat(widths[-1]))
    while len(remaining):
        width = next(width_iter)
        chunks = _pack_chunks(remaining & (1 << width) - 1, width)
        remaining = remaining >> width
        has_next = remaining > 0
        levels.append(
            Level(width, chunks, *(_index(has_next) if has_next.any() else (b"", b"")))
        )
        remaining = remaining.compress(has_next)
    return levels


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values in order."""
    if not levels:
        return np.zeros(0, np.uint32)
    level = levels[0]
    words = np.frombuffer(level.chunks, "<u8")
    chunks = np.column_stack(
        [(words >> shift).astype(np.uint32) for shift in _get_bit_shifts(level.width)]
    )
    values = chunks.ravel()[:count] & (1 << level.width) - 1
    continuation_bits = np.unpackbits(
        np.frombuffer(level.bitmap, np.uint8), bitorder="little"
    )
    continued_positions = np.flatnonzero(continuation_bits.view(bool))
    values[continued_positions] |= (
        decode(levels[1:], len(continued_positions)) << level.width
    )
    return values


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at ``positions``, reading a few words per level for each."""
    level = levels[0]
    positions = positions.astype(np.uint64)
    word_index, slot = np.divmod(positions, 64 // level.width)
    words = np.frombuffer(level.chunks, "<u8")[word_index]
    values = words >> slot * level.width & (1 << level.width) - 1
    if level.bitmap:
        has_next = (
            np.frombuffer(level.bitmap, "<u8")[positions >> 6] >> (positions & 63) & 1
            == 1
        )
        values[has_next] |= (
            decode_at(levels[1:], _rank(level, positions[has_next])) << level.width
        )
    return values


def _get_bit_shifts(width: int) -> range:
    return range(0, 64 - width + 1, width)


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    shifts = _get_bit_shifts(width)
    slots = np.pad(chunks, (0, -len(chunks) % len(shifts))).reshape(-1, len(shifts))
    words = np.zeros(len(slots), "<u8")
    for slot, shift in zip(slots.T, shifts):
        words |= slot.astype(np.uint64) << shift
    return words.tobytes()


def _index(bits: np.ndarray) -> tuple[bytes, bytes]:
    """Pack ``bits`` into a bitmap and build its rank directory."""
    padded = np.pad(bits, (0, -len(bits) % (64 * WORDS_PER_RANK_BLOCK)))
    blocks = (
        np.packbits(padded, bitorder="little")
        .view("<u8")
        .reshape(-1, WORDS_PER_RANK_BLOCK)
    )
    popcounts = np.bitwise_count(blocks).sum(axis=1)
    return blocks.tobytes(), (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position in the level's bitmap."""
    block, bit_offset = np.divmod(positions.astype(np.int64), 64 * WORDS_PER_RANK_BLOCK)
    words = np.frombuffer(level.bitmap, "<u8").reshape(-1, WORDS_PER_RANK_BLOCK)[block]
    prefix_bits = np.clip(
        bit_offset[:, None] - 64 * np.arange(WORDS_PER_RANK_BLOCK), 0, 64
    ).astype(np.uint64)
    popcounts = np.where(
        prefix_bits > 0, np.bitwise_count(words << (64 - prefix_bits) % 64), 0
    )
    return np.frombuffer(level.ranks, "<u4")[block] + popcounts.sum(axis=1)

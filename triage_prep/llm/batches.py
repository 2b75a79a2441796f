"""Apply vectorized kernels to a text column in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the input text, so this bounds task memory.
SLICE_BYTES = 2**20


class RaggedArray(NamedTuple):
    """Lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each list, sum the ``weights`` indexed by its values."""
        non_empty = self.sizes() > 0
        sums = np.zeros(len(non_empty), weights.dtype)
        sums[non_empty] = np.add.reduceat(
            weights.take(self.values), self.offsets[:-1][non_empty]
        )
        return sums

    def spread(self, weights: np.ndarray, n_values: int) -> np.ndarray:
        """For each value, sum the ``weights`` of lists containing it (transpose of ``sums``)."""
        return np.bincount(self.values, np.repeat(weights, self.sizes()), n_values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array that has no nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype("<i4")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive lists up to a total size of ``limit``. A larger list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield ``texts`` in order, in slices of bounded size. Individual texts are never split."""
    return (
        texts[rows]
        for rows in iter_bounded_ranges(to_ragged_bytes(texts).offsets, max_bytes)
    )


def sanitize_text(column: Column | str) -> Column:
    """Normalize input for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    column: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of a text column, producing one value per text."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_text_slices(texts, max_bytes))

    return apply_to_slices(sanitize_text(column))


def to_struct_array(struct_type: pa.StructType, *columns) -> pa.StructArray:
    """Build a struct array from one array or list per field of ``struct_type``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[[pa.Array], pa.StructArray],
    return_type: pa.StructType,
    column: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the output fields of ``kernel`` as columns, replacing any with the same names."""
    fields = apply_text_kernel(kernel, return_type, column, max_bytes)
    return df.withColumns({field.name: fields[field.name] for field in return_type})

"""Store a corpus as a single stream of token ids, with random access to any token.

A store is a directory with two Parquet tables. Parquet serves only as a container, so that Spark's
commit protocol protects writes against executor loss on any file system.

- ``segments``: consecutive whole documents per row, ordered by ``shard``, ``segment``. Holds their
  ``doc_ids`` and ``lengths``, and their token ids as the binary ``levels`` of ``addressable_codes``.
- ``index``: the start offset of each segment in the stream. It is written last, so its presence
  marks the store as complete.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triage_prep.llm import addressable_codes
from triage_prep.llm.addressable_codes import DEFAULT_CHUNK_WIDTHS, Level
from triage_prep.llm.batches import (
    RaggedArray,
    to_binary_array,
    iter_bounded_ranges,
    sizes_to_offsets,
    iter_text_slices,
    sanitize_text,
)
from triage_prep.llm.file_tokenizer import FileTokenizer
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.operators.ordering import with_exclusive_prefix_sum

# Maximum tokens per segment, unless the segment is a single longer document.
SEGMENT_TOKENS = 2**17

_TOKENIZE_SLICE_BYTES = 4 * 2**20

_SEGMENT_KEY = ["shard", "segment"]
_LEVEL_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "chunks": pa.binary(),
        "bitmap": pa.binary(),
        "ranks": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "segment": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "levels": pa.list_(_LEVEL_TYPE),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    widths: Sequence[int] = DEFAULT_CHUNK_WIDTHS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's untruncated token ids plus ``end_id``, in ascending document id order.

    ``path`` must not already contain a store. The tokenizer adds no special tokens. Null or empty
    text is stored as just ``end_id``. Rows are not deduplicated; null ids sort first, and ties are
    broken by a hash of the text. Empty input produces an empty store. Other columns are ignored.
    """
    if not widths or not all(1 <= width <= 31 for width in widths):
        raise ValueError("chunk widths must lie between 1 and 31 bits")
    spark = docs.sparkSession
    df = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    # Duplicate rows are interchangeable, so salt them with the input partition id to reduce skew.
    df = df.withColumns({"digest": F.xxhash64("text"), "shard": F.spark_partition_id()})
    partitioned = df.repartitionByRange("doc_id", "digest", "shard")
    sharded = partitioned.sortWithinPartitions("doc_id", "digest").select(
        "doc_id", "text", F.spark_partition_id().alias("shard")
    )
    tokenizer = FileTokenizer(spark, tokenizer_file)
    pack = partial(_pack_segments, tokenizer, end_id, widths, SEGMENT_TOKENS)
    segments = sharded.mapInArrow(pack, from_arrow_schema(_SEGMENT_SCHEMA))
    segments.write.parquet(f"{path}/segments", compression="none")

    segment_sizes = _read_segments(spark, path).select(*_SEGMENT_KEY, "n_tokens")
    with_exclusive_prefix_sum(
        segment_sizes, _SEGMENT_KEY, "n_tokens", "start"
    ).write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``tokens``.

    ``tokens`` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    segment_starts = spark.read.parquet(f"{path}/index").drop("n_tokens")
    segments = join_lookup(
        _read_segments(spark, path),
        segment_starts,
        _SEGMENT_KEY,
        lookup_bytes=compute_size_bytes(segment_starts),
    )
    return segments.mapInArrow(_unpack_segments, from_arrow_schema(_DOCUMENT_SCHEMA))


def lookup_tokens(
    positions: DataFrame, path: str, position: str = "position"
) -> DataFrame:
    """Return ``position`` and ``token_id`` for each distinct position within the stored stream.

    Each token id is reconstructed from its own chunks, without decoding the whole segment.
    """
    spark = positions.sparkSession
    start_col = F.col("start")
    position_col = F.col("position")
    last_position = start_col + F.col("n_tokens") - 1
    # Bucketing the stream into fixed-size pages turns the range join into an equi-join.
    pages = F.sequence(
        F.floor(start_col / SEGMENT_TOKENS), F.floor(last_position / SEGMENT_TOKENS)
    )
    index = spark.read.parquet(f"{path}/index").withColumn("page", F.explode(pages))
    distinct_positions = positions.select(
        F.col(position).cast("bigint").alias("position")
    ).distinct()
    candidates = distinct_positions.withColumn(
        "page", F.floor(position_col / SEGMENT_TOKENS)
    ).join(index, "page")
    by_segment = candidates.where(
        position_col.between(start_col, last_position)
    ).groupBy(*_SEGMENT_KEY, "start")
    segment_positions = by_segment.agg(F.collect_list(position_col).alias("positions"))
    segments = join_lookup(
        _read_segments(spark, path).select(*_SEGMENT_KEY, "levels"),
        segment_positions,
        _SEGMENT_KEY,
    )
    return segments.mapInArrow(
        _lookup_segment_tokens, "position bigint, token_id bigint"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _pack_segments(
    encoder: FileTokenizer,
    end_id: int,
    widths: Sequence[int],
    segment_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segment_ids = count()
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"], _TOKENIZE_SLICE_BYTES):
            token_ids, offsets = encoder.encode(texts)
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_range in iter_bounded_ranges(offsets, segment_tokens):
                doc_offsets = offsets[doc_range.start : doc_range.stop + 1]
                segment = {
                    "shard": batch["shard"][0].as_py(),
                    "segment": next(segment_ids),
                    "n_tokens": doc_offsets[-1] - doc_offsets[0],
                    "doc_ids": [next(doc_ids) for _ in doc_offsets[1:]],
                    "lengths": np.diff(doc_offsets),
                    "levels": addressable_codes.encode(
                        token_ids[doc_offsets[0] : doc_offsets[-1]], widths
                    ),
                }
                yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)


def _iter_rows_with_levels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            yield row, [Level(**level) for level in row["levels"]]


def _unpack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, levels in _iter_rows_with_levels(batches):
        token_ids = addressable_codes.decode(levels, row["n_tokens"])
        offsets = sizes_to_offsets(row["lengths"])
        tokens = to_binary_array(token_ids.astype("<u4", copy=False), offsets)
        columns = [row["doc_ids"], row["start"] + offsets[:-1], row["lengths"], tokens]
        yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)


def _lookup_segment_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, levels in _iter_rows_with_levels(batches):
        positions = np.array(row["positions"], np.int64)
        token_ids = addressable_codes.decode_at(levels, positions - row["start"])
        yield pa.record_batch(
            {"position": positions, "token_id": token_ids.astype(np.int64)}
        )

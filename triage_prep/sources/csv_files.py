"""Parallel reader for multiline CSV files of any size.

A newline inside quotes doesn't end a record, so a task that starts in the middle of a file can't
find its record boundaries; Spark's own reader assigns such a file to a single task. This reader
uses two passes. The first computes each split's final quote state for both possible initial states
(outside and inside quotes). Chaining these transitions gives the actual initial state of every
split, and the second pass extracts the records. Headers and the few records that span splits are
reassembled from boundary fragments saved by the first pass. Only those fragments are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.workspace import checkpoint

# With the wrong initial quote state, a whole split can look like one record, so boundary fragments
# are capped at this size. If a real fragment is larger, the fragments are read in a separate pass.
MAX_EDGE_BYTES = 2**20

# A quote is special only at the start of a field, as in ``functions.csv_text``.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_PLAIN_TEXT = r'(?:[^",][^,]*)?'
_OPENS = rf'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}'
# Patterns for lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDS_QUOTED = (rf"\A{_OPENS}\z", rf'\A{_QUOTED_TEXT}(?:"{_PLAIN_TEXT},{_OPENS})?\z')


class CsvRecords(NamedTuple):
    # The first record of each file: ``file_id`` and ``record``.
    headers: DataFrame
    # All remaining records: ``file_id``, 1-based ``record_no`` and ``record``.
    body: DataFrame


def read_records(spark: SparkSession, root: str, **options: object) -> CsvRecords:
    """Read the non-empty, unparsed CSV records of the files under ``root`` that match ``options``.

    A file's id is the ``xxhash64`` of its ``_metadata.file_path``.
    """
    lines = (
        spark.read.options(**options)
        .text(root, lineSep="\n")
        .select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    summary_schema = """
        file_id long, split long, quoted long, ends_quoted long, begun long,
        has_edges boolean, first string, last string
    """
    split_summaries = checkpoint(lines.mapInArrow(_scan_splits, summary_schema))
    starts, has_boundary_fragments = _resolve_split_starts(split_summaries)

    broadcast_starts = spark.sparkContext.broadcast(starts)
    schema = "file_id long, split long, record_no long, record string"
    fragments = lines.mapInArrow(
        partial(_extract_record_fragments, broadcast_starts), f"{schema}, whole boolean"
    )
    is_complete_data_record = F.col("whole") & (F.col("record_no") > 0)
    if has_boundary_fragments:
        boundary_fragments = split_summaries.mapInArrow(
            partial(_extract_boundary_fragments, broadcast_starts), schema
        )
    else:
        boundary_fragments = fragments.where(~is_complete_data_record)
    merged_record = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "record")))["record"], "\n"
    )
    reassembled = boundary_fragments.groupBy("file_id", "record_no").agg(
        merged_record.alias("record")
    )
    reassembled = _strip_carriage_return(checkpoint(reassembled))
    complete_records = _strip_carriage_return(
        fragments.where(is_complete_data_record).select(*reassembled.columns)
    )
    headers = reassembled.where(F.col("record_no") == 0).drop("record_no")
    return CsvRecords(
        headers, complete_records.union(reassembled.where(F.col("record_no") > 0))
    )


def _resolve_split_starts(courses: DataFrame) -> tuple[dict, bool]:
    """Resolve each split's initial quote state and record offset, and whether all fragments were saved."""
    # Safe to collect: two rows per split, and the driver already holds the list of splits.
    summaries = {row[:3]: row for row in courses.drop("first", "last").collect()}
    starts, has_boundary_fragments = {}, True
    for file_id, splits in groupby(
        sorted({key[:2] for key in summaries}), itemgetter(0)
    ):
        quoted = record_offset = 0
        for _, split in splits:
            starts[file_id, split] = quoted, record_offset
            summary = summaries[file_id, split, quoted]
            quoted = summary.ends_quoted
            record_offset = record_offset + summary.begun
            has_boundary_fragments &= summary.has_edges
    return starts, has_boundary_fragments


def _strip_carriage_return(records: DataFrame) -> DataFrame:
    record = F.col("record")
    stripped = F.when(record.endswith("\r"), F.left(record, F.length(record) - 1))
    return records.withColumn("record", stripped.otherwise(record))


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Yield each ``(file_id, split)`` that a task reads, with an iterator over its line chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            keys = np.column_stack([batch["file_id"], batch["split"]])
            split_offsets = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *split_offsets, len(batch)]):
                yield tuple(keys[start].tolist()), batch["line"][start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_transitions(lines: pa.Array) -> list[np.ndarray]:
    """Return line masks: ends quoted if starting unquoted, ends quoted if starting quoted, non-empty."""
    masks = [pc.match_substring_regex(lines, pattern) for pattern in _ENDS_QUOTED]
    masks.append(pc.invert(pc.is_in(lines, pa.array(["", "\r"]))))
    return [mask.to_numpy(zero_copy_only=False) for mask in masks]


def _find_record_boundaries(
    transitions: list[np.ndarray], quoted: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return masks for record starts and continuation lines, and the final quote state."""
    from_outside, from_inside, has_text = transitions
    # Each line either resets the quote state to a fixed value, preserves it or toggles it.
    is_reset = np.append(True, from_outside == from_inside)
    toggle_counts = np.cumsum(np.append(quoted, from_outside))
    last_reset_index = np.maximum.accumulate(
        np.where(is_reset, np.arange(len(is_reset)), 0)
    )
    in_quotes = (toggle_counts - np.append(0, toggle_counts)[last_reset_index]) % 2 == 1
    return has_text & ~in_quotes[:-1], in_quotes[:-1], int(in_quotes[-1])


class _SplitScanState:
    """Scan state of a split for one initial quote state, including its first and last records."""

    def __init__(self, quoted: int):
        self.quoted = self.ends_quoted = quoted
        self.begun = 0
        self.first, self.last = [], []

    def advance(self, lines: pa.Array, transitions: list[np.ndarray]) -> None:
        is_start, is_continuation, self.ends_quoted = _find_record_boundaries(
            transitions, self.ends_quoted
        )
        # A record continued from an earlier split is numbered 0.
        record_numbers = np.where(
            is_start | is_continuation, self.begun + np.cumsum(is_start), -1
        )
        if is_start.any():
            self.begun, self.last = int(record_numbers.max()), []
        self.first = _extend_boundary_lines(
            self.first, lines, record_numbers == 1 - self.quoted
        )
        self.last = _extend_boundary_lines(
            self.last, lines, record_numbers == self.begun
        )

    def summary(self) -> dict:
        return {
            "quoted": self.quoted,
            "ends_quoted": self.ends_quoted,
            "begun": self.begun,
            "has_edges": None not in (self.first, self.last),
            "first": "\n".join(self.first or []),
            "last": "\n".join(self.last or []),
        }


def _extend_boundary_lines(
    fragment: list[str] | None, lines: pa.Array, mask: np.ndarray
) -> list[str] | None:
    """Return the fragment plus the lines selected by ``mask``, or None once over the size limit."""
    if fragment is None:
        return None
    new_lines = lines.filter(mask)
    size_bytes = sum(len(line.encode()) + 1 for line in fragment) + new_lines.nbytes
    return fragment + new_lines.to_pylist() if size_bytes <= MAX_EDGE_BYTES else None


def _scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the final state, record start count and boundary fragments per split and initial state."""
    for (file_id, split), chunks in _iter_splits(batches):
        # A file's first split always starts outside quotes.
        states = (
            [_SplitScanState(0), _SplitScanState(1)] if split else [_SplitScanState(0)]
        )
        for lines in chunks:
            transitions = _compute_quote_transitions(lines)
            for state in states:
                state.advance(lines, transitions)
        rows = [
            {"file_id": file_id, "split": split, **state.summary()} for state in states
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _extract_boundary_fragments(
    starts: Broadcast, courses: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's fragments of the file header and of records that span splits."""
    for summary in (row for batch in courses for row in batch.to_pylist()):
        key = summary["file_id"], summary["split"]
        quoted, record_offset = starts.value[key]
        if summary["quoted"] != quoted:
            continue
        fragments = {}
        if quoted or (summary["begun"] and not record_offset):
            fragments[record_offset - quoted] = summary["first"]
        if summary["ends_quoted"]:
            fragments[record_offset + summary["begun"] - 1] = summary["last"]
        for fragment in fragments.items():
            columns = [[value] for value in (*key, *fragment)]
            yield pa.record_batch(columns, ["file_id", "split", "record_no", "record"])


def _extract_record_fragments(
    starts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments; ``whole`` is true unless the record spans splits."""
    for key, chunks in _iter_splits(batches):
        quoted, record_offset = starts.value[key]
        lines = next(chunks)
        while lines is not None:
            next_chunk = next(chunks, None)
            is_start, is_continuation, ends_quoted = _find_record_boundaries(
                _compute_quote_transitions(lines), quoted
            )
            record_lines = lines.filter(is_start | is_continuation)
            offsets = [
                *[0] * quoted,
                *np.flatnonzero(is_start[is_start | is_continuation]),
                len(record_lines),
            ]
            has_carryover = ends_quoted and next_chunk is not None
            if has_carryover:
                offsets.pop()
                next_chunk = pa.concat_arrays([record_lines[offsets[-1] :], next_chunk])
            fragments = pc.binary_join(
                pa.ListArray.from_arrays(offsets, record_lines), "\n"
            )
            indices = np.arange(len(fragments))
            is_complete = (indices >= quoted) & (
                indices < len(fragments) - (ends_quoted and not has_carryover)
            )
            columns = [np.full(len(fragments), part) for part in key]
            columns += [indices + record_offset - quoted, fragments, is_complete]
            yield pa.record_batch(
                columns, ["file_id", "split", "record_no", "record", "whole"]
            )
            if len(fragments):
                quoted, record_offset = 0, record_offset + len(fragments) - quoted
            lines = next_chunk

"""Tests that sketch-based reports stay within their error bounds."""

import bisect

import pytest

from tests.support import read_table_rows, usable
from triage_prep.plans import profiling

pytestmark = pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])


def group_events_by_label(input_dir):
    groups = {}
    for row in usable(read_table_rows(input_dir, "security_events")):
        groups.setdefault(row["label_binary"], []).append(row)
    return groups


def test_length_quantiles_are_within_rank_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = group_events_by_label(input_dir)
    rows = profiling.approx_length_quantiles(spark, input_dir).collect()
    assert len(rows) == 5 * len(groups)
    for label, percentile, event_count, length in rows:
        lengths = sorted(len(row["message_sanitized"]) for row in groups[label])
        min_rank = bisect.bisect_left(lengths, length) + 1
        max_rank = bisect.bisect_right(lengths, length)
        tolerance = 0.001 * event_count + 1
        assert event_count == len(lengths) and length in lengths
        assert (
            min_rank - tolerance
            <= event_count * percentile / 100
            <= max_rank + tolerance
        )


def test_distinct_counts_are_within_two_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = group_events_by_label(input_dir)
    if groups:
        groups["all"] = sum(groups.values(), [])
    rows = profiling.approx_distinct_by_label(spark, input_dir).collect()
    assert {row[0]: row.events for row in rows} == {
        k: len(group) for k, group in groups.items()
    }
    for label, _, *estimates in rows:
        columns = ("message_sanitized", "src_ip", "dst_ip")
        exact_counts = [
            len({row[name] for row in groups[label]} - {None}) for name in columns
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.02)

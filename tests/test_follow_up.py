"""Tests for correlating suspicious events and verifying indicators cited in model responses."""

import json
import random
from datetime import datetime, timedelta

import pytest

from tests.support import (
    CLASSES,
    NOON,
    assert_matches_sql,
    event,
    json_lines,
    response,
    collect_sorted_rows,
    write_tables,
)
from triage_prep.operators import correlation, joins
from triage_prep.plans import responses, threats


def shuffled_rows(plan):
    """Return the total number of shuffle records written by a physical plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("busy_above", [joins.ROWS_PER_SALT, 100, 0])
@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_correlation_handles_one_hour_window_boundaries(
    spark, monkeypatch, tmp_path, broadcast_bytes, busy_above
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(correlation, "ROWS_PER_SALT", busy_above)
    rng = random.Random(0)
    # Cover the Unix epoch and a daylight saving gap in the session time zone.
    timestamps = [
        start + timedelta(minutes=30 * step, microseconds=offset_us)
        for start in (datetime(1969, 12, 31, 22), datetime(2025, 3, 9))
        for step in range(9)
        for offset_us in (-1, 0, 1)
    ]
    events = [
        event(
            event_id,
            rng.choice([*CLASSES, "SUSPICIOUS", None]),
            rng.choice([None, None, "short"]),
            timestamp=rng.choice([*timestamps, None]),
            src_ip=rng.choice([*["gateway"] * 20, *map(str, range(40)), None]),
            message_type=rng.choice(["dns", "DNS", "é", "", None]),
            action=rng.choice(["deny", "", None]),
        )
        for event_id in range(900)
    ]
    input_dir = write_tables(tmp_path, security_events=events + events[:100])
    result_df = threats.correlate_suspicious_events(spark, input_dir)
    assert_matches_sql(result_df, threats.RELATED_EVENTS_SQL, input_dir)


@pytest.mark.parametrize("busy_above", [joins.ROWS_PER_SALT, 0])
def test_correlation_handles_null_keys_duplicates_and_reused_ids(
    spark, monkeypatch, tmp_path, busy_above
):
    monkeypatch.setattr(correlation, "ROWS_PER_SALT", busy_above)
    denied = {"message_type": "dns", "action": "deny"}
    events = [
        *[event(1, "suspicious", src_ip="a", **denied)] * 3,
        event(1, "malicious", src_ip="a", **denied),
        event(2, "suspicious", src_ip="a", message_type="auth"),
        event(3, None, src_ip="a", message_type="auth"),
        event(4, "suspicious", src_ip="a", timestamp=NOON + timedelta(hours=1)),
        *[event(5, "suspicious", src_ip="a", timestamp=None, **denied)] * 2,
        *[event(6, "suspicious", **denied)] * 2,
        event(7, "malicious", **denied),
        event(8, "suspicious", src_ip="", **denied),
    ]
    input_dir = write_tables(tmp_path, security_events=events)
    assert collect_sorted_rows(
        threats.correlate_suspicious_events(spark, input_dir)
    ) == [
        (1, 4, ["auth", "dns"], 1, 1),
        (2, 4, ["auth", "dns"], 0, 1),
        (4, 4, ["auth", "dns"], 0, 1),
        (5, 0, [], 0, 0),
        (6, 0, [], 0, 0),
        (8, 0, [], 0, 0),
    ]


def test_events_from_low_volume_sources_are_shuffled_about_once(
    spark, monkeypatch, tmp_path
):
    events = [
        event(
            event_id,
            "benign" if event_id % 11 else "suspicious",
            src_ip=str(event_id % 20),
            timestamp=NOON + timedelta(minutes=2 * event_id),
            message_type="dns",
            action="deny",
        )
        for event_id in range(2000)
    ]
    input_dir = write_tables(tmp_path, security_events=events)
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    result_df = threats.correlate_suspicious_events(spark, input_dir)
    assert_matches_sql(result_df, threats.RELATED_EVENTS_SQL, input_dir)
    plans = [
        df._jdf.queryExecution().executedPlan() for df in [*checkpointed_dfs, result_df]
    ]
    assert len(events) <= sum(map(shuffled_rows, plans)) < 2 * len(events)


def test_indicators_require_whole_word_match_in_own_prompt_or_event_log(
    spark, tmp_path
):
    # Synthetic model output.
    response_text = "See HOST-7, user-12. and -10.0.0.1-; a.exe_b.COM, not host-7x, 1.2.3 or e.g. host-7"
    input_dir = write_tables(
        tmp_path,
        model_responses=[
            *[response(1, None, response_text, request_id=1)] * 2,
            response(2, None, "host-7", request_id=404),
            response(3, 1, "host-8"),
            response(4, None, None, request_id=1),
        ],
        inference_requests=[
            {
                "request_id": 1,
                "body": json.dumps({"prompt": "Who is\nUser-12? a.exe.bak"}),
            },
            {"request_id": 2, "body": json.dumps({"prompt": "b.com"})},
        ],
        security_events=[
            *[event(1, None, "host-7 at 10.0.0.1.", src_ip="10.0.0.1")] * 2,
            event(2, message="host-77 10.0.0.12", dst_ip="10.0.0.1"),
        ],
    )
    result_df = responses.verify_response_indicators(
        spark, input_dir, f"{tmp_path}/review"
    )
    assert collect_sorted_rows(result_df.drop("model")) == [
        (1, "10.0.0.1", False, 2, False),
        (1, "a.exe", False, 0, True),
        (1, "b.com", False, 0, True),
        (1, "host-7", False, 1, False),
        (1, "user-12", True, 0, False),
        (2, "host-7", False, 1, False),
    ]
    (review,) = json_lines(tmp_path / "review")
    assert (review["response"], review["unsupported_indicators"]) == (
        response_text,
        ["a.exe", "b.com"],
    )

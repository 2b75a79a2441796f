"""Tests for column functions against expected literals and Python reference implementations."""

import itertools
import json
import random
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.odd_rows import FULL_EVENT
from tests.support import event, create_df
from triage_prep.functions import answers, hashing, prompts, text, times
from triage_prep.functions.columns import format_as_string
from triage_prep.operators.cleaning import clean
from triage_prep.operators.examples import with_example_columns
from triage_prep.sources.events import cast_events_to_text


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("n", function(F.col("value"))).collect())
    ]


def test_collapse_whitespace_matches_reference_regex(spark):
    texts = [
        "".join(chars) for chars in itertools.product("a \t\n\x0b\r\u00a0", repeat=4)
    ]
    expected = [re.sub(r"[ \t\n\x0b\f\r]+", " ", value) for value in texts]
    assert apply_column_function(spark, text.collapse_whitespace, texts) == expected


def test_remove_field_lines_matches_python_filter(spark):
    lines = ("A: 1", "A:", "", "x A: 1", "B.: \r", "Bx: 2")
    texts = [
        "\n".join(combination) for combination in itertools.product(lines, repeat=3)
    ]
    expected = [
        "\n".join(
            line for line in value.split("\n") if not line.startswith(("A: ", "B.: "))
        )
        for value in texts
    ]
    assert (
        apply_column_function(
            spark, lambda c: text.remove_field_lines(c, ["A", "B."]), texts
        )
        == expected
    )


def test_event_is_rendered_as_fifteen_named_fields(spark):
    example = with_example_columns(
        clean(create_df(spark, "security_events", [FULL_EVENT]))
    ).first()
    assert example.instruction == (
        "Analyze the following cybersecurity event and provide a SOC triage assessment."
    )
    assert example.input == (
        "Timestamp: 2025-03-09 02:30:07.12\nMessage type: ids_alert\nVendor: Acme\nProduct: Gate\n"
        "Severity: high\nAction: deny\nall\nSource IP: 10.0.0.1\nSource port: 1024\n"
        "Destination IP: 10.0.0.2\nDestination port: 443\nLabel confidence: 3.0\n"
        "Suspicion score: 2.5E-4\nLifecycle stage: \nMatched rules: [a, null, b]\n"
        'Message:  two lines, "quoted" \u00a0and 😀 '
    )
    assert example.output.split("\n")[:2] == [
        "Classification: malicious",
        "Risk level: high",
    ]


def test_field_names_are_rendered_for_null_values(spark):
    events_df = create_df(spark, "security_events", [event(1, message="m")])
    assert events_df.select(prompts.event_text(prompts.SHORT_FIELD_NAMES)).first()[
        0
    ] == ("Severity: \nAction: \nLifecycle stage: \nMatched rules: \nMessage: m")


def test_renders_expected_answer_for_each_label(spark):
    assert apply_column_function(
        spark, answers.answer_for, ["benign", "suspicious", "malicious"]
    ) == [
        "Classification: benign\nRisk level: low\nExplanation: The event does not show strong"
        " indicators of compromise based on the available fields. No high-risk lifecycle stage or"
        " confirmed malicious behavior is evident from this record alone.\nRecommended action: No"
        " immediate escalation is required. Continue monitoring for repeated or correlated"
        " activity.",
        "Classification: suspicious\nRisk level: medium\nExplanation: The event contains indicators"
        " that require analyst review, such as suspicious behavior, elevated severity, matched"
        " detection logic, or possible attack lifecycle context.\nRecommended action: Correlate"
        " this event with authentication, endpoint, and network activity. Escalate if related"
        " events, privileged accounts, or repeated attempts are observed.",
        "Classification: malicious\nRisk level: high\nExplanation: The event is associated with"
        " high-confidence malicious behavior or attack activity. The available fields suggest"
        " potential compromise, exploitation, lateral movement, or other incident-level behavior."
        "\nRecommended action: Escalate to incident response, review affected hosts and accounts,"
        " block related indicators, and preserve evidence.",
    ]


def test_doubles_use_shortest_round_trip_representation(spark):
    expected = {
        2e23: "2.0E23",
        -1e23: "-1.0E23",
        2.0**-44: "5.684341886080802E-14",
        1e7: "1.0E7",
    }
    expected |= {
        0.95: "0.95",
        3.0: "3.0",
        2.5e-4: "2.5E-4",
        float("inf"): "Infinity",
        None: None,
    }
    events_df = create_df(
        spark, "security_events", [event(1, suspicion_score=x) for x in expected]
    )
    assert [
        row.suspicion_score for row in cast_events_to_text(events_df).collect()
    ] == [*expected.values()]
    lines = events_df.select(prompts.event_text(["Suspicion score"])).collect()
    assert [line for (line,) in lines] == [
        f"Suspicion score: {x or ''}" for x in expected.values()
    ]

    rng = random.Random(0)
    significands = [rng.randrange(1, 10 ** rng.randint(1, 17)) for _ in range(5000)]
    values = [
        float(f"{significand}e{rng.randint(-40, 40)}") for significand in significands
    ]
    for value, actual in zip(
        values,
        apply_column_function(
            spark, lambda _: format_as_string("value"), values, "double"
        ),
    ):
        actual_digits, min_digits = (
            len(Decimal(x).normalize().as_tuple().digits) for x in (actual, repr(value))
        )
        assert float(actual) == value and actual_digits == min_digits


def test_answer_fields_round_trip(spark):
    def round_trip(label):
        return F.struct(
            *answers.parse_answer_fields(answers.answer_for(label)).values()
        )

    labels = ["benign", "suspicious", "malicious", "other", None]
    fields = [tuple(row) for row in apply_column_function(spark, round_trip, labels)]
    assert fields == [*answers.ANSWERS, (None,) * 4, (None,) * 4]


def test_request_body_round_trips_as_single_line_json(spark):
    prompt = 'a "b"\n\\ \x00\x1f\u2028 😀'
    (body,) = apply_column_function(
        spark, lambda c: prompts.build_request_body(F.lit("m"), c), [prompt]
    )
    options = {"num_predict": 120, "temperature": 0.1, "num_ctx": 1024}
    assert "\n" not in body
    assert json.loads(body) == {
        "model": "m",
        "prompt": prompt,
        "stream": False,
        "options": options,
    }


def test_time_functions_ignore_session_dst_gap(spark):
    before_gap, in_gap, after_gap = (
        F.lit(f"2025-03-09 {time_of_day}").cast("timestamp_ntz")
        for time_of_day in ("01:59:59.9995", "02:30:00", "03:00:00")
    )
    result_df = spark.range(1).select(
        times.hour_start(in_gap),
        times.millis_between(before_gap, after_gap),
        times.to_utc_ntz(F.lit("2025-11-02T06:30:00Z").cast("timestamp")),
    )
    assert tuple(result_df.first()) == (
        datetime(2025, 3, 9, 2),
        3_600_000,
        datetime(2025, 11, 2, 6, 30),
    )


def test_row_hashes_distinguish_near_duplicates(spark):
    timestamp = datetime(2025, 3, 4)
    near_duplicates = [
        ("a", None, None, timestamp),
        (None, "a", None, timestamp),
        ("a", "", None, timestamp),
        ("a", None, [], timestamp),
        ("a", None, ["x"], timestamp),
        ("a", None, ["x", None], timestamp),
        ("a", None, None, timestamp.replace(microsecond=1)),
    ]
    schema = "left string, right string, rules array<string>, at timestamp_ntz"
    df = spark.createDataFrame(near_duplicates * 2, schema)
    for hash_fn in (hashing.fingerprint, hashing.content_digest):
        assert df.select(hash_fn(df.schema.fields)).distinct().count() == len(
            near_duplicates
        )

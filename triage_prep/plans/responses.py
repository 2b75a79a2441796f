"""Jobs on the model response log that don't require ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.answers import ANSWER_FIELD_NAMES
from triage_prep.operators.indicators import check_indicators
from triage_prep.operators.joins import join_lookup
from triage_prep.operators.responses import (
    answer_stability,
    format_compliance,
    parse_responses,
    find_pending_pairs,
)
from triage_prep.plans import sql_fragments as sql
from triage_prep.sinks.files import write_json_lines
from triage_prep.sources.events import read_events
from triage_prep.sources.examples import read_examples
from triage_prep.sources.models import explode_by_model
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint, make_unique_path


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct response into the four answer fields."""
    return parse_responses(read_table(spark, data_dir, "model_responses"))


def response_format_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per model, the responses that follow or violate the four-line answer format."""
    return format_compliance(read_table(spark, data_dir, "model_responses"))


def answer_stability_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a model predicts the same class across repeated attempts at an example."""
    return answer_stability(read_table(spark, data_dir, "model_responses"))


def pending_evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test examples that each served model has yet to answer, to resume an evaluation."""
    test_examples = read_examples(spark, data_dir, "test").select("example_id")
    pairs = explode_by_model(
        test_examples, read_table(spark, data_dir, "served_models")
    )
    return find_pending_pairs(pairs, read_table(spark, data_dir, "model_responses"))


def verify_response_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check live responses against their prompts and the event log for hallucinated indicators.

    Responses with an unsupported indicator are written out for review.
    """
    responses = read_table(spark, data_dir, "model_responses")
    requests = read_table(spark, data_dir, "inference_requests")
    indicator_checks = checkpoint(
        check_indicators(responses, requests, read_events(spark, data_dir))
    )
    unsupported_indicators = F.sort_array(F.collect_list("indicator")).alias(
        "unsupported_indicators"
    )
    flagged_responses = (
        indicator_checks.where("unsupported")
        .groupBy("response_id")
        .agg(unsupported_indicators)
    )
    response_texts = responses.select("response_id", "request_id", "model", "response")
    for_review = join_lookup(
        response_texts, flagged_responses, ["response_id"]
    ).distinct()
    write_json_lines(
        for_review, output or make_unique_path(spark, "responses-for-review")
    )
    return indicator_checks


_FIELDS = ", ".join(
    f"{sql.answer_field('response', caption)} AS {name}"
    for name, caption in ANSWER_FIELD_NAMES._asdict().items()
)

PARSED_RESPONSES_SQL = (
    f"SELECT DISTINCT response_id, model, {_FIELDS} FROM model_responses"
)

FORMAT_COMPLIANCE_SQL = f"""
WITH parsed AS (SELECT DISTINCT *, {_FIELDS} FROM model_responses)
SELECT model, count(*) - count(response) AS failed, count(response) AS responses,
    count(classification || risk_level || explanation || recommended_action) AS complete,
    count(*) FILTER (lower(classification) IN {sql.CLASSES}) AS known_class,
    count(*) FILTER (lower(classification || chr(10) || risk_level)
        IN ('benign\nlow', 'suspicious\nmedium', 'malicious\nhigh')) AS risk_matches,
    count(response) FILTER (done_reason = 'length') AS cut_off,
    count(*) FILTER (len({sql.lines_starting_with("response", "Classification")}) > 1) AS ran_on
FROM parsed GROUP BY model
"""

ANSWER_STABILITY_SQL = f"""
WITH repeated AS (
    SELECT model, temperature,
        count(DISTINCT coalesce({sql.extract_class("response")}, 'unparsed')) AS outcomes
    FROM model_responses
    WHERE example_id IS NOT NULL AND temperature IS NOT NULL AND response IS NOT NULL
    GROUP BY model, temperature, example_id HAVING count(DISTINCT response_id) > 1
)
SELECT model, temperature, count(*) AS repeated_examples,
    count(*) FILTER (outcomes = 1) AS stable_examples, avg((outcomes = 1)::INT) AS stability
FROM repeated GROUP BY model, temperature
"""

PENDING_PAIRS_SQL = f"""
WITH {sql.EXAMPLES}, pairs AS (
    SELECT unnest((SELECT list(model) FROM served_models)) AS model, example_id
    FROM examples WHERE split = 'test'
)
SELECT model, example_id, count(DISTINCT response_id) AS failed_attempts,
    max(created_at) AS last_attempt_at
FROM pairs LEFT JOIN model_responses USING (model, example_id)
GROUP BY model, example_id HAVING count(response) = 0
"""

_WORDS = "unnest([lower(trim(w, '.-')) FOR w IN regexp_extract_all({}, '[A-Za-z0-9.-]+')]) AS word"

RESPONSE_INDICATORS_SQL = rf"""
WITH {sql.TYPED_PROMPTS}, named AS (
    SELECT DISTINCT response_id, request_id, model, {_WORDS.format("response")}
    FROM model_responses WHERE request_id IS NOT NULL
), prompted AS (
    SELECT DISTINCT request_id, true AS found, {_WORDS.format("typed")} FROM typed_prompts
), sightings AS (
    SELECT event_id, {_WORDS.format("concat_ws(' ', message_sanitized, src_ip, dst_ip)")}
    FROM security_events
), logged AS (
    SELECT word, count(DISTINCT event_id) AS events FROM sightings GROUP BY word
)
SELECT response_id, word AS indicator, model, found IS NOT NULL AS in_prompt,
    coalesce(events, 0) AS logged_events, NOT in_prompt AND logged_events = 0 AS unsupported
FROM named LEFT JOIN prompted USING (request_id, word) LEFT JOIN logged USING (word)
WHERE regexp_full_match(word, '(host|user)-\d+|\d+\.\d+\.\d+\.\d+|.*\.[a-z][a-z]+')
"""

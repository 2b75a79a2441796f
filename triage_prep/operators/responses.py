"""Model response metrics that need no ground truth. Duplicate rows are counted once."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.answers import (
    ANSWER_FIELD_NAMES,
    UNPARSED,
    parse_answer_class,
    parse_answer_fields,
    get_risk_level,
)
from triage_prep.functions.text import count_field_lines
from triage_prep.operators.scoring import PAIR_KEYS, answered
from triage_prep.schemas import LABELS


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return each response's id, model and four parsed answer fields."""
    fields = [
        value.alias(name)
        for name, value in parse_answer_fields(F.col("response")).items()
    ]
    return responses.select("response_id", "model", *fields).distinct()


def format_compliance(responses: DataFrame) -> DataFrame:
    """Per model, count the responses that follow or violate the four-line answer format."""
    response = F.col("response")
    predicted_label = F.lower("classification")
    fields = parse_answer_fields(response)
    checks = {
        "failed": response.isNull(),
        "responses": response.isNotNull(),
        "complete": reduce(and_, [F.col(name).isNotNull() for name in fields]),
        "known_class": predicted_label.isin(*LABELS),
        "risk_matches": get_risk_level(predicted_label) == F.lower("risk_level"),
        "cut_off": response.isNotNull() & (F.col("done_reason") == "length"),
        "ran_on": count_field_lines(response, [ANSWER_FIELD_NAMES.classification]) > 1,
    }
    # Deduplicate after parsing so that flags are shuffled instead of the response text.
    return (
        responses.withColumns(fields)
        .select(
            "response_id", "model", *[flag.alias(name) for name, flag in checks.items()]
        )
        .distinct()
        .groupBy("model")
        .agg(*[F.count_if(name).alias(name) for name in checks])
    )


def answer_stability(responses: DataFrame) -> DataFrame:
    """Per model and temperature, count the repeated examples whose predicted class never varied."""
    outcomes = F.lit([*LABELS, UNPARSED])
    outcome_index = F.array_position(
        outcomes, parse_answer_class(F.col("response"), default=UNPARSED)
    )
    # Min and max are unaffected by duplicates, so the log doesn't need to be deduplicated first.
    repeated = (
        answered(responses)
        .where(F.col("temperature").isNotNull())
        .withColumn("outcome", outcome_index)
        .groupBy("model", "temperature", "example_id")
        .agg(
            (F.min("response_id") < F.max("response_id")).alias("is_repeated"),
            (F.min("outcome") == F.max("outcome")).alias("is_stable"),
        )
        .where("is_repeated")
    )
    return repeated.groupBy("model", "temperature").agg(
        F.count("*").alias("repeated_examples"),
        F.count_if("is_stable").alias("stable_examples"),
        F.avg(F.col("is_stable").cast("int")).alias("stability"),
    )


def find_pending_pairs(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the (model, example) ``pairs`` with no response yet and their failed attempt counts."""
    attempts = responses.groupBy(*PAIR_KEYS).agg(
        F.count("response").alias("answers"),
        F.count_distinct("response_id").alias("failed_attempts"),
        F.max("created_at").alias("last_attempt_at"),
    )
    progress = pairs.join(attempts, list(PAIR_KEYS), "left").fillna(
        0, ["answers", "failed_attempts"]
    )
    pending = progress.where(F.col("answers") == 0)
    return pending.select("model", "example_id", "failed_attempts", "last_attempt_at")

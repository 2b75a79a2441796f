"""Clean events and render them as text, row by row and without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.answers import answer_for
from triage_prep.functions.prompts import (
    INSTRUCTION,
    SHORT_FIELD_NAMES,
    event_text,
    format_triage_prompt,
)
from triage_prep.operators.cleaning import clean, normalised_label
from triage_prep.operators.examples import with_example_columns
from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import EXAMPLE_FIELDS, LABEL, MESSAGE, MESSAGE_LENGTH
from triage_prep.sinks.files import write_json_lines
from triage_prep.sources.events import read_events
from triage_prep.workspace import make_unique_path


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable labelled events, with their label and message normalised."""
    return clean(read_events(spark, data_dir)).select(
        "event_id", LABEL, MESSAGE, MESSAGE_LENGTH
    )


def render_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each usable event as a model input of fifteen ``Field: value`` lines."""
    return clean(read_events(spark, data_dir)).select(
        "event_id", event_text().alias("input")
    )


def render_triage_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's label to its triage answer, or to null if the label is unknown."""
    answer = answer_for(normalised_label())
    return read_events(spark, data_dir).select("event_id", answer.alias("output"))


def render_instruction_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every usable event as an instruction example, for training on the unbalanced data."""
    examples = with_example_columns(clean(read_events(spark, data_dir)))
    write_json_lines(
        examples.select(*EXAMPLE_FIELDS),
        output or make_unique_path(spark, "all-examples"),
    )
    return examples.select("event_id", LABEL, *EXAMPLE_FIELDS)


def render_short_event_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each usable event in the five-line format used by analysts, and as a test prompt."""
    events = clean(read_events(spark, data_dir))
    prompt = format_triage_prompt(
        F.lit(INSTRUCTION), F.col("event_text"), event_heading=False
    )
    event_texts = events.select(
        "event_id", event_text(SHORT_FIELD_NAMES).alias("event_text")
    )
    return event_texts.withColumn("prompt", prompt)


CLEAN_EVENTS_SQL = f"""
WITH {sql.CLEANED}
SELECT event_id, label_binary, message_sanitized,
    length(message_sanitized)::INT AS message_length_chars
FROM cleaned
"""

EVENT_TEXT_SQL = (
    f"WITH {sql.CLEANED} SELECT event_id, {sql.event_lines()} AS input FROM cleaned"
)

TRIAGE_ANSWERS_SQL = f"SELECT event_id, {sql.ANSWER} AS output FROM security_events"

INSTRUCTION_EXAMPLES_SQL = f"""
WITH {sql.CLEANED}
SELECT event_id, label_binary, '{INSTRUCTION}' AS instruction, {sql.event_lines()} AS input,
    {sql.ANSWER} AS output
FROM cleaned
"""

SHORT_EVENT_PROMPTS_SQL = f"""
WITH {sql.CLEANED}
SELECT event_id, {sql.event_lines(SHORT_FIELD_NAMES)} AS event_text,
    '### Instruction:\n{INSTRUCTION}\n\n' || event_text || '\n\n### Response:\n' AS prompt
FROM cleaned
"""

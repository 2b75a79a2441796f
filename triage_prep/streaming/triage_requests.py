"""Write one inference request to an outbox for each incoming event that has no usable label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage_prep.functions import prompts
from triage_prep.operators.cleaning import (
    has_min_message_length,
    has_known_label,
    with_clean_message,
)
from triage_prep.sources.tables import read_json_lines
from triage_prep.streaming.common import start_json_sink, deduplicate_stream

DEFAULT_MODEL = "triage-50k-q4"


def start(
    events: DataFrame,
    job_dir: str,
    every: str | None = None,
    model: str = DEFAULT_MODEL,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start appending to ``job_dir/outbox``; see ``deduplicate_stream`` for ``forget_after``."""
    unlabelled = events.where(
        has_min_message_length() & ~has_known_label().eqNullSafe(True)
    )
    texts = with_clean_message(unlabelled).select(
        "event_id", prompts.event_text(prompts.SHORT_FIELD_NAMES).alias("event")
    )
    prompt = prompts.format_triage_prompt(F.lit(prompts.INSTRUCTION), F.col("event"))
    requests = deduplicate_stream(texts, "event_id", forget_after).select(
        "event_id",
        prompt.alias("prompt"),
        prompts.build_request_body(F.lit(model), prompt).alias("body"),
    )
    return start_json_sink(requests, job_dir, "outbox", every)


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the requests in the outbox."""
    schema = "event_id bigint, prompt string, body string"
    return read_json_lines(spark, f"{job_dir}/outbox", schema)

"""Stateless job that appends an instruction example for every usable incoming event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triage_prep.operators.cleaning import clean
from triage_prep.operators.examples import with_example_columns
from triage_prep.schemas import EXAMPLE_FIELDS, EXAMPLE_SCHEMA, LABEL
from triage_prep.sources.tables import read_json_lines
from triage_prep.streaming.common import start_json_sink

LINE_SCHEMA = f"event_id bigint, {LABEL} string, {EXAMPLE_SCHEMA}"


def start(events: DataFrame, job_dir: str, every: str | None = None) -> StreamingQuery:
    """Start appending JSON lines to ``job_dir/examples``."""
    examples = with_example_columns(clean(events)).select(
        "event_id", LABEL, *EXAMPLE_FIELDS
    )
    return start_json_sink(examples, job_dir, "examples", every)


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the examples written so far, each with its source event's id and label."""
    return read_json_lines(spark, f"{job_dir}/examples", LINE_SCHEMA)

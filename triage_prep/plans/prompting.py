"""Prepare model inputs: test prompts, evaluation prompts and inference request bodies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage_prep.functions.hashing import random_long
from triage_prep.functions.prompts import (
    format_example_prompt,
    build_request_body,
    format_manual_prompt,
)
from triage_prep.operators.ordering import with_row_number
from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import HELD_OUT_SPLITS
from triage_prep.sinks.files import write_partitioned, write_json_lines
from triage_prep.sources.examples import read_examples
from triage_prep.sources.models import explode_by_model
from triage_prep.sources.requests import with_prompts
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint, make_unique_path

PROMPT_TEST_SIZE = 10
PROMPT_TEST_SEED = 42


def write_prompt_test(
    examples: DataFrame,
    output: str,
    size: int = PROMPT_TEST_SIZE,
    seed: int = PROMPT_TEST_SEED,
) -> DataFrame:
    """Write and return numbered prompts for ``size`` random examples, for manual review."""
    sort_keys = [random_long("prompt test", seed, "example_id"), F.col("example_id")]
    sample = examples.orderBy(*sort_keys).limit(size)
    prompts = checkpoint(
        sample.select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("prompt_no"),
            "example_id",
            format_example_prompt(event_heading=False).alias("prompt"),
            F.col("output").alias("expected"),
        )
    )
    write_json_lines(prompts, output)
    return prompts


def prepare_prompt_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample ten test examples and format their prompts to spot-check base and tuned models."""
    examples = read_examples(spark, data_dir, "test")
    return write_prompt_test(examples, output or make_unique_path(spark, "prompt-test"))


def write_typed_prompt_test(
    manual_prompts: DataFrame,
    sort_keys: Sequence[str],
    output: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write and return formatted prompts, numbered by ``sort_keys``, with the ``keep`` columns."""
    prompt = format_manual_prompt(F.col("prompt")).alias("prompt")
    prompts = with_row_number(manual_prompts, sort_keys, "prompt_no").select(
        *keep, "prompt_no", prompt
    )
    write_json_lines(prompts, output)
    return prompts


def prepare_typed_prompt_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number and format all prompts entered by analysts. These have no expected answer."""
    requests = read_table(spark, data_dir, "inference_requests")
    manual_prompts = with_prompts(
        requests.select("request_id", "sent_at", "body")
    ).distinct()
    output = output or make_unique_path(spark, "typed-prompt-test")
    return write_typed_prompt_test(
        manual_prompts, ["sent_at", "request_id"], output, ["request_id"]
    )


def render_eval_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each held-out example as a training-format prompt and a separate expected answer."""
    return read_examples(spark, data_dir, *HELD_OUT_SPLITS).select(
        "example_id",
        "split",
        format_example_prompt().alias("prompt"),
        F.col("output").alias("expected"),
    )


def write_requests(
    examples: DataFrame, served_models: DataFrame, output: str
) -> DataFrame:
    """Write and return a request body per served model and example, partitioning files by model."""
    prompts = examples.select("example_id", format_example_prompt().alias("prompt"))
    requests = explode_by_model(prompts, served_models).select(
        "model",
        "example_id",
        build_request_body(F.col("model"), F.col("prompt")).alias("body"),
    )
    write_partitioned(requests.select("model", "body"), output, "model", "text")
    return requests


def export_inference_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a request body for every test example and served model, partitioned by model."""
    examples = read_examples(spark, data_dir, "test")
    served_models = read_table(spark, data_dir, "served_models")
    return write_requests(
        examples, served_models, output or make_unique_path(spark, "requests")
    )


EVAL_PROMPTS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT example_id, split, {sql.PROMPT} AS prompt, output AS expected
FROM examples WHERE split IN ('validation', 'test')
"""

INFERENCE_REQUESTS_SQL = f"""
WITH {sql.EXAMPLES}, pairs AS (
    SELECT unnest((SELECT list(model) FROM served_models)) AS model, *
    FROM examples WHERE split = 'test'
)
SELECT model, example_id, {sql.request_body("model")} AS body FROM pairs
"""

TYPED_PROMPTS_SQL = f"""
WITH {sql.TYPED_PROMPTS}
SELECT request_id, row_number() OVER (ORDER BY sent_at, request_id) AS prompt_no,
    '### Instruction:\n' || typed || '\n\n### Response:\n' AS prompt
FROM typed_prompts
"""

"""Parse the logged bodies of requests to the model server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions import strict_json
from triage_prep.functions.columns import with_column_evaluated_once

# The request body fields that determine the model's input.
BODY_MEMBERS = """
    model variant, prompt variant,
    options struct<num_predict variant, temperature variant, num_ctx variant>
"""
OPTION_READERS = {
    "num_predict": strict_json.as_int,
    "temperature": strict_json.as_double,
    "num_ctx": strict_json.as_int,
}


def with_prompts(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace ``body_col`` with its ``prompt``, keeping only JSON objects with a string prompt."""
    parsed = strict_json.with_json_object(df, "call", F.col(body_col), "prompt variant")
    prompt_field = F.col("call")["prompt"]
    prompt_text = F.when(
        strict_json.is_string(prompt_field), prompt_field.cast("string")
    )
    return (
        with_column_evaluated_once(parsed, "prompt", prompt_text)
        .dropna(subset="prompt")
        .drop(body_col, "call")
    )


def read_typed_prompts(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``prompt`` in a JSON Lines file or directory, with its position as ``place``."""
    row_id = F.monotonically_increasing_id()
    position = F.struct(
        "_metadata.file_path", "_metadata.file_block_start", row_id
    ).alias("place")
    return with_prompts(
        spark.read.text(path, lineSep="\n").select(position, "value"), "value"
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and extract the model, prompt and valid options of each.

    ``problem`` is ``malformed`` if the body is not a JSON object, ``incomplete`` if the model or
    prompt is not a string, and null otherwise. Invalid requests have a null model and prompt.
    """
    deduplicated = requests.select("request_id", "body").distinct()
    parsed = strict_json.with_json_object(
        deduplicated, "call", F.col("body"), BODY_MEMBERS
    )
    payload = F.col("call")
    is_complete = strict_json.is_string(payload["model"]) & strict_json.is_string(
        payload["prompt"]
    )
    error_reason = F.when(payload.isNull(), "malformed").when(
        ~is_complete, "incomplete"
    )
    is_valid = F.col("problem").isNull()
    return with_column_evaluated_once(parsed, "problem", error_reason).select(
        "request_id",
        "body",
        "problem",
        *[
            F.when(is_valid, payload[name].cast("string")).alias(name)
            for name in ("model", "prompt")
        ],
        *[
            reader(payload["options"][name]).alias(name)
            for name, reader in OPTION_READERS.items()
        ],
    )

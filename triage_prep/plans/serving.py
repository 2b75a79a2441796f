"""Reconstruct the inputs that served models receive from live requests and chats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.prompts import ASSISTANT_TURN_PREFIX, served_prompt
from triage_prep.operators.chats import build_transcripts
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.operators.lengths import context_overflow
from triage_prep.operators.tokenizer import read_vocabulary
from triage_prep.sinks.files import write_table
from triage_prep.sources.requests import OPTION_READERS, parse_requests
from triage_prep.sources.tables import read_table
from triage_prep.workspace import make_unique_path

OK = "ok"


def resolve_requests(requests_df: DataFrame, served_models_df: DataFrame) -> DataFrame:
    """Return each distinct request's ``status`` and, if ok, its resolved prompt and options.

    Missing or invalid options fall back to the model's defaults. Rejected requests keep their raw
    body in ``refused_body`` instead.
    """
    defaults_col = F.struct("system_prompt", *OPTION_READERS).alias("defaults")
    models_df = served_models_df.select("model", defaults_col)
    joined_df = join_lookup(
        parse_requests(requests_df),
        models_df,
        ["model"],
        "left",
        compute_size_bytes(models_df),
    )
    is_ok = F.col("defaults").isNotNull()
    resolved_cols = {
        "model": F.col("model"),
        "served_prompt": served_prompt(
            F.col("defaults.system_prompt"), F.col("prompt")
        ),
        **{name: F.coalesce(name, f"defaults.{name}") for name in OPTION_READERS},
    }
    return joined_df.select(
        "request_id",
        F.coalesce("problem", F.when(is_ok, OK), F.lit("unknown_model")).alias(
            "status"
        ),
        *[F.when(is_ok, expr).alias(name) for name, expr in resolved_cols.items()],
        F.when(~is_ok, F.col("body")).alias("refused_body"),
    )


def resolve_served_prompts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate logged requests, resolve their prompts and options, and quarantine rejected ones."""
    output = output or make_unique_path(spark, "served-prompts")
    resolved_df = write_table(
        _load_resolved_requests(spark, data_dir), f"{output}/requests"
    )
    rejected_df = resolved_df.where(F.col("status") != OK).select(
        "request_id", "status", "refused_body"
    )
    write_table(rejected_df, f"{output}/quarantine")
    return resolved_df.drop("refused_body")


def context_window_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute by how many tokens each request's prompt plus output budget exceeds its context."""
    vocabulary = read_vocabulary(read_table(spark, data_dir, "token_pieces"))
    accepted_df = _load_resolved_requests(spark, data_dir).where(F.col("status") == OK)
    return context_overflow(accepted_df, vocabulary)


def render_chat_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each chat and append the assistant turn prefix."""
    return build_transcripts(read_table(spark, data_dir, "chat_messages")).select(
        "chat_id",
        F.concat("transcript", F.lit(ASSISTANT_TURN_PREFIX)).alias("prompt"),
        "rendered_messages",
        (F.col("messages") - F.col("rendered_messages")).alias("skipped_messages"),
    )


def _load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "inference_requests")
    return resolve_requests(requests_df, read_table(spark, data_dir, "served_models"))


SERVED_PROMPTS_SQL = """
WITH bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM inference_requests
), checked AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.model') IS DISTINCT FROM 'VARCHAR'
            OR json_type(doc, '$.prompt') IS DISTINCT FROM 'VARCHAR' THEN 'incomplete'
        WHEN model IS NULL THEN 'unknown_model'
        ELSE 'ok' END AS status
    FROM bodies LEFT JOIN served_models ON model = (doc ->> 'model')
)
SELECT request_id, status, model,
    if(system_prompt <> '', '<|system|>\n' || system_prompt || '</s>\n', '')
        || '<|user|>\n' || (doc ->> 'prompt') || '</s>\n<|assistant|>\n' AS served_prompt,
    coalesce(CASE WHEN json_type(doc, '$.options.num_predict') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.options.num_predict' AS INT) END, num_predict) AS num_predict,
    coalesce(CASE WHEN json_type(doc, '$.options.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> '$.options.temperature' AS DOUBLE) END, temperature) AS temperature,
    coalesce(CASE WHEN json_type(doc, '$.options.num_ctx') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.options.num_ctx' AS INT) END, num_ctx) AS num_ctx
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, status FROM checked WHERE status <> 'ok'
"""

CHAT_PROMPTS_SQL = """
WITH turns AS (
    SELECT DISTINCT chat_id, turn, message_id, CASE WHEN role IN ('system', 'user', 'assistant')
        THEN '<|' || role || '|>\n' || content || '</s>\n' END AS piece
    FROM chat_messages
)
SELECT chat_id,
    concat(string_agg(piece, '' ORDER BY turn NULLS LAST, message_id), '<|assistant|>\n') AS prompt,
    count(piece) AS rendered_messages, count(*) - count(piece) AS skipped_messages
FROM turns GROUP BY chat_id
"""

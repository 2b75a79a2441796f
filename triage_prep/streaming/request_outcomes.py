"""Match live requests with their responses, to see which were answered in time.

A request's match is its earliest response within five minutes of being sent. Either side can
arrive days late, so a watermarked stream-stream join would drop valid matches. Instead, a request
is stored immediately as ``timed_out`` and updated when a better match arrives. A response that
arrives before its request is buffered in a pending responses table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage_prep.functions.times import millis_between
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.sinks.files import run_concurrently
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.streaming.common import start_foreach_batch
from triage_prep.workspace import checkpoint

TIMEOUT_MINUTES = 5

# Field order matters: structs compare field by field, so min(reply) is the earliest response.
_REPLY_FIELD = (
    "reply struct<created_at timestamp_ntz, response_id bigint, failed boolean>"
)
OUTCOME_SCHEMA = f"""
    request_id bigint, outcome string, response_id bigint, latency_ms bigint,
    sent_at timestamp_ntz, {_REPLY_FIELD}
"""
PENDING_RESPONSE_SCHEMA = f"request_id bigint, {_REPLY_FIELD}"


def start(
    requests: DataFrame, responses: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains one outcome per request in ``job_dir/outcomes``."""
    reply = F.struct(
        "created_at", "response_id", F.col("response").isNull().alias("failed")
    )
    replies = responses.select("request_id", reply.alias("reply")).dropna(
        subset=["request_id"]
    )
    combined = requests.select("request_id", "sent_at").unionByName(
        replies, allowMissingColumns=True
    )
    return start_foreach_batch(combined, job_dir, _process_batch, every)


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return each request's ``outcome`` (answered, failed or timed_out), response ID and latency."""
    return _outcomes_table(spark, job_dir).read().drop("sent_at", "reply")


def read_pending_responses(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the responses whose request hasn't been logged yet."""
    return (
        _pending_responses_table(spark, job_dir)
        .read()
        .select("request_id", "reply.response_id")
    )


def _pending_responses_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{job_dir}/waiting", PENDING_RESPONSE_SCHEMA, ["request_id", "reply"]
    )


def _outcomes_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/outcomes", OUTCOME_SCHEMA, ["request_id"])


def _process_batch(batch: DataFrame, batch_id: int, job_dir: str) -> None:
    spark = batch.sparkSession
    incoming = checkpoint(batch.distinct())
    outcomes_table = _outcomes_table(spark, job_dir)
    pending_table = _pending_responses_table(spark, job_dir)
    sent_at, reply = F.col("sent_at"), F.col("reply")

    new_requests = incoming.where(sent_at.isNotNull())
    existing, pending_replies = run_concurrently(
        spark,
        lambda: outcomes_table.lookup(incoming.select("request_id"), before=batch_id),
        lambda: pending_table.lookup(
            new_requests.select("request_id"), before=batch_id
        ),
    )
    requests = checkpoint(
        _get_earliest_replies(
            new_requests.unionByName(existing.select(*incoming.columns))
        )
    )

    replies = (
        incoming.where(reply.isNotNull()).drop("sent_at").unionByName(pending_replies)
    )
    send_times = requests.drop("reply")
    replies = join_lookup(
        replies, send_times, ["request_id"], "left", compute_size_bytes(send_times)
    )
    deadline = F.timestamp_add("MINUTE", F.lit(TIMEOUT_MINUTES), sent_at)
    on_time_replies = replies.where(reply["created_at"].between(sent_at, deadline))

    outcome = F.when(reply.isNull(), "timed_out").when(reply["failed"], "failed")
    updated = _get_earliest_replies(requests.unionByName(on_time_replies)).withColumns(
        {
            "outcome": outcome.otherwise("answered"),
            "response_id": reply["response_id"],
            "latency_ms": millis_between(sent_at, reply["created_at"]),
        }
    )
    run_concurrently(
        spark,
        lambda: outcomes_table.upsert(updated, batch_id),
        lambda: pending_table.upsert(
            replies.where(sent_at.isNull()), batch_id, deleted=pending_replies
        ),
    )


def _get_earliest_replies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id", "sent_at").agg(F.min("reply").alias("reply"))

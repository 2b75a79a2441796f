"""Keep each chat's templated transcript up to date as its messages arrive out of order.

Messages are stored in a table rather than as one list per chat in the state store, so a long chat
isn't held in memory between batches. Each batch re-renders only the affected chats.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triage_prep.operators.chats import build_transcripts
from triage_prep.schemas import CHAT_MESSAGE_SCHEMA
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.streaming.common import start_foreach_batch
from triage_prep.workspace import checkpoint

TRANSCRIPT_SCHEMA = (
    "chat_id bigint, transcript string, messages bigint, last_sent_at timestamp_ntz"
)


def start(
    messages: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting one transcript per chat into ``job_dir/transcripts``."""
    return start_foreach_batch(messages, job_dir, _process_batch, every)


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read each chat's transcript, message count and latest message timestamp."""
    return _transcripts_table(spark, job_dir).read()


def _transcripts_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/transcripts", TRANSCRIPT_SCHEMA, ["chat_id"])


def _process_batch(batch: DataFrame, batch_id: int, job_dir: str) -> None:
    spark = batch.sparkSession
    messages_table = KeyedTable(
        spark, f"{job_dir}/messages", CHAT_MESSAGE_SCHEMA, ["chat_id", "message_id"]
    )
    upserted_messages = messages_table.upsert(batch.distinct(), batch_id)
    affected_chats = checkpoint(
        messages_table.lookup(upserted_messages.select("chat_id"), before=batch_id + 1)
    )
    _transcripts_table(spark, job_dir).upsert(
        build_transcripts(affected_chats), batch_id
    )

"""Sort chat messages and concatenate them into transcripts using the chat template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.prompts import format_chat_turn
from triage_prep.operators.joins import find_hot_keys

# Chats with more rows than this are pre-aggregated in blocks of this many message ids or turns.
BLOCK_SIZE = 1024

# Sentinel position that sorts messages with a null turn last.
_NULL_TURN_POSITION = 2**31


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Return ``transcript``, ``messages``, ``rendered_messages`` and ``last_sent_at`` per chat.

    Messages are deduplicated and ordered by turn, then by id.
    """
    chats = _concat_segments(_build_chat_segments(messages)).withColumnRenamed(
        "text", "transcript"
    )
    return chats.drop("position", "message_id")


def _build_chat_segments(messages: DataFrame) -> DataFrame:
    """Build ``text`` segments of consecutive messages, starting at ``position`` and ``message_id``.

    A regular chat has one segment per row. To mitigate skew, a long chat (such as a shift channel)
    is sorted and concatenated in blocks across the cluster, so that its final task only has to
    concatenate the pre-aggregated blocks.
    """
    formatted_turn = format_chat_turn(F.col("role"), F.col("content"))
    segments = messages.select(
        "chat_id",
        F.coalesce("turn", F.lit(_NULL_TURN_POSITION)).alias("position"),
        "message_id",
        F.coalesce(formatted_turn, F.lit("")).alias("text"),
        F.lit(1).cast("bigint").alias("messages"),
        formatted_turn.isNotNull().cast("bigint").alias("rendered_messages"),
        F.col("sent_at").alias("last_sent_at"),
    )
    long_chats = F.broadcast(find_hot_keys(messages, ["chat_id"], BLOCK_SIZE))
    blocks = segments.join(long_chats, "chat_id", "left_semi")
    blocks = _concat_segments(blocks, F.col("position"), _block_start("message_id"))
    blocks = _concat_segments(blocks, _block_start("position"))
    return segments.join(long_chats, "chat_id", "left_anti").unionByName(blocks)


def _block_start(col_name: str) -> Column:
    return F.col(col_name) - F.pmod(col_name, F.lit(BLOCK_SIZE))


def _concat_segments(segments: DataFrame, *block_keys: Column) -> DataFrame:
    """Deduplicate, sort and concatenate segments into one per chat, or per chat and block."""
    segment = F.struct(
        "position", "message_id", "text", "messages", "rendered_messages"
    )
    keys = [key.alias(f"block_{level}") for level, key in enumerate(block_keys)]
    grouped = segments.groupBy("chat_id", *keys).agg(
        F.sort_array(F.collect_set(segment)).alias("parts"),
        F.max("last_sent_at").alias("last_sent_at"),
    )

    def sum_field(name: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(f"parts.{name}", zero, lambda acc, count: acc + count).alias(
            name
        )

    return grouped.select(
        "chat_id",
        F.col("parts")[0]["position"].alias("position"),
        F.col("parts")[0]["message_id"].alias("message_id"),
        F.array_join("parts.text", "").alias("text"),
        sum_field("messages"),
        sum_field("rendered_messages"),
        "last_sent_at",
    )

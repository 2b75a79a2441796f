"""Group tokenised examples into padded batches and training steps for one epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.prompts import format_training_text
from triage_prep.operators.lengths import MAX_TRAINING_TOKENS
from triage_prep.operators.ordering import with_row_number
from triage_prep.operators.tokenizer import Vocabulary

PAD_ID = 0


def build_padded_batches(
    examples: DataFrame,
    vocabulary: Vocabulary,
    order_by: Sequence[Column | str],
    batch_size: int,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Return each example's ``position`` under ``order_by``, batch, step and left-padded token ids.

    The last batch and step may be incomplete. Tokenisation runs after repartitioning by batch,
    because the text is smaller to shuffle than its token ids.
    """

    def compute_group_number(group_size: int | None) -> Column:
        return (
            F.call_function(
                "div", F.col("position") - 1, F.lit(group_size).cast("bigint")
            )
            + 1
        )

    texts = examples.select("example_id", "split", format_training_text().alias("text"))
    batched = with_row_number(texts, order_by, "position").withColumn(
        "batch_no", compute_group_number(batch_size)
    )
    token_ids = F.slice(vocabulary.token_ids(F.col("text")), 1, MAX_TRAINING_TOKENS)
    tokenised = batched.repartition("batch_no").withColumn("ids", token_ids)

    seq_length = F.size("ids")
    batch_max_length = F.max(seq_length).over(Window.partitionBy("batch_no"))
    padded = tokenised.withColumn("padding", batch_max_length - seq_length)
    attention_mask = F.concat(
        F.array_repeat(F.lit(0), "padding"), F.array_repeat(F.lit(1), seq_length)
    )
    return padded.select(
        "example_id",
        "split",
        "position",
        "batch_no",
        compute_group_number(batches_per_step and batches_per_step * batch_size).alias(
            "step"
        ),
        seq_length.alias("kept_tokens"),
        F.concat(F.array_repeat(F.lit(PAD_ID).cast("bigint"), "padding"), "ids").alias(
            "input_ids"
        ),
        attention_mask.alias("attention_mask"),
    )

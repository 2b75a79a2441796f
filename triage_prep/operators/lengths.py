"""Check the untruncated lengths of training texts and served prompts against model limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.answers import UNCLASSIFIED, parse_answer_class
from triage_prep.functions.prompts import (
    RESPONSE_HEADING,
    format_example_prompt,
    format_training_text,
)
from triage_prep.functions.text import word_count
from triage_prep.operators.tokenizer import Vocabulary

# The trainer's max sequence length, alternatives to compare, and tokenizer-free equivalents.
MAX_TRAINING_TOKENS = 1024
SEQUENCE_LIMITS = (512, 1024, 2048)
LENGTH_BUDGETS = {"chars": 4096, "words": 1024}


def tokenize_examples(
    examples: DataFrame, vocabulary: Vocabulary, max_tokens: int = MAX_TRAINING_TOKENS
) -> DataFrame:
    """Return each training text's full ``token_count`` and its truncated ``token_ids``."""
    return examples.withColumn(
        "ids", vocabulary.token_ids(format_training_text())
    ).select(
        "example_id",
        F.size("ids").alias("token_count"),
        F.slice("ids", 1, max_tokens).alias("token_ids"),
    )


def summarize_truncation(
    examples: DataFrame, vocabulary: Vocabulary, max_tokens: int = MAX_TRAINING_TOKENS
) -> DataFrame:
    """Per split and class, count examples over each limit and truncation losses at ``max_tokens``."""
    token_counts = examples.select(
        "split",
        parse_answer_class(F.col("output"), default=UNCLASSIFIED).alias("label"),
        vocabulary.token_count(format_training_text()).alias("tokens"),
        format_example_prompt().alias("prompt"),
    )
    tokens = F.col("tokens")
    # The answer only affects how the prompt's last word is tokenized, so if the full text is well
    # below the limit, the prompt is below it too and doesn't need to be tokenized separately.
    near_limit_prompt = F.when(
        tokens + len(RESPONSE_HEADING) >= max_tokens, F.col("prompt")
    )
    token_counts = token_counts.withColumn(
        "prompt_tokens", vocabulary.token_count(near_limit_prompt)
    )
    return token_counts.groupBy("split", "label").agg(
        F.count("*").alias("examples"),
        F.sum(tokens).alias("total_tokens"),
        *[
            F.count_if(tokens > limit).alias(f"over_{limit}")
            for limit in SEQUENCE_LIMITS
        ],
        F.sum(F.greatest(tokens - max_tokens, F.lit(0))).alias("tokens_cut"),
        F.count_if(F.col("prompt_tokens") >= max_tokens).alias("answer_lost"),
    )


def summarize_length_budget(examples: DataFrame) -> DataFrame:
    """Per class, summarize training text character and word counts and the share over budget."""
    lengths = examples.select(
        parse_answer_class(F.col("output"), default=UNCLASSIFIED).alias("label"),
        F.length(format_training_text()).alias("chars"),
        word_count(format_training_text()).alias("words"),
    )
    # The exact median keeps one counter per distinct length, not one entry per example.
    statistics = {"min": F.min, "avg": F.avg, "median": F.median, "max": F.max}
    return lengths.groupBy("label").agg(
        F.count("*").alias("examples"),
        *[
            statistic(unit).alias(f"{name}_{unit}")
            for unit in LENGTH_BUDGETS
            for name, statistic in statistics.items()
        ],
        *[
            F.avg((F.col(unit) > budget).cast("int")).alias(f"share_over_{unit}")
            for unit, budget in LENGTH_BUDGETS.items()
        ],
    )


def context_overflow(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per resolved request, count the prompt and output budget tokens beyond its context window."""
    output_budget = F.greatest("num_predict", F.lit(0)).cast("bigint")
    excess = output_budget + F.col("prompt_tokens") - F.col("num_ctx")
    return (
        requests.withColumn(
            "prompt_tokens", vocabulary.token_count(F.col("served_prompt"))
        )
        .withColumn("excess_tokens", F.when(excess < 0, 0).otherwise(excess))
        .select("request_id", "model", "prompt_tokens", "num_ctx", "excess_tokens")
    )

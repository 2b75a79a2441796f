"""Prepare fine-tuning data: fixed-size subsets, training texts, token IDs and length reports."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.hashing import fingerprint, random_long
from triage_prep.functions.prompts import format_chat_turn, format_training_text
from triage_prep.operators import lengths
from triage_prep.operators.batching import build_padded_batches
from triage_prep.operators.sampling import stratified_sample, shortlist
from triage_prep.operators.tickets import COPY_NO, PRIORITY
from triage_prep.operators.tokenizer import Vocabulary, read_vocabulary
from triage_prep.plans import sql_fragments as sql
from triage_prep.plans.dataset import build_from_table, read_dataset, read_examples_file
from triage_prep.schemas import EXAMPLE_FIELDS, LABEL, TRAINING_SPLITS
from triage_prep.sinks.files import (
    run_concurrently,
    write_json_file,
    write_json_lines,
    write_table,
)
from triage_prep.sources.examples import (
    VALID,
    examples_in,
    parse_lines,
    read_examples,
    read_lines,
)
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint, make_unique_path


class Subset(NamedTuple):
    name: str
    split: str
    size: int


# Subsets for the small and large training runs.
SMALL_RUN = (
    Subset("train_10k", "train", 10_000),
    Subset("validation_1k", "validation", 1_000),
)
LARGE_RUN = (
    Subset("train_50k", "train", 50_000),
    Subset("validation_5k", "validation", 5_000),
)
SUBSET_SEED = 42

# Trainer batching and shuffling settings.
TRAIN_BATCH_SIZE = 4
BATCHES_PER_STEP = 4
VALIDATION_BATCH_SIZE = 2
EPOCH_SEED = 42


def write_training_subsets(
    examples_df: DataFrame,
    subsets: Sequence[Subset],
    output: str,
    id_column: str | None = None,
    seed: int = SUBSET_SEED,
) -> DataFrame:
    """Write random subsets of the splits to ``<name>.jsonl``; return their rows with ``subset``.

    A smaller subset of a split is a prefix of the larger one, so training runs differ only in
    size. ``id_column`` must be unique; if omitted, examples are keyed by a content fingerprint.
    """
    fields = [examples_df.schema[name] for name in ("split", *EXAMPLE_FIELDS)]
    keyed_df = examples_df.withColumn(
        "key", F.col(id_column) if id_column else fingerprint(fields)
    )
    quotas = _max_subset_size_by_split(subsets)
    sampled_df = checkpoint(
        stratified_sample(
            keyed_df, "key", "split", list(quotas), quotas, seed, unique=bool(id_column)
        )
    )

    def select_subset(subset: Subset) -> DataFrame:
        subset_df = sampled_df.where(F.col("split") == subset.split)
        if subset.size < quotas[subset.split]:
            subset_df = subset_df.orderBy(PRIORITY, "key", COPY_NO).limit(subset.size)
        return subset_df.withColumn("subset", F.lit(subset.name))

    def write_subset(subset: Subset) -> None:
        subset_df = select_subset(subset).select(*EXAMPLE_FIELDS, PRIORITY)
        write_json_file(subset_df, output, f"{subset.name}.jsonl", order_by=PRIORITY)

    run_concurrently(
        examples_df.sparkSession, *[partial(write_subset, subset) for subset in subsets]
    )
    return reduce(DataFrame.unionByName, map(select_subset, subsets)).select(
        "subset", *examples_df.columns
    )


def build_fixed_size_subsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample the input splits and write the subset files for the small and large training runs."""
    lines_df = read_lines(spark, data_dir, *TRAINING_SPLITS)
    subsets = SMALL_RUN + LARGE_RUN
    quotas = _max_subset_size_by_split(subsets)
    examples_df = shortlist(
        lines_df, "example_id", "split", quotas, SUBSET_SEED, examples_in
    )
    written_df = write_training_subsets(
        examples_df, subsets, output or make_unique_path(spark, "subsets"), "example_id"
    )
    return written_df.select("subset", "example_id", "split")


def raw_events_to_training_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the splits and subset files from raw events, then return their training texts."""
    output = output or make_unique_path(spark, "training-run")
    build_from_table(spark, data_dir, "security_events", output)
    examples_df = read_dataset(spark, f"{output}/dataset", TRAINING_SPLITS).drop(LABEL)
    write_training_subsets(examples_df, LARGE_RUN, f"{output}/subsets")
    subset_dfs = [
        read_examples_file(spark, f"{output}/subsets/{name}.jsonl", split)
        for name, split, _ in LARGE_RUN
    ]
    combined_df = reduce(DataFrame.unionByName, subset_dfs)
    return combined_df.select("split", LABEL, format_training_text().alias("text"))


def write_training_texts(parsed_df: DataFrame, output: str) -> DataFrame:
    """Write the training text of each valid parsed line by split, and quarantine invalid lines."""
    is_valid = F.col("status") == VALID
    lines_df = checkpoint(
        parsed_df.select(
            "example_id",
            "split",
            "file_name",
            "status",
            F.when(is_valid, format_training_text())
            .otherwise(F.col("line"))
            .alias("text"),
        )
    )
    texts_df = lines_df.where(is_valid).select("example_id", "split", "text")
    invalid_df = lines_df.where(~is_valid).withColumnRenamed("text", "line")

    def write_split(split: str) -> None:
        write_json_lines(
            texts_df.where(F.col("split") == split).drop("split"), f"{output}/{split}"
        )

    run_concurrently(
        parsed_df.sparkSession,
        *[partial(write_split, split) for split in TRAINING_SPLITS],
        partial(write_table, invalid_df, f"{output}/invalid_lines"),
    )
    return texts_df


def prepare_finetuning_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format each train and validation example as a single training text."""
    parsed_df = parse_lines(read_lines(spark, data_dir, *TRAINING_SPLITS))
    return write_training_texts(
        parsed_df, output or make_unique_path(spark, "training-texts")
    )


def examples_as_chat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each example as a user turn and an assistant turn in the serving chat template."""
    prompt = F.concat("instruction", F.lit("\n\n"), "input")
    text = F.concat(
        format_chat_turn("user", prompt), format_chat_turn("assistant", F.col("output"))
    )
    return read_examples(spark, data_dir).select(
        "example_id", "split", text.alias("text")
    )


def tokenize_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training text, truncate to the training limit and record the full length."""
    vocabulary = read_vocabulary(read_table(spark, data_dir, "token_pieces"))
    return lengths.tokenize_examples(
        read_examples(spark, data_dir, *TRAINING_SPLITS), vocabulary
    )


def write_batches(
    lines_df: DataFrame, vocabulary: Vocabulary, output: str, seed: int = EPOCH_SEED
) -> DataFrame:
    """Write and return one epoch: ``train`` shuffled and grouped into steps, ``validation`` by ID."""

    def write_split(split: str, *batch_args) -> DataFrame:
        examples_df = examples_in(lines_df.where(F.col("split") == split))
        return write_table(
            build_padded_batches(examples_df, vocabulary, *batch_args),
            f"{output}/{split}",
        )

    random_order = [random_long("epoch", seed, "example_id"), "example_id"]
    train_df, validation_df = run_concurrently(
        lines_df.sparkSession,
        partial(write_split, "train", random_order, TRAIN_BATCH_SIZE, BATCHES_PER_STEP),
        partial(write_split, "validation", ["example_id"], VALIDATION_BATCH_SIZE),
    )
    return train_df.unionByName(validation_df)


def prepare_training_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one epoch of padded token batches, grouped into training steps."""
    vocabulary = read_vocabulary(read_table(spark, data_dir, "token_pieces"))
    output = output or make_unique_path(spark, "training-batches")
    return write_batches(read_lines(spark, data_dir), vocabulary, output)


def token_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples truncated at each sequence limit, and those losing their entire answer."""
    vocabulary = read_vocabulary(read_table(spark, data_dir, "token_pieces"))
    return lengths.summarize_truncation(
        read_examples(spark, data_dir, *TRAINING_SPLITS), vocabulary
    )


def length_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training text lengths per class in characters and words, not tokens."""
    return lengths.summarize_length_budget(read_examples(spark, data_dir))


def _max_subset_size_by_split(subsets: Sequence[Subset]) -> dict[str, int]:
    return {
        subset.split: subset.size for subset in sorted(subsets, key=lambda s: s.size)
    }


TRAINING_TEXTS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT example_id, split, {sql.PROMPT} || output AS text
FROM examples WHERE split IN ('train', 'validation')
"""

CHAT_TEXTS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT example_id, split,
    '<|user|>\n' || instruction || '\n\n' || input || '</s>\n<|assistant|>\n' || output || '</s>\n'
        AS text
FROM examples
"""

LENGTH_BUDGET_SQL = rf"""
WITH {sql.EXAMPLES}, lengths AS (
    SELECT coalesce(actual, 'unclassified') AS label, {sql.PROMPT} || output AS text,
        length(text)::INT AS chars, len(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+'))::INT AS words
    FROM examples
)
SELECT label, count(*) AS examples,
    min(chars) AS min_chars, avg(chars) AS avg_chars, median(chars) AS median_chars,
    max(chars) AS max_chars,
    min(words) AS min_words, avg(words) AS avg_words, median(words) AS median_words,
    max(words) AS max_words,
    avg((chars > 4096)::INT) AS share_over_chars, avg((words > 1024)::INT) AS share_over_words
FROM lengths GROUP BY label
"""

"""Update each model's accuracy incrementally as its responses arrive.

The job stores the latest verdict for each model and example. Each batch subtracts the superseded
verdicts from the scoreboard and adds the new ones, so the full log never needs to be rescored.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage_prep.functions.answers import UNPARSED
from triage_prep.operators import scoring
from triage_prep.plans.response_store import filter_newer_attempts
from triage_prep.sinks.files import run_concurrently
from triage_prep.sinks.keyed_table import KeyedTable
from triage_prep.sources.examples import filter_labelled_examples
from triage_prep.streaming.common import start_foreach_batch
from triage_prep.workspace import checkpoint

VERDICT_SCHEMA = """
    example_id bigint, model string, created_at timestamp_ntz, response_id bigint, actual string,
    predicted string
"""
ANSWER_KEY_SCHEMA = "example_id bigint, actual string"
SCOREBOARD_SCHEMA = (
    "model string, scored bigint, correct bigint, unparsed bigint, accuracy double"
)


def start(
    responses: DataFrame, examples: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start scoring responses against a fixed set of valid examples, which is parsed only once."""
    answer_key = KeyedTable(
        examples.sparkSession, f"{job_dir}/answers", ANSWER_KEY_SCHEMA, ["example_id"]
    )
    answers = checkpoint(
        filter_labelled_examples(examples).select("example_id", "actual")
    )
    answer_key.replace(answers.repartitionByRange("example_id"), 0)
    return start_foreach_batch(
        responses, job_dir, partial(_process_batch, answer_key), every
    )


def read(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return each model's accuracy and its counts of scored, correct and unparsed examples."""
    return _scoreboard_table(spark, job_dir).read()


def _scoreboard_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/scoreboard", SCOREBOARD_SCHEMA, ["model"])


def _process_batch(
    answer_key: KeyedTable, batch: DataFrame, batch_id: int, job_dir: str
) -> None:
    spark = batch.sparkSession
    verdicts = KeyedTable(
        spark, f"{job_dir}/verdicts", VERDICT_SCHEMA, scoring.PAIR_KEYS
    )
    scoreboard = _scoreboard_table(spark, job_dir)
    example_ids = checkpoint(batch.select("example_id").distinct())
    scored = checkpoint(
        scoring.score(batch, replace(answer_key, spark=spark).lookup(example_ids))
    )
    changes = checkpoint(filter_newer_attempts(scored, verdicts, batch_id))

    added = _score_increments(F.struct("actual", "predicted"))
    removed = _score_increments(F.col("replaces"))
    deltas = changes.select(
        "model", *[(added[name] - removed[name]).alias(name) for name in added]
    )
    totals = (
        deltas.unionByName(scoreboard.read(before=batch_id).drop("accuracy"))
        .groupBy("model")
        .agg(*[F.sum(name).alias(name) for name in added])
        .withColumn("accuracy", F.col("correct") / F.col("scored"))
    )
    run_concurrently(
        spark,
        lambda: verdicts.upsert(changes, batch_id),
        lambda: scoreboard.replace(totals, batch_id),
    )


def _score_increments(verdict: Column) -> dict[str, Column]:
    """Return a verdict's 0/1 increment for each scoreboard count; all zero for a null verdict."""
    conditions = {
        "scored": verdict.isNotNull(),
        "correct": verdict["predicted"] == verdict["actual"],
        "unparsed": verdict["predicted"] == UNPARSED,
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }

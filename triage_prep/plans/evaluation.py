"""Evaluate logged model responses against their labelled examples.

Each model is scored once per example, using its latest successful response. A response with no
parseable class counts as incorrect. Examples whose expected output has no class aren't scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.answers import parse_answer_class
from triage_prep.operators import error_analysis, scoring
from triage_prep.operators.error_analysis import SLICE_CAPTIONS
from triage_prep.operators.joins import join_lookup, prefilter, materialize_with_size
from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import LABELS
from triage_prep.sinks.files import run_concurrently, write_summary, write_table
from triage_prep.sources.events import read_events
from triage_prep.sources.examples import (
    VALID,
    filter_labelled_examples,
    examples_in,
    parse_lines,
    read_lines,
)
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint, make_unique_path


def evaluate(responses: DataFrame, parsed_lines: DataFrame, output: str) -> DataFrame:
    """Write the scored examples, the responses that can't be scored, and the scorecard."""
    actual = parse_answer_class(F.col("output")).alias("actual")
    lines, lookup_size = materialize_with_size(
        parsed_lines.select("example_id", "split", "status", actual)
    )
    scored = scoring.score(
        responses, lines.where(F.col("actual").isNotNull()).drop("status")
    )

    reason = (
        F.when(F.col("status").isNull(), "unknown_example")
        .when(F.col("status") != VALID, "invalid_example")
        .otherwise("unclassified_example")
        .alias("reason")
    )
    response_keys = (
        responses.select("response_id", "model", "example_id").dropna().distinct()
    )
    joined = join_lookup(response_keys, lines, ["example_id"], "left", lookup_size)
    unscorable = joined.where(F.col("actual").isNull()).select(
        *response_keys.columns, reason
    )

    written_scores, _ = run_concurrently(
        responses.sparkSession,
        lambda: write_table(scored, f"{output}/scored"),
        lambda: write_table(unscorable, f"{output}/set_aside"),
    )
    scorecard = checkpoint(scoring.scorecard(written_scores, ["model", "split"]))
    write_summary(scorecard, f"{output}/scorecard", ["model", "split"])
    return scorecard


def evaluate_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a scorecard of accuracy and macro F1 per split for every model with responses."""
    responses, lines = _load_responses_and_lines(spark, data_dir)
    return evaluate(
        responses, parse_lines(lines), output or make_unique_path(spark, "evaluation")
    )


def response_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including unparsed predictions."""
    return scoring.confusion_matrix(_load_scored_predictions(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class."""
    return scoring.compute_class_metrics(_load_scored_predictions(spark, data_dir))


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's accuracy to quantify sampling noise."""
    return scoring.bootstrap_interval(_load_scored_predictions(spark, data_dir))


def accuracy_by_event_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per vendor, message type and lifecycle stage."""
    return error_analysis.accuracy_by_field(
        *_load_responses_and_examples(spark, data_dir)
    )


def missed_threat_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malicious examples that any model classified as benign, for analyst review."""
    return error_analysis.missed_threats(*_load_responses_and_examples(spark, data_dir))


def base_versus_tuned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each tuned model with its base on the examples both answered; write both answers."""
    tuned_models = (
        read_table(spark, data_dir, "served_models")
        .select("model", "base_model")
        .dropna()
    )
    pairs = error_analysis.side_by_side(
        *_load_responses_and_examples(spark, data_dir), tuned_models
    )
    written_pairs = write_table(
        pairs, output or make_unique_path(spark, "side-by-side")
    )
    return error_analysis.tuning_gains(written_pairs, tuned_models)


def accuracy_at_live_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each model's scores on balanced examples to the live events' label distribution."""
    return error_analysis.reweight_by_label_distribution(
        _load_scored_predictions(spark, data_dir), read_events(spark, data_dir)
    )


def _load_responses_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses = read_table(spark, data_dir, "model_responses")
    # Most lines are training examples with no responses, so prefilter to avoid parsing them.
    return responses, prefilter(
        read_lines(spark, data_dir), responses.select("example_id")
    )


def _load_responses_and_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses, lines = _load_responses_and_lines(spark, data_dir)
    return responses, filter_labelled_examples(examples_in(lines))


def _load_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(*_load_responses_and_examples(spark, data_dir))


_BY_CLASS = (
    f"{sql.SCORED}, by_class AS (SELECT *, unnest({list(LABELS)}) AS label FROM scored)"
)

SCORECARD_SQL = f"""
WITH {_BY_CLASS}, classes AS (
    SELECT model, split, count(*) AS scored, count(*) FILTER (predicted = actual) AS correct,
        count(*) FILTER (predicted = 'unparsed') AS unparsed,
        2 * count(*) FILTER (actual = label AND predicted = label) / greatest(1,
            count(*) FILTER (actual = label) + count(*) FILTER (predicted = label)) AS f1
    FROM by_class GROUP BY model, split, label
)
SELECT model, split, scored, correct, unparsed, correct / scored AS accuracy, avg(f1) AS macro_f1
FROM classes GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_BY_CLASS}
SELECT model, label AS actual,
    count(*) FILTER (s.actual = label AND predicted = 'benign') AS predicted_benign,
    count(*) FILTER (s.actual = label AND predicted = 'suspicious') AS predicted_suspicious,
    count(*) FILTER (s.actual = label AND predicted = 'malicious') AS predicted_malicious,
    count(*) FILTER (s.actual = label AND predicted = 'unparsed') AS unparsed
FROM by_class s GROUP BY model, label
"""

CLASS_METRICS_SQL = f"""
WITH {_BY_CLASS}
SELECT model, label, count(*) FILTER (actual = label) AS support,
    count(*) FILTER (predicted = label) AS predictions,
    count(*) FILTER (actual = label AND predicted = label) AS hits,
    hits / nullif(predictions, 0) AS "precision", hits / nullif(support, 0) AS recall,
    2 * hits / nullif(support + predictions, 0) AS f1
FROM by_class GROUP BY model, label
"""

ACCURACY_BY_FIELD_SQL = """
WITH {}, sliced AS ({})
SELECT model, field, coalesce(value, '') AS value, count(*) AS scored,
    count(*) FILTER (predicted = actual) AS correct, avg((predicted = actual)::INT) AS accuracy
FROM sliced GROUP BY 1, 2, 3
""".format(
    sql.SCORED,
    " UNION ALL ".join(
        f"SELECT *, '{caption}' AS field, {sql.text_after_caption('input', caption)} AS value FROM scored"
        for caption in SLICE_CAPTIONS
    ),
)

MISSED_THREATS_SQL = f"""
WITH {sql.SCORED}
SELECT example_id, input, count(*) AS models_scored,
    list(model ORDER BY model) FILTER (predicted = 'benign') AS missed_by
FROM scored WHERE actual = 'malicious'
GROUP BY example_id, input HAVING bool_or(predicted = 'benign')
"""

BASE_VERSUS_TUNED_SQL = f"""
WITH {sql.SCORED}, marks AS (SELECT model, example_id, predicted = actual AS is_right FROM scored)
SELECT m.model, m.base_model, count(base.is_right) AS paired,
    count(*) FILTER (tuned.is_right AND base.is_right) AS both_right,
    count(*) FILTER (tuned.is_right AND NOT base.is_right) AS only_tuned,
    count(*) FILTER (NOT tuned.is_right AND base.is_right) AS only_base,
    count(*) FILTER (NOT tuned.is_right AND NOT base.is_right) AS neither,
    (only_tuned - only_base) / nullif(paired, 0) AS accuracy_gain
FROM served_models m
LEFT JOIN marks tuned ON tuned.model = m.model
LEFT JOIN marks base ON base.model = m.base_model AND base.example_id = tuned.example_id
WHERE m.base_model IS NOT NULL
GROUP BY m.model, m.base_model
"""

LIVE_LABEL_DISTRIBUTION_SQL = f"""
WITH {sql.CLEANED}, {sql.SCORED}, weighted AS (
    SELECT model, actual, predicted,
        coalesce(live, 0) / count(*) OVER (PARTITION BY model, actual) AS weight
    FROM scored LEFT JOIN (SELECT label_binary AS actual, count(*) AS live FROM cleaned GROUP BY 1)
        USING (actual)
)
SELECT model, sum(if(predicted = actual, weight, 0)) / nullif(sum(weight), 0) AS expected_accuracy,
    sum(if(actual = 'benign' AND predicted IN ('suspicious', 'malicious'), weight, 0))
        AS expected_false_alarms,
    sum(if(actual = 'malicious' AND predicted = 'benign', weight, 0)) AS expected_missed
FROM weighted GROUP BY model HAVING count(DISTINCT actual) = 3
"""

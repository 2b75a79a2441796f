"""Profile events before building a dataset: dropped rows, class balance, length and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from triage_prep.operators import profiles
from triage_prep.operators.cleaning import clean
from triage_prep.operators.distributions import frequent_values
from triage_prep.operators.profiles import CATEGORY_FIELDS, SCORE_FIELDS
from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import LABEL, MESSAGE
from triage_prep.sinks.files import write_summary
from triage_prep.sources.events import read_events
from triage_prep.workspace import checkpoint, make_unique_path

MIN_FREQUENT_SHARE = 0.01


def label_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report usable event counts per label before and after balancing, without sampling."""
    report = checkpoint(profiles.label_shares(read_events(spark, data_dir)))
    write_summary(
        report, output or make_unique_path(spark, "label-distribution"), [LABEL]
    )
    return report


def cleaning_losses_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each cleaning rule removes, per vendor and product."""
    return profiles.count_cleaning_outcomes(
        read_events(spark, data_dir), ["vendor_name", "product_name"]
    )


def message_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all usable events in 50 equal-width bins of cleaned message length."""
    return profiles.length_histogram(read_events(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper quantiles of cleaned message length per label."""
    return profiles.length_quantiles(read_events(spark, data_dir))


def approx_distinct_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct messages, sources and destinations per class."""
    return profiles.estimate_class_cardinality(read_events(spark, data_dir))


def frequent_values_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages and source IPs that account for at least 1% of a class."""
    events = clean(read_events(spark, data_dir))
    frequent = frequent_values(
        events, {"src_ip": "src_ip", "message": MESSAGE}, MIN_FREQUENT_SHARE
    )
    return frequent.withColumnRenamed("rows", "estimated_rows")


def field_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage for each prompt field."""
    return profiles.label_leakage(read_events(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH {sql.CLEANED}, counts AS (
    SELECT label_binary, count(*) AS count_before, least(count(*), 50000) AS count_after
    FROM cleaned GROUP BY label_binary
)
SELECT *, count_before / sum(count_before) OVER () AS share_before,
    count_after / sum(count_after) OVER () AS share_after
FROM counts
"""

CLEANING_OUTCOMES_SQL = f"""
SELECT coalesce(vendor_name, 'unknown') AS vendor_name,
    coalesce(product_name, 'unknown') AS product_name,
    count(*) AS events,
    count(*) FILTER (label_binary IS NULL) AS no_label,
    count(*) FILTER (NOT known) AS other_label,
    count(*) FILTER (known AND message_sanitized IS NULL) AS no_message,
    count(*) FILTER (known AND length(message_sanitized) < 20) AS short_message,
    count(*) FILTER (known AND length(message_sanitized) >= 20) AS usable
FROM (SELECT *, lower(label_binary) IN {sql.CLASSES} AS known FROM security_events)
GROUP BY 1, 2
"""

MESSAGE_LENGTH_HISTOGRAM_SQL = f"""
WITH {sql.CLEANED}, lengths AS (
    SELECT length(message_sanitized) AS n FROM cleaned
), ranged AS (
    SELECT n, min(n) OVER () AS lo, max(n) OVER () AS hi FROM lengths
), filled AS (
    SELECT CASE WHEN lo = hi THEN 25 ELSE least(49, (n - lo) * 50 // (hi - lo)) END AS bin,
        count(*) AS events
    FROM ranged GROUP BY 1
), bins AS (
    SELECT unnest(range(50)) AS bin, if(lo = hi, lo - 0.5, lo)::DOUBLE AS origin,
        if(lo = hi, 1, hi - lo) AS span
    FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT bin::INT AS bin, origin + bin * span / 50 AS bin_start,
    origin + (bin + 1) * span / 50 AS bin_end, coalesce(events, 0) AS events
FROM bins LEFT JOIN filled USING (bin)
"""

FREQUENT_VALUES_SQL = f"""
WITH {sql.CLEANED}, field_values AS (
    SELECT label_binary, 'src_ip' AS field, src_ip AS value FROM cleaned
    UNION ALL
    SELECT label_binary, 'message', message_sanitized FROM cleaned
)
SELECT label_binary, field, value, count(*) AS estimated_rows
FROM field_values GROUP BY label_binary, field, value
QUALIFY value IS NOT NULL
    AND 100 * count(*) >= sum(count(*)) OVER (PARTITION BY label_binary, field)
"""

_LEAKAGE_VALUES = {
    **{name: name for name in CATEGORY_FIELDS},
    "matched_rules": "to_json(matched_rules)",
    **{
        name: f"if({name} BETWEEN 0 AND 1, floor(10 * {name})::INT, NULL)"
        for name in SCORE_FIELDS
    },
}

FIELD_LABEL_LEAKAGE_SQL = """
WITH {}, cells AS (
    SELECT field, value, label_binary, count(*) AS n FROM ({}) GROUP BY ALL
), margins AS (
    SELECT *, sum(n) OVER (PARTITION BY field) AS total,
        sum(n) OVER (PARTITION BY field, value) AS with_value,
        sum(n) OVER (PARTITION BY field, label_binary) AS with_label,
        row_number() OVER (PARTITION BY field, value ORDER BY n DESC) = 1 AS is_majority
    FROM cells
)
SELECT field, count(*) FILTER (is_majority) AS distinct_values,
    sum(n / total * log2(n * total / (with_value * with_label))) AS information_bits,
    sum(n / total) FILTER (is_majority) AS majority_accuracy
FROM margins GROUP BY field
""".format(
    sql.CLEANED,
    " UNION ALL ".join(
        f"SELECT '{name}' AS field, {value}::VARCHAR AS value, label_binary FROM cleaned"
        for name, value in _LEAKAGE_VALUES.items()
    ),
)

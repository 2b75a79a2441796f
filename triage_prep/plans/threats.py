"""Threat analysis jobs: detector score calibration, host grouping and event correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.operators.calibration import fit_calibration_curves
from triage_prep.operators.cleaning import filter_usable_events
from triage_prep.operators.components import connected_components
from triage_prep.operators.correlation import correlate_suspicious
from triage_prep.schemas import LABEL, UNKNOWN
from triage_prep.sources.events import read_events


def suspicion_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-product curve mapping suspicion score to the probability of a malicious label."""
    scored_df = filter_usable_events(read_events(spark, data_dir)).select(
        F.coalesce("product_name", F.lit(UNKNOWN)).alias("product_name"),
        F.col("suspicion_score").try_cast("double").alias("score"),
        (F.col(LABEL) == "malicious").alias("positive"),
    )
    curves_df = fit_calibration_curves(
        scored_df.where(F.col("score").between(0, 1)), "product_name"
    )
    return curves_df.withColumnsRenamed(
        {"rows": "events", "positives": "malicious_events"}
    )


def affected_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs linked by malicious events into connected components to be reviewed together."""
    malicious_df = filter_usable_events(read_events(spark, data_dir)).where(
        F.col(LABEL) == "malicious"
    )
    components_df = connected_components(malicious_df, "src_ip", "dst_ip")
    return components_df.toDF("address", "group_id", "group_size")


def correlate_suspicious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize related events and repeated attempts from each suspicious event's source IP."""
    return correlate_suspicious(read_events(spark, data_dir))


RELATED_EVENTS_SQL = """
WITH once AS (SELECT DISTINCT ON (event_id) * FROM security_events)
SELECT own.event_id, count(other.event_id) AS related_events,
    list_sort(list_distinct(list(other.message_type))) AS related_types,
    count(*) FILTER (other.message_type = own.message_type AND other.action = own.action)
        AS repeated_attempts,
    count(*) FILTER (lower(other.label_binary) = 'malicious') AS related_malicious
FROM once AS own LEFT JOIN once AS other
    ON other.src_ip = own.src_ip AND other.event_id <> own.event_id
    AND other.timestamp BETWEEN own.timestamp - INTERVAL 1 HOUR AND own.timestamp + INTERVAL 1 HOUR
WHERE lower(own.label_binary) = 'suspicious' AND length(own.message_sanitized) >= 20
GROUP BY own.event_id
"""

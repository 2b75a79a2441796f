"""Filter out unusable events and normalise labels and messages.

Labels are lowercased but not trimmed, because surrounding whitespace indicates a broken export. The
length check applies to the raw message, so a cleaned message can be shorter than the minimum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.text import collapse_whitespace
from triage_prep.schemas import LABEL, LABELS, MESSAGE, MESSAGE_LENGTH

MIN_MESSAGE_CHARS = 20

# Possible cleaning outcomes for an event, in rule evaluation order.
OUTCOMES = ("no_label", "other_label", "no_message", "short_message", "usable")


def normalised_label() -> Column:
    """Return the label as a lowercase string."""
    return F.lower(F.col(LABEL).cast("string"))


def has_known_label() -> Column:
    """Return whether the label is one of the three classes, or null if the label is null."""
    return normalised_label().isin(*LABELS)


def has_min_message_length() -> Column:
    """Return whether the raw message meets the minimum length, or null if the message is null."""
    # Checking for the last required character is cheaper than computing the full length.
    return F.substring(F.col(MESSAGE).cast("string"), MIN_MESSAGE_CHARS, 1) != ""


def is_usable() -> Column:
    """Return whether an event passes the label and length checks required for an example."""
    return has_known_label() & has_min_message_length()


def cleaning_outcome() -> Column:
    """Return the first of ``OUTCOMES`` that applies to an event."""
    return (
        F.when(F.col(LABEL).isNull(), "no_label")
        .when(~has_known_label(), "other_label")
        .when(F.col(MESSAGE).isNull(), "no_message")
        .when(~has_min_message_length(), "short_message")
        .otherwise("usable")
    )


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Return usable events with normalised labels, leaving messages unchanged."""
    return events.where(is_usable()).withColumn(LABEL, normalised_label())


def with_clean_message(events: DataFrame) -> DataFrame:
    """Collapse whitespace in the message and add the cleaned message's length."""
    cleaned = events.withColumn(
        MESSAGE, collapse_whitespace(F.col(MESSAGE).cast("string"))
    )
    return cleaned.withColumn(MESSAGE_LENGTH, F.length(MESSAGE))


def clean(events: DataFrame) -> DataFrame:
    """Return usable events with normalised labels and messages."""
    return with_clean_message(filter_usable_events(events))

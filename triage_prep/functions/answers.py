"""Format the four-line triage answer for a label, and parse answers from arbitrary text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from triage_prep.functions.columns import map_lookup
from triage_prep.functions.text import extract_field_value, strip
from triage_prep.schemas import LABELS

UNPARSED = "unparsed"
UNCLASSIFIED = "unclassified"


class Answer(NamedTuple):
    classification: str
    risk_level: str
    explanation: str
    recommended_action: str


# The field name on each answer line, and the fixed training target for each label.
ANSWER_FIELD_NAMES = Answer(
    "Classification", "Risk level", "Explanation", "Recommended action"
)
ANSWERS = (
    Answer(
        "benign",
        "low",
        "The event does not show strong indicators of compromise based on the available fields. "
        "No high-risk lifecycle stage or confirmed malicious behavior is evident from this record "
        "alone.",
        "No immediate escalation is required. Continue monitoring for repeated or correlated "
        "activity.",
    ),
    Answer(
        "suspicious",
        "medium",
        "The event contains indicators that require analyst review, such as suspicious behavior, "
        "elevated severity, matched detection logic, or possible attack lifecycle context.",
        "Correlate this event with authentication, endpoint, and network activity. Escalate if "
        "related events, privileged accounts, or repeated attempts are observed.",
    ),
    Answer(
        "malicious",
        "high",
        "The event is associated with high-confidence malicious behavior or attack activity. The "
        "available fields suggest potential compromise, exploitation, lateral movement, or other "
        "incident-level behavior.",
        "Escalate to incident response, review affected hosts and accounts, block related "
        "indicators, and preserve evidence.",
    ),
)

ANSWER_TEXTS = {
    answer.classification: "\n".join(
        f"{name}: {value}" for name, value in zip(ANSWER_FIELD_NAMES, answer)
    )
    for answer in ANSWERS
}


def answer_for(label: Column) -> Column:
    """Return the answer text for a lowercase label, or null if the label is unknown."""
    return map_lookup(label, ANSWER_TEXTS)


def get_risk_level(label: Column) -> Column:
    """Return the risk level for a lowercase label, or null if the label is unknown."""
    return map_lookup(
        label, {answer.classification: answer.risk_level for answer in ANSWERS}
    )


def parse_answer_fields(text: Column) -> dict[str, Column]:
    """Return the four trimmed answer fields, keyed by name. Missing or empty fields are null."""
    return {
        name: F.nullif(strip(extract_field_value(text, field_name)), F.lit(""))
        for name, field_name in ANSWER_FIELD_NAMES._asdict().items()
    }


def parse_answer_class(text: Column, default: str | None = None) -> Column:
    """The class that the first ``Classification:`` line names, in any case, else ``default``."""
    parsed_label = F.lower(
        strip(extract_field_value(text, ANSWER_FIELD_NAMES.classification))
    )
    return F.coalesce(
        map_lookup(parsed_label, dict(zip(LABELS, LABELS))), F.lit(default)
    )

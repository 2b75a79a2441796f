"""Schemas and constants shared by all jobs."""

LABEL = "label_binary"
MESSAGE = "message_sanitized"
MESSAGE_LENGTH = "message_length_chars"

LABELS = ("benign", "suspicious", "malicious")
SPLITS = ("train", "validation", "test")
TRAINING_SPLITS = ("train", "validation")
HELD_OUT_SPLITS = ("validation", "test")

# Placeholder value for columns missing from an export.
UNKNOWN = "unknown"

# The sixteen columns that the jobs expect in an event export.
EVENT_COLUMNS = (
    "timestamp",
    "message_type",
    "vendor_name",
    "product_name",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "action",
    "severity",
    "message_sanitized",
    "label_binary",
    "label_confidence",
    "suspicion_score",
    "lifecycle_stage",
    "matched_rules",
)

# Event columns that hold floating-point scores.
SCORE_COLUMNS = ("label_confidence", "suspicion_score")

# Events are unusable without these columns, so an export missing either one is rejected.
ESSENTIAL_COLUMNS = (LABEL, MESSAGE)

EXAMPLE_FIELDS = ("instruction", "input", "output")
EXAMPLE_SCHEMA = "instruction string, input string, output string"

# Schemas of a dataset build's CSV reports: folder name -> column -> type.
REPORT_SCHEMAS = {
    "label_distribution_before": {LABEL: "string", "count": "bigint"},
    "label_distribution_after": {LABEL: "string", "count": "bigint"},
    "message_lengths_sample": {LABEL: "string", MESSAGE_LENGTH: "bigint"},
    "split_counts": {"split": "string", LABEL: "string", "count": "bigint"},
}

EVENT_SCHEMA = """
    event_id bigint, timestamp timestamp_ntz, message_type string, vendor_name string,
    product_name string, src_ip string, dst_ip string, src_port int, dst_port int, action string,
    severity string, message_sanitized string, label_binary string, label_confidence double,
    suspicion_score double, lifecycle_stage string, matched_rules array<string>,
    received_at timestamp_ntz
"""

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp_ntz, body string"

RESPONSE_SCHEMA = """
    response_id bigint, example_id bigint, request_id bigint, model string, temperature double,
    created_at timestamp_ntz, done_reason string, response string, received_at timestamp_ntz
"""

CHAT_MESSAGE_SCHEMA = """
    message_id bigint, chat_id bigint, turn int, role string, content string, sent_at timestamp_ntz
"""

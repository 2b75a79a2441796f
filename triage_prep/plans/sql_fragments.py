"""DuckDB SQL fragments shared by the ``*_SQL`` statements in several modules."""

from triage_prep.functions.answers import ANSWER_TEXTS
from triage_prep.functions.prompts import EVENT_FIELD_COLUMNS

CLASSES = "('benign', 'suspicious', 'malicious')"
WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CLEAN_MESSAGE = r"regexp_replace(message_sanitized, '[ \t\n\x0B\f\r]+', ' ', 'g')"


def format_double(column: str) -> str:
    """Return SQL that formats a double for prompts: decimal from 0.001 to 10^7, else like 2.5E-4."""
    scientific = f"printf('%.14e', {column})"
    mantissa = rf"regexp_extract({scientific}, '^(-?\d\.\d+?)0*e', 1)"
    return f"""CASE
        WHEN isnan({column}) THEN 'NaN'
        WHEN {column} = 0 OR (abs({column}) >= 1e-3 AND abs({column}) < 1e7) THEN {column}::VARCHAR
        ELSE {mantissa} || 'E' || split_part({scientific}, 'e', 2)::INT END"""


def event_value(column: str) -> str:
    """Return SQL that formats a column of the current export as a string."""
    if column in ("label_confidence", "suspicion_score"):
        return format_double(column)
    if column == "matched_rules":
        items = "list_transform(matched_rules, lambda rule: coalesce(rule, 'null'))"
        return f"'[' || array_to_string({items}, ', ') || ']'"
    return f'"{column}"::VARCHAR'


def legacy_value(column: str) -> str:
    """Return SQL that formats a column of the legacy export as a string."""
    return (
        format_double(column) if column == "suspicion_score" else f'"{column}"::VARCHAR'
    )


def event_lines(captions=tuple(EVENT_FIELD_COLUMNS)) -> str:
    """Return SQL that renders a cleaned event as ``caption: value`` lines."""
    lines = [
        f"concat('{name}: ', {event_value(EVENT_FIELD_COLUMNS[name])})"
        for name in captions
    ]
    return f"concat_ws(chr(10), {', '.join(lines)})"


def lines_starting_with(text: str, caption: str) -> str:
    """Return SQL that lists the lines of ``text`` starting with ``caption``."""
    return f"list_filter(string_split({text}, chr(10)), lambda l: starts_with(l, '{caption}: '))"


def text_after_caption(text: str, caption: str) -> str:
    """Return SQL for the text after ``caption`` on the first matching line, or null if none."""
    return f"substr({lines_starting_with(text, caption)}[1], {len(caption) + 3})"


def answer_field(text: str, caption: str) -> str:
    """Return SQL for ``text_after_caption`` with whitespace trimmed, or null if empty."""
    return f"nullif(trim({text_after_caption(text, caption)}, {WHITESPACE}), '')"


def extract_class(text: str) -> str:
    """Return SQL that extracts the class label from ``text``, or null if missing or invalid."""
    label = f"lower({answer_field(text, 'Classification')})"
    return f"CASE WHEN {label} IN {CLASSES} THEN {label} END"


def request_body(model: str) -> str:
    """Return SQL that builds the JSON request body for ``model`` from a row's ``PROMPT``."""
    options = "{'num_predict': 120, 'temperature': 0.1::DOUBLE, 'num_ctx': 1024}"
    fields = (
        f"'model': {model}, 'prompt': {PROMPT}, 'stream': false, 'options': {options}"
    )
    return f"to_json({{{fields}}})::VARCHAR"


ANSWER = "CASE lower(label_binary) {} END".format(
    " ".join(f"WHEN '{label}' THEN '{text}'" for label, text in ANSWER_TEXTS.items())
)

PROMPT = (
    "'### Instruction:\n' || instruction || '\n\n### Cybersecurity Event:\n' || input"
    " || '\n\n### Response:\n'"
)

CLEANED = f"""cleaned AS (
    SELECT * REPLACE (lower(label_binary) AS label_binary, {CLEAN_MESSAGE} AS message_sanitized)
    FROM (
        FROM security_events
        WHERE lower(label_binary) IN {CLASSES} AND length(message_sanitized) >= 20
    )
)"""

EXAMPLES = f"""documents_of_lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS doc FROM example_lines
), decoded AS (
    SELECT example_id, split, file_name, doc ->> 'instruction' AS instruction,
        doc ->> 'input' AS input, doc ->> 'output' AS output
    FROM documents_of_lines
    WHERE json_type(doc, '$.instruction') = 'VARCHAR' AND json_type(doc, '$.input') = 'VARCHAR'
        AND json_type(doc, '$.output') = 'VARCHAR'
), examples AS (
    SELECT *, {extract_class("output")} AS actual FROM decoded
)"""

SCORED = f"""{EXAMPLES}, scored AS (
    SELECT model, example_id, split, input, actual,
        coalesce({extract_class("response")}, 'unparsed') AS predicted
    FROM model_responses JOIN examples USING (example_id)
    WHERE response IS NOT NULL AND actual IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model, example_id ORDER BY created_at DESC, response_id DESC
    ) = 1
)"""

TYPED_PROMPTS = """typed_prompts AS (
    SELECT DISTINCT request_id, sent_at, doc ->> 'prompt' AS typed
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM inference_requests)
    WHERE json_type(doc, '$.prompt') = 'VARCHAR'
)"""

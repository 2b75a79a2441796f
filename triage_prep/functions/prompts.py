"""Format model inputs: event text, training text, chat turns and request bodies."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from triage_prep.functions.columns import format_as_string
from triage_prep.schemas import SCORE_COLUMNS

# Prompt template. A fine-tuned model requires the exact format it was trained on.
INSTRUCTION = (
    "Analyze the following cybersecurity event and provide a SOC triage assessment."
)
INSTRUCTION_HEADING = "### Instruction:\n"
EVENT_HEADING = "\n\n### Cybersecurity Event:\n"
RESPONSE_HEADING = "\n\n### Response:\n"

# Field name -> event column, in the order the lines appear in the event text.
EVENT_FIELD_COLUMNS = {
    "Timestamp": "timestamp",
    "Message type": "message_type",
    "Vendor": "vendor_name",
    "Product": "product_name",
    "Severity": "severity",
    "Action": "action",
    "Source IP": "src_ip",
    "Source port": "src_port",
    "Destination IP": "dst_ip",
    "Destination port": "dst_port",
    "Label confidence": "label_confidence",
    "Suspicion score": "suspicion_score",
    "Lifecycle stage": "lifecycle_stage",
    "Matched rules": "matched_rules",
    "Message": "message_sanitized",
}
SHORT_FIELD_NAMES = (
    "Severity",
    "Action",
    "Lifecycle stage",
    "Matched rules",
    "Message",
)

# These fields come from the labelling process rather than the device, and cause label leakage.
HINT_FIELD_NAMES = ("Label confidence", "Suspicion score", "Matched rules")

# Chat template: supported roles, the end-of-turn marker and the generation prompt.
CHAT_ROLES = ("system", "user", "assistant")
END_OF_TURN = "</s>\n"
ASSISTANT_TURN_PREFIX = "<|assistant|>\n"

# Generation settings for triage requests.
REQUEST_OPTIONS = {"num_predict": 120, "temperature": 0.1, "num_ctx": 1024}


def event_text(field_names: Iterable[str] = tuple(EVENT_FIELD_COLUMNS)) -> Column:
    """Format event columns as one ``Field: value`` line per field. Nulls render as empty values."""
    parts = []
    for field_name in field_names:
        col_name = EVENT_FIELD_COLUMNS[field_name]
        parts.append(F.lit(f"\n{field_name}: " if parts else f"{field_name}: "))
        parts.append(
            format_as_string(col_name)
            if col_name in SCORE_COLUMNS
            else F.col(col_name).cast("string")
        )
    return F.concat_ws("", *parts)


def format_triage_prompt(
    instruction: Column, event: Column, event_heading: bool = True
) -> Column:
    """Format a training prompt without its answer. The prompt test omits the event heading."""
    separator = EVENT_HEADING if event_heading else "\n\n"
    return F.concat(
        F.lit(INSTRUCTION_HEADING),
        instruction,
        F.lit(separator),
        event,
        F.lit(RESPONSE_HEADING),
    )


def format_manual_prompt(text: Column) -> Column:
    """Wrap a hand-written prompt, unmodified, in the headings a fine-tuned model expects."""
    return F.concat(F.lit(INSTRUCTION_HEADING), text, F.lit(RESPONSE_HEADING))


def format_example_prompt(event_heading: bool = True) -> Column:
    """Format a prompt from the ``instruction`` and ``input`` columns."""
    return format_triage_prompt(F.col("instruction"), F.col("input"), event_heading)


def format_training_text() -> Column:
    """Concatenate an example's prompt and ``output``, without an EOS token."""
    return F.concat(format_example_prompt(), F.col("output"))


def format_chat_turn(role: Column | str, content: Column) -> Column:
    """Apply the chat template to one turn. Returns null for an unsupported role or null content."""
    role = F.lit(role)
    turn = F.concat(F.lit("<|"), role, F.lit("|>\n"), content, F.lit(END_OF_TURN))
    return F.when(role.isin(*CHAT_ROLES), turn)


def served_prompt(system_prompt: Column, prompt: Column) -> Column:
    """Render the model server's prompt: optional system turn, user turn and assistant prefix."""
    system_turn = F.when(
        system_prompt != "", format_chat_turn("system", system_prompt)
    ).otherwise("")
    return F.concat(
        system_turn, format_chat_turn("user", prompt), F.lit(ASSISTANT_TURN_PREFIX)
    )


def build_request_body(
    model: Column, prompt: Column, options: Mapping = REQUEST_OPTIONS
) -> Column:
    """Build the single-line JSON body of a non-streaming request to the model server."""
    settings = F.struct(*[F.lit(value).alias(name) for name, value in options.items()])
    return F.to_json(
        F.struct(
            model.alias("model"),
            prompt.alias("prompt"),
            F.lit(False).alias("stream"),
            settings.alias("options"),
        )
    )

"""Edge-case rows for every table.

All rows are synthetic test data, including the chat turns, the model responses and the deliberately
malformed JSON and CSV.
"""

import json
from datetime import datetime, timedelta

from tests.support import NOON, make_answer, event, make_example_line, response

FULL_EVENT = event(
    1,
    "Malicious",
    ' two\r\n\tlines, "quoted"\x0b\u00a0and 😀 ',
    timestamp=datetime(2025, 3, 9, 2, 30, 7, 120000),
    message_type="ids_alert",
    vendor_name="Acme",
    product_name="Gate",
    src_ip="10.0.0.1",
    dst_ip="10.0.0.2",
    src_port=1024,
    dst_port=443,
    action="deny\nall",
    severity="high",
    label_confidence=3.0,
    suspicion_score=0.00025,
    lifecycle_stage="",
    matched_rules=["a", None, "b"],
)

SECURITY_EVENTS = [
    FULL_EVENT,
    FULL_EVENT,
    {**FULL_EVENT, "event_id": 2, "label_binary": "BENIGN"},
    event(3, " Benign"),
    event(4, "benign\n"),
    event(5, None),
    event(6, ""),
    event(7, message="x" * 19),
    event(8, message="😀" * 20),
    event(9, message="a" + " " * 30 + "b"),
    {**event(10), "message_sanitized": None},
    event(11, timestamp=None, vendor_name="unknown", matched_rules=[]),
    event(12, "suspicious", matched_rules=["a, b"], suspicion_score=float("nan")),
    event(
        13,
        "malicious",
        matched_rules=["a", "b"],
        suspicion_score=-1.0,
        label_confidence=1e7,
    ),
    event(14, "malicious", src_ip="10.0.0.9", dst_ip="10.0.0.9", suspicion_score=1.0),
    event(15, "malicious", src_ip="", dst_ip="10.0.0.2", suspicion_score=0.0),
    event(
        16, "malicious", src_ip="10.0.0.7", vendor_name="ACME", matched_rules=["null"]
    ),
    event(17, message="long " * 4000, matched_rules=[None]),
    *[event(18, src_ip="10.0.0.1")] * 12,
]

LEGACY_EVENTS = [
    event(
        1,
        "Suspicious",
        timestamp="1740135132",
        severity=3,
        src_port="-",
        matched_rules='["a"]',
    ),
    event(2, "pending", timestamp=None, sensor_name="tap", suspicion_score=0.5),
]

UPLOADS = {
    "plain.csv": "label_binary,message_sanitized\nbenign,first\nbenign,first\n",
    "marked.csv": '\ufeff\r\n"Message_Sanitized",x,LABEL_BINARY,x\r\n\r\n"a, ""b""\r\nc",1,,2\r\n',
    "repeats.csv": 'action,label_binary,action,message_sanitized\n" one ",""," two",""""\n',
    "ragged.csv": 'label_binary,message_sanitized\nshort\na,b,c\n""\n \n,\nlast,no line end',
    "unlabelled.csv": "message_sanitized, label_binary,é\nhello,benign,1\n",
    "header only.csv": "label_binary,message_sanitized",
    "long.csv": 'label_binary,message_sanitized\nbenign,"'
    + 'say ""hi"",\n' * 20_000
    + '"\n',
    "empty.csv": "",
    "null.csv": None,
    "notes.txt": "label_binary,message_sanitized\nbenign,ignored\n",
    "upper.CSV": "label_binary,message_sanitized\nbenign,ignored\n",
}

VALID_LINE = '{"instruction":"i","input":"x","output":"o"}'
INVALID_LINES = {
    None: "blank",
    " \t\x0b": "blank",
    "\u00a0": "malformed",
    VALID_LINE[:-5]: "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    VALID_LINE + "," + VALID_LINE: "malformed",
    VALID_LINE + "] and more": "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    f"[{VALID_LINE}]": "malformed",
    "null": "malformed",
    "{}": "incomplete",
    VALID_LINE.replace('"x"', "null"): "incomplete",
    VALID_LINE.replace('"x"', "7"): "incomplete",
    VALID_LINE.replace('"x"', '["x"]'): "incomplete",
    VALID_LINE.replace("input", "Input"): "incomplete",
}

LABEL_HINT_TEXT = "Matched rules: [a]\nVendor:  Acme \nmatched rules: x\nsee Suspicion score: 1\n\nVendor: B"
EXAMPLE_LINES = [
    make_example_line(1, "benign", text=LABEL_HINT_TEXT),
    make_example_line(2, " MALICIOUS\r", text="Timestamp: " + "\n" * 14),
    make_example_line(3, "suspicious", "validation", text="Suspicion score: 1"),
    make_example_line(4, "malicious", "validation", text=""),
    make_example_line(5, "unsure"),
    make_example_line(6, "benign", "Train"),
    make_example_line(
        7, "benign", "train", text='é\u2028\x00"\\ ▁😀</s>' + "ab " * 1500
    ),
    make_example_line(8, "suspicious", "train", text="aaab aaaa  ba"),
    make_example_line(
        9,
        line=' {"output":"", "extra":{"input":1}, "input":"\\u00e9", "instruction":""} ',
    ),
    *[
        make_example_line(20 + i, split="train", line=line)
        for i, line in enumerate(INVALID_LINES)
    ],
]

MODEL_RESPONSES = [
    *[response(1, 1, make_answer("malicious"), temperature=0.1)] * 2,
    response(2, 1, make_answer("Benign"), temperature=0.1),
    response(3, 1, None, seconds=9, temperature=0.1, done_reason="length"),
    *[response(4, 2, make_answer("benign").replace("\n", "\r\n"), temperature=0.1)] * 2,
    response(5, 3, "Classification: \nClassification: suspicious", temperature=0.8),
    response(6, 3, "", seconds=-5, temperature=0.8, done_reason="length"),
    response(7, 4, "Risk level: HIGH\nClassification: malicious"),
    response(8, 1, " Classification: benign\n**Risk level:** low", "base"),
    response(9, 2, "intro\rClassification: benign\nClassification: malicious", "base"),
    response(10, 4, make_answer("benign"), "Unserved"),
    response(11, 5, make_answer("benign")),
    response(12, 21, make_answer("benign")),
    response(13, 999, make_answer("benign")),
    *[response(14, 9, None, "base", seconds=3)] * 2,
    response(15, 9, None, "base", seconds=1),
    response(16, None, make_answer("benign"), request_id=1),
]


def _make_request_body(model="tuned", prompt="ab ab", **options):
    return json.dumps({"model": model, "prompt": prompt, "options": options}, indent=1)


REQUEST_BODIES = [
    _make_request_body(),
    _make_request_body(num_predict=0, temperature=0, num_ctx=5),
    _make_request_body(num_predict="9", temperature="0.5", num_ctx=None),
    _make_request_body(num_predict=2**31, temperature=1e-7, num_ctx=1.5),
    _make_request_body(num_predict=-1, temperature=True, num_ctx=2),
    _make_request_body(num_predict=2**31 - 1, num_ctx=-(2**31)),
    _make_request_body("base", ""),
    _make_request_body("idle", "<|system|>\n</s>"),
    '{"options": "fast", "model": "tuned", "prompt": "p"}',
    _make_request_body("Tuned"),
    _make_request_body("tuned "),
    _make_request_body(5),
    _make_request_body(prompt=None),
    _make_request_body()[:-3],
    _make_request_body() + "x",
    "[]",
    None,
]

SERVED_MODELS = [
    {"model": "base", "system_prompt": ""},
    {
        "model": "tuned",
        "base_model": "base",
        "train_examples": 1,
        "system_prompt": "Be brief.",
        "num_predict": 120,
        "temperature": 0.2,
        "num_ctx": 128,
    },
    {"model": "idle", "base_model": "retired"},
]

# message_id, chat_id, turn, role, content
CHAT_TURNS = [
    (1, 1, None, "user", "no turn"),
    (3, 1, 1, "assistant", "</s>"),
    (2, 1, 1, "user", ""),
    (2, 1, 1, "user", ""),
    (4, 1, 0, "system", "first"),
    (5, 1, 2**31 - 1, "user", "last turn"),
    (6, 2, 0, "tool", "skipped"),
    (7, 2, 1, "User", "skipped"),
    (8, 2, 2, "user", None),
    (9, 2, 3, None, "skipped"),
]

COUNTS_HEADER = "label_binary,count\n"
LENGTHS_HEADER = "label_binary,message_length_chars\n"
SPLIT_COUNTS_HEADER = "split,label_binary,count\n"

# run_id, report, file_name, content
REPORTS = [
    (
        1,
        "label_distribution_before",
        "part-0.csv",
        COUNTS_HEADER + "benign,60000\n\n,7\nBenign,007",
    ),
    (
        1,
        "label_distribution_before",
        "part-1.csv",
        COUNTS_HEADER + "a,1\r\na,-1\na,1,1\na,1234567890123",
    ),
    (
        1,
        "label_distribution_after",
        "part-0.csv",
        COUNTS_HEADER + "benign,25000\nbenign,25000\nmali",
    ),
    (1, "label_distribution_after", "copy of part-0.csv", COUNTS_HEADER + "benign,1\n"),
    (
        1,
        "message_lengths_sample",
        "part-0.csv",
        LENGTHS_HEADER + "a,0\na,29\nb,29\na,50\na,49\n",
    ),
    (
        1,
        "split_counts",
        "part-0.csv",
        SPLIT_COUNTS_HEADER + "train,benign,50000\ntest,other,1\nbenign,1",
    ),
    (2, "label_distribution_before", "part-0.csv", None),
    (2, "label_distribution_after", "part-.csv", COUNTS_HEADER),
    (
        2,
        "message_lengths_sample",
        "part-0.csv",
        LENGTHS_HEADER + "a,999999999999\nb,999999999999\n",
    ),
    (2, "split_counts", "part-0.csv", ""),
    (3, "label_distribution_before", "part-0.csv", COUNTS_HEADER + "benign,5\n"),
    (3, "split_counts", "part-0.csv.tmp", SPLIT_COUNTS_HEADER + "train,benign,5\n"),
    (4, "notes", "part-0.csv", COUNTS_HEADER + "benign,5\n"),
]

# Two pieces have equal scores, one contains a literal space, and one could only be merged across a span boundary.
TOKENIZER_PIECES = {"a": 0, "▁": 0, "aa": 5, "ab": 5, "▁a": 1, "▁ab": 9, "aab": 2}
TOKENIZER_PIECES |= {"b▁": 99, " a": 99, "é😀": 3}

TABLES = {
    "security_events": SECURITY_EVENTS,
    "legacy_events": LEGACY_EVENTS,
    "upload_files": [
        {"file_id": i, "file_name": name, "content": content}
        for i, (name, content) in enumerate(UPLOADS.items())
    ],
    "example_lines": EXAMPLE_LINES,
    "report_files": [
        dict(
            zip(
                ("file_id", "run_id", "report", "file_name", "content"),
                (i, *report_file),
            )
        )
        for i, report_file in enumerate(REPORTS)
    ],
    "inference_requests": 2
    * [
        {"request_id": i, "sent_at": NOON, "body": body}
        for i, body in enumerate(REQUEST_BODIES)
    ],
    "model_responses": MODEL_RESPONSES,
    "chat_messages": [
        dict(zip(("message_id", "chat_id", "turn", "role", "content"), turn))
        | {"sent_at": NOON + timedelta(seconds=turn[0] % 4)}
        for turn in CHAT_TURNS
    ],
    "served_models": SERVED_MODELS,
    "token_pieces": [
        {"piece": piece, "token_id": 259 + i, "score": float(score)}
        for i, (piece, score) in enumerate(TOKENIZER_PIECES.items())
    ],
}

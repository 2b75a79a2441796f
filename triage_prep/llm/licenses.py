"""Detect the licences declared in documents.

One Aho-Corasick automaton finds all notice phrases and SPDX identifier tags in a single pass over a
text's words, regardless of the number of phrases. The expression after each tag is then evaluated.
Documents are scanned within their input partitions, without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from math import prod
from operator import and_

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from triage_prep.llm.batches import with_kernel_columns
from triage_prep.llm.license_expressions import (
    Grant,
    Terms,
    evaluate,
    extract_leading_expression,
)

# Maps each licence notice phrase to its licence family.
NOTICE_PHRASES = {
    "all rights reserved": "reserved",
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache software license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG_PHRASE = "spdx license identifier"

# Assumed probability that a mention of each kind declares the document's actual licence.
EVIDENCE_WEIGHTS = {"tag": 0.99, "notice": 0.8, "malformed_tag": 0.5, "nested": 0.0}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()
# An expression extends at most to the end of its line or of the enclosing comment.
_EXPRESSION = re.compile(rb"[ \t]*:?[ \t]*([\w.:+() \t-]*[\w+)])?")

_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "labels": pa.list_(pa.string()),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "must_follow": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES, text_col: str = "text"
) -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.

    - ``n_words``: the word count.
    - ``mentions``: each match, in order, with its ``phrase`` (for a tag, the expression), the
      zero-based index of its first ``word``, its ``labels`` and its ``kind``: ``tag``,
      ``malformed_tag``, ``notice`` or ``nested``. A nested match is a phrase inside a longer one
      and does not affect the other columns.
    - ``labels``: the licence families mentioned, sorted.
    - ``terms`` and ``must_follow``: the least restrictive way to comply with all mentions, or
      ``unstated`` if there are none. "All rights reserved" applies only if no licence is named.
    - ``score``: confidence, from 0 to 1, that the document declares any licence terms.

    Null text is treated as empty: no words, no mentions, score 0. Returns one row per input row,
    including duplicates, so empty input gives empty output. Existing columns are preserved unless
    their names collide with those above.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, TAG_PHRASE: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        if not words:
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(_join_padded_words(words), (len(words), phrase, label))
    automaton.make_automaton()
    return with_kernel_columns(
        docs, partial(_scan_texts, automaton), _RESULT_TYPE, text_col
    )


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Each byte becomes one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_texts(automaton: ahocorasick.Automaton, texts: pa.Array) -> pa.StructArray:
    return pa.array(
        [_scan_text(automaton, raw) for raw in texts.cast(pa.binary()).to_pylist()],
        _RESULT_TYPE,
    )


def _scan_text(automaton: ahocorasick.Automaton, raw: bytes) -> tuple:
    words = raw.translate(_NORMALIZATION_TABLE).split()
    matches = sorted(
        _iter_phrase_matches(automaton, _join_padded_words(words)),
        key=lambda m: (m[0], -m[1]),
    )
    tag_spans = [
        (start, end) for start, end, phrase, _ in matches if phrase == TAG_PHRASE
    ]
    expressions = _iter_tag_expressions(raw, tag_spans)

    mentions = []
    grants = []
    labels = set()
    max_end = 0
    for start, end, phrase, label in matches:
        if phrase == TAG_PHRASE:
            phrase = next(expressions)
            kind, grant, families = _parse_tag(phrase)
        else:
            kind, grant, families = (
                "nested" if end <= max_end else "notice",
                Grant.of(label),
                {label},
            )
        max_end = max(max_end, end)
        mentions.append((kind, phrase, start, sorted(families)))
        if kind != "nested":
            grants.append(grant)
            labels |= families

    score = 1.0 - prod(1.0 - EVIDENCE_WEIGHTS[kind] for kind, *_ in mentions)
    return len(words), mentions, sorted(labels), *_combine_grants(grants), score


def _iter_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start word index, exclusive end word index, phrase and label of each match."""
    end = prev_offset = 0
    for end_offset, (n_words, phrase, label) in automaton.iter(padded_text):
        end += padded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield end - n_words, end, phrase, label


def _iter_tag_expressions(
    raw: bytes, tag_spans: list[tuple[int, int]]
) -> Iterator[str]:
    """Yield the expression after each tag, stopping at the next tag to avoid rescanning bytes."""
    word_spans = [word.span() for word in _WORD.finditer(raw)]
    offsets = [word_spans[end - 1][1] for _, end in tag_spans]
    limits = [word_spans[start][0] for start, _ in tag_spans[1:]] + [len(raw)]
    for offset, limit in zip(offsets, limits):
        yield extract_leading_expression(
            (_EXPRESSION.match(raw, offset, limit)[1] or b"").decode()
        )


def _parse_tag(expression: str) -> tuple[str, Grant, set[str]]:
    try:
        return "tag", *evaluate(expression)
    except ValueError:
        return "malformed_tag", Grant(Terms.UNKNOWN, ()), set()


def _combine_grants(grants: list[Grant]) -> tuple[str, tuple[str, ...]]:
    if not grants:
        return "unstated", ()
    combined = reduce(
        and_, [grant for grant in grants if grant.terms != Terms.RESERVED] or grants
    )
    return combined.terms.name.lower(), combined.families

"""Tests for license scanning and SPDX license expressions."""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_document_texts,
    table,
    write_corpus,
)
from triage_prep.llm import jobs
from triage_prep.llm.license_expressions import Terms, evaluate, to_postfix
from triage_prep.llm.licenses import scan_licenses

BASE_PHRASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def scan_licenses_reference(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (i, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_report_matches_reference_scan(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_document_texts(small_dir).values(),
        "MIT_LICENSE mit\n\n license; Apache-License! submit license, mit licenses, mit license",
        "GNU Lesser General Public License or general general public license",
        "SPDX-License-Identifier: mit license",
        generate_text(1, 60_000) + " mit license",
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    report = collect_by_id(jobs.license_report(spark, corpus_dir))
    for doc_id, text in enumerate(texts):
        row = report[doc_id]
        assert tuple(row[1:6]) == scan_licenses_reference(text or "")
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_derives_terms_from_all_mentions(spark):
    cases = {
        "Nothing here.": ("unstated", [], []),
        "All rights reserved.": ("reserved", ["reserved"], ["reserved"]),
        "All rights reserved. BSD License.": (
            "permissive",
            ["bsd"],
            ["bsd", "reserved"],
        ),
        "Licensed under CC BY-NC 4.0.": ("restricted", ["cc-by-nc"], ["cc-by-nc"]),
        "the Lesser General Public License": ("weak_copyleft", ["lgpl"], ["lgpl"]),
        "é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */": (
            "permissive",
            ["mit"],
            ["gpl", "mit"],
        ),
        "<!-- SPDX-License-Identifier: ISC -->\nAND more": (
            "permissive",
            ["isc"],
            ["isc"],
        ),
        "SPDX-License-Identifier: (MIT OR": ("unknown", [], []),
        "SPDX-License-Identifier": ("unknown", [], []),
        "SPDX-License-Identifier: MIT. Use it and enjoy": (
            "permissive",
            ["mit"],
            ["mit"],
        ),
        "SPDX-License-Identifier: (GPL-3.0) import this": (
            "copyleft",
            ["gpl"],
            ["gpl"],
        ),
        "SPDX-License-Identifier: Apache 2.0 AND GPL-3.0": ("unknown", [], []),
    }
    scanned = {row.text: row for row in scan_licenses(table(spark, cases)).collect()}
    assert {
        text: (r.terms, r.must_follow, r.labels) for text, r in scanned.items()
    } == cases
    assert [text for text, row in scanned.items() if row.score == 0] == [
        "Nothing here."
    ]


def test_parses_multiple_spdx_tags_on_one_line_separately(spark):
    text = (
        "SPDX-License-Identifier: MIT OR ISC SPDX-License-Identifier:GPL-2.0+ " * 10_000
    )
    row = scan_licenses(table(spark, [text])).first()
    assert [mention.phrase for mention in row.mentions] == [
        "MIT OR ISC",
        "GPL-2.0+",
    ] * 10_000
    assert (row.terms, row.must_follow) == ("copyleft", ["gpl", "isc"])


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d") == "a b c d with and or".split()
    assert to_postfix("(a or b) AND c AND d") == "a b or c and d and".split()


@pytest.mark.parametrize(
    ("expression", "terms", "families"),
    [
        ("MIT OR GPL-3.0-only AND MPL-2.0", Terms.PERMISSIVE, ("mit",)),
        ("(MIT OR GPL-3.0-only) AND MPL-2.0", Terms.WEAK_COPYLEFT, ("mit", "mpl")),
        ("GPL-2.0 WITH Classpath-exception-2.0", Terms.WEAK_COPYLEFT, ("gpl",)),
        ("GPL-2.0 WITH Made-up-exception", Terms.COPYLEFT, ("gpl",)),
        ("LicenseRef-own AND CC0-1.0", Terms.UNKNOWN, ("cc0", "other")),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-own", Terms.RESTRICTED, ("cc-by-nc",)),
        pytest.param(
            "(" * 5000 + "Zlib" + ")" * 5000, Terms.PERMISSIVE, ("zlib",), id="deep"
        ),
    ],
)
def test_evaluate_selects_least_restrictive_option(expression, terms, families):
    assert evaluate(expression)[0] == (terms, families)


@pytest.mark.parametrize(
    "expression",
    ["", "()", "a b", "a OR", "OR a", "(a", "a)", "a) OR (b", "(a OR b) WITH c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)

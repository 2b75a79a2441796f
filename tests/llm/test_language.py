"""Tests for language identification with error-correcting output codes."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import collect_by_id, generate_text, table, write_corpus
from tests.support import read_table_rows
from triage_prep.llm import jobs
from triage_prep.llm.language import (
    LanguageModel,
    build_codewords,
    fit_languages,
    identify_languages,
    filter_by_language,
)

# Synthetic languages with six-letter alphabets. Adjacent languages share four letters.
ALPHABETS = {f"l{i}": "abcdefghijklmnopαβγδεζ"[2 * i : 2 * i + 6] for i in range(9)}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 60, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    rows += [(None, "unlabelled"), ("digits", "123"), ("l0", None)]
    return fit_languages(labelled(spark, rows), documents_per_language=20)


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 20, 128])
def test_codewords_differ_in_over_half_their_bits(count):
    codewords = build_codewords(count)
    assert all(
        2 * (a != b).sum() > codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (codewords.max(axis=0) == 1).all() and (codewords.min(axis=0) == -1).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(5)
    uniform_model = LanguageModel(
        list("abcde"), codewords, None, np.full(codewords.shape, 1 / 15)
    )
    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    margins = np.array([codewords[0]] * 2)
    margins[0, differing_bits[:3]] *= -1
    margins[1, differing_bits[:5]] *= -1
    assert uniform_model.decode(margins).argmin(axis=1).tolist() == [0, 1]
    weights = np.full(codewords.shape, 0.1)
    weights[:, differing_bits[:5]] = 0
    assert uniform_model._replace(loss_weights=weights).decode(margins).argmin(
        axis=1
    ).tolist() == [0, 0]


def test_classifies_unseen_texts_in_nine_languages(spark, model):
    texts = [generate_text("new", 15, alphabet) for alphabet in ALPHABETS.values()]
    texts.append(
        generate_text(1, 2000, ALPHABETS["l0"])
        + " "
        + generate_text(1, 50_000, ALPHABETS["l8"])
    )
    rows = identify_languages(table(spark, texts), model).orderBy("doc_id").collect()
    assert model.languages == list(ALPHABETS)
    assert [row.lang_pred for row in rows] == [*ALPHABETS, "l8"]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in rows)


def test_texts_without_letters_are_undetermined_and_ambiguous_texts_are_dropped(
    spark, model
):
    texts = [
        None,
        "",
        "12 + 3 😀 \u0301",
        "f",
        *(generate_text(1, 30, ALPHABETS[lang]) for lang in ("l1", "l2")),
    ]
    docs = table(spark, texts)
    rows = collect_by_id(identify_languages(docs, model))
    assert [rows[doc_id][2:] for doc_id in range(3)] == [("und", 0, False)] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[3].ambiguous
    assert set(collect_by_id(filter_by_language(docs, model))) == {4, 5}
    assert set(collect_by_id(filter_by_language(docs, model, ["l2"]))) == {5}


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("xx", "abc")], ("xx", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    docs = table(spark, ["word", None])
    trivial_model = fit_languages(labelled(spark, rows))
    predictions = collect_by_id(identify_languages(docs, trivial_model))
    assert [predictions[doc_id][2:4] for doc_id in (0, 1)] == [expected, ("und", 0)]
    assert set(collect_by_id(filter_by_language(docs, trivial_model))) == {0}


def test_classifies_held_out_documents_despite_incorrect_labels(
    spark, data_dir, tmp_path
):
    docs = read_table_rows(data_dir, "documents")
    held_out = {
        d["doc_id"] for d in docs if zlib.crc32(str(d["doc_id"]).encode()) % 3 == 1
    }
    rows = [
        (d["doc_id"], d["text"], "xx" if d["doc_id"] in held_out else d["lang"])
        for d in docs
    ]
    result = collect_by_id(
        jobs.language_predictions(spark, write_corpus(tmp_path, rows))
    )
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out
    correct = [
        result[d["doc_id"]].lang_pred == d["lang"]
        for d in docs
        if d["doc_id"] in held_out
    ]
    assert np.mean(correct) >= 0.98

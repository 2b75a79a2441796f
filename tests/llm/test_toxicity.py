"""Tests for toxicity scoring with subword embeddings."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    write_corpus,
)
from tests.support import read_table_rows
from triage_prep.llm import jobs
from triage_prep.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity

# Nonsense words that stand in for real insults.
INSULTS = ("wuzzlesnort", "quorxytrump")


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(i, 40) + f" {INSULTS[i % 2]}" * (i % 3 == 0) for i in range(240)
    ]
    return table(spark, texts), create_labels_df(
        spark, [int(i % 3 == 0) for i in range(240)]
    )


def test_unseen_misspellings_score_as_toxic(spark, corpus):
    spellings = [
        "wuzzlesnort",
        "WUZZZLESNORT",
        "wuzzlesn0rt",
        "qorxytrumps",
        "harmless",
    ]
    texts = [f"{generate_text('new', 15)} {word}!" for word in spellings]
    texts += [
        generate_text("long", 20_000),
        generate_text("long", 20_000) + " quorxytrump" * 600,
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        score_toxicity(table(spark, texts), fit_toxicity(*corpus))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 1, 0, 0, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_does_not_overfit_to_benign_words_in_rare_toxic_examples(spark):
    benign_texts = [generate_text(i, 40) for i in range(400)]
    labels = [int(i % 20 == 0) for i in range(400)]
    # The first example is mislabelled as toxic; this label noise must not affect the others.
    texts = [
        benign_texts[0],
        *(f"{benign_texts[i]} {INSULTS[0] * labels[i]}" for i in range(1, 400)),
    ]
    model = fit_toxicity(table(spark, texts), create_labels_df(spark, labels))
    assert (
        score_toxicity(table(spark, benign_texts[1:]), model)
        .where("predicted = 1")
        .isEmpty()
    )


def test_capped_fit_is_independent_of_partitioning_and_duplicates(corpus):
    (docs_df, labels_df), config = corpus, TrainingConfig(
        max_documents=50, max_entries=1000
    )
    first_model = fit_toxicity(docs_df, labels_df, config)
    second_model = fit_toxicity(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df), config
    )
    assert first_model.embeddings.any() and all(
        map(np.array_equal, first_model, second_model)
    )


@pytest.mark.parametrize(
    ("values", "expected"), [([], 0), ([0, None, 7], 0), ([1, 1], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, values, expected):
    docs_df = table(spark, ["one", "two", None])
    rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, values))
    ).collect()
    assert len({row.score for row in rows}) == 1 and rows[0].predicted == expected


def test_held_out_documents_are_ranked_correctly_despite_flipped_labels(
    spark, data_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    labels = [
        (doc_id, 1, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    result = collect_by_id(
        jobs.toxicity_scores(spark, write_corpus(tmp_path, docs, labels))
    )
    assert [doc_id for doc_id in true_labels if result[doc_id].held_out] == held_out_ids
    benign_scores, toxic_scores = (
        [result[i].score for i in held_out_ids if true_labels[i] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, benign_scores).mean() >= 0.9
    assert (
        np.mean(
            [result[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids]
        )
        >= 0.95
    )

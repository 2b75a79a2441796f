"""Tests that check token IDs and token reports against a naive reference tokenizer."""

import functools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_class,
    read_valid_examples,
    sort_rows,
    format_prompt,
    collect_sorted_rows,
    read_table_rows,
)
from triage_prep.operators import tokenizer
from triage_prep.plans import serving, training_data


def build_reference_tokenizer(pieces):
    ids = {row["piece"]: row["token_id"] for row in pieces}
    scores = {row["piece"]: row["score"] for row in pieces}

    @functools.cache
    def encode_chunk(chunk):
        symbols = list(chunk)
        while True:
            pairs = [a + b for a, b in zip(symbols, symbols[1:])]
            candidates = [
                (-scores[pair], pos) for pos, pair in enumerate(pairs) if pair in scores
            ]
            if not candidates:
                break
            _, pos = min(candidates)
            symbols[pos : pos + 2] = [pairs[pos]]
        return [
            [ids[s]] if s in ids else [3 + byte for byte in s.encode()] for s in symbols
        ]

    def encode(text):
        chunks = re.split("(?=▁)", f" {text}".replace(" ", "▁"))
        return [1] + [
            n for chunk in chunks for symbol in encode_chunk(chunk) for n in symbol
        ]

    return encode


@pytest.mark.parametrize("seed", range(4))
def test_random_vocabularies_with_tied_scores(spark, settings, seed):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(seed)

    def generate_text(max_length):
        return "".join(rng.choices("aaabb▁ é😀\n", k=rng.randint(1, max_length)))

    piece_texts = sorted({generate_text(4) for _ in range(40 * seed)})
    pieces = [
        {"piece": piece, "token_id": 259 + n, "score": float(rng.randint(0, 3))}
        for n, piece in enumerate(piece_texts)
    ]
    vocabulary = tokenizer.Vocabulary(tuple(piece.values()) for piece in pieces)
    rows = [(generate_text(40),) for _ in range(300)] + [("",), (None,)]
    texts_df = spark.createDataFrame(rows, "text string")
    text = F.col("text")
    encode = build_reference_tokenizer(pieces)
    encoded_df = texts_df.select(
        text, vocabulary.token_ids(text), vocabulary.token_count(text)
    )
    for value, ids, count in encoded_df.collect():
        assert ids == (None if value is None else encode(value))
        assert count == (None if value is None else len(ids))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_training_tokens_and_truncation_report_match_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    encode = build_reference_tokenizer(read_table_rows(input_dir, "token_pieces"))
    sequences = []
    metrics_by_group = {}
    for example_id, example in read_valid_examples(
        input_dir, "train", "validation"
    ).items():
        ids = encode(format_prompt(example) + example["output"])
        length = len(ids)
        answer_fully_truncated = len(encode(format_prompt(example))) >= 1024
        sequences.append((example_id, length, ids[:1024]))
        group = example["split"], parse_class(example["output"]) or "unclassified"
        metrics = (
            1,
            length,
            length > 512,
            length > 1024,
            length > 2048,
            max(length - 1024, 0),
            answer_fully_truncated,
        )
        metrics_by_group.setdefault(group, []).append(metrics)

    assert collect_sorted_rows(
        training_data.tokenize_training_text(spark, input_dir)
    ) == sort_rows(sequences)
    report = [
        (*group, *map(sum, zip(*rows))) for group, rows in metrics_by_group.items()
    ]
    assert collect_sorted_rows(
        training_data.token_truncation_report(spark, input_dir)
    ) == sort_rows(report)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_context_window_overflow_matches_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    encode = build_reference_tokenizer(read_table_rows(input_dir, "token_pieces"))
    expected = []
    for row in (
        serving.resolve_served_prompts(spark, input_dir)
        .where("status = 'ok'")
        .collect()
    ):
        prompt_tokens = len(encode(row.served_prompt))
        required_tokens = prompt_tokens + max(row.num_predict or 0, 0)
        overflow = (
            None if row.num_ctx is None else max(0, required_tokens - row.num_ctx)
        )
        expected.append(
            (row.request_id, row.model, prompt_tokens, row.num_ctx, overflow)
        )
    assert collect_sorted_rows(
        serving.context_window_overflow(spark, input_dir)
    ) == sort_rows(expected)


def test_oversized_vocabulary_raises(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_PIECES", 3)
    with pytest.raises(ValueError, match="more than 3 rows"):
        training_data.tokenize_training_text(spark, odd_dir)

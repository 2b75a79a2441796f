"""Tests for byte-level BPE, using tiktoken as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_document_texts,
    table,
    vocabulary,
    write_corpus,
)
from triage_prep.llm import byte_bpe, jobs, spans
from triage_prep.llm.batches import to_ragged_bytes


def build_tiktoken_encoding(ranks):
    token_ranks = {token: rank for rank, token in enumerate(ranks.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test",
        pat_str=spans.SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module", params=[jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return byte_bpe.Ranks.read(vocabulary(request.param))


def test_apply_merges_rebuilds_every_token_from_its_bytes(ranks):
    ids = byte_bpe.apply_merges(ranks, to_ragged_bytes(ranks.tokens))
    assert ids.values.tolist() == list(range(len(ranks.tokens)))


def test_overlapping_pairs_merge_left_to_right():
    ranks = byte_bpe.Ranks.of(
        {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257}
    )
    ids = byte_bpe.apply_merges(
        ranks, to_ragged_bytes(pa.array(["aaa", "a", "aaaaaaa"]))
    )
    assert ids.values.tolist() == [256, 97, 97, 257, 256, 97]
    assert ids.offsets.tolist() == [0, 2, 3, 6]


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(0)
    # Synthetic noise, including long runs of a single character.
    characters = "aab  \n\n.-='s0é日😀"
    noise = ["".join(rng.choices(characters, k=rng.randint(1, 80))) for _ in range(600)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        generate_text(1, 40_000),
        "=" * 5001 + " " * 3000 + "ab" * 4000,
    ]
    encoded = byte_bpe.encode(table(spark, texts), ranks)
    rows = collect_by_id(
        encoded.withColumn("back", byte_bpe.decode("token_ids", ranks))
    )
    reference = build_tiktoken_encoding(ranks)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == reference.encode_ordinary(text or "")
        assert rows[doc_id].back == (text or "").encode()


def test_merge_batch_size_does_not_affect_token_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REPLAY_BYTES", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(num_words % 3, num_words) for num_words in range(60)),
    ]
    rows = collect_by_id(byte_bpe.encode(table(spark, texts), ranks))
    reference = build_tiktoken_encoding(ranks)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == reference.encode_ordinary(text or "")


def test_invalid_token_ids_decode_to_null(spark):
    ranks = byte_bpe.Ranks.of({bytes([byte]): byte for byte in range(256)})
    id_lists = [[104, 105], None, [], [104, 256], [-1], [None], [255]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "id int, ids array<int>"
    ).coalesce(1)
    decoded = df.select(byte_bpe.decode("ids", ranks)).collect()
    assert [value for (value,) in decoded] == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_full_span_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(spans, "MAX_KNOWN_SPANS", 5)
    ranks = byte_bpe.Ranks.of({bytes([byte]): byte for byte in range(256)})
    cache = {}

    def encode(uncached_spans):
        return byte_bpe.apply_merges(ranks, to_ragged_bytes(uncached_spans))

    for text in [generate_text(1, 20), generate_text(1, 30), generate_text(1, 3), ""]:
        assert spans.encode_by_span(pa.array([text]), encode, cache)[0].tolist() == [
            *text.encode()
        ]
    assert len(cache) == 5


def test_round_trip_digests_match_reference(spark, small_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *read_document_texts(small_dir).values()]
    report = collect_by_id(
        jobs.bpe_round_trip(spark, write_corpus(tmp_path, list(enumerate(texts))))
    )
    reference = build_tiktoken_encoding(byte_bpe.Ranks.read(vocabulary(jobs.RANK_FILE)))
    for doc_id, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        values = " ".join(map(str, ids)), text or ""
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in values]
        assert tuple(report[doc_id]) == (doc_id, len(ids), *digests)

"""Tests for directly addressable codes and the token store built on them."""

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_document_texts,
    table,
    vocabulary,
    write_corpus,
)
from triage_prep.llm import addressable_codes, jobs, token_store
from triage_prep.llm.token_store import (
    read_token_store,
    lookup_tokens,
    write_token_store,
)


def get_reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(vocabulary(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    "widths", [addressable_codes.DEFAULT_CHUNK_WIDTHS, (8,), (1, 7), (31,)]
)
@pytest.mark.parametrize("count", [1, 63, 512, 513, 5000])
def test_values_round_trip_with_bulk_and_random_access_decoding(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    values[-1] = 2**32 - 1
    levels = addressable_codes.encode(values, widths)
    positions = rng.permutation(count)
    assert addressable_codes.decode(levels, count).tolist() == values.tolist()
    assert (
        addressable_codes.decode_at(levels, positions).tolist()
        == values[positions].tolist()
    )


def test_small_sequence_has_expected_byte_layout():
    low, high = addressable_codes.encode(np.array([0x1, 0x32, 0x4, 0x65]), (4,))
    assert low.chunks == (0x5421).to_bytes(8, "little")
    assert (low.bitmap, low.ranks) == ((0b1010).to_bytes(64, "little"), bytes(4))
    assert high == (4, (0x63).to_bytes(8, "little"), b"", b"")


def test_stored_tokens_match_reference_tokenizer(spark, settings, small_dir, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *read_document_texts(small_dir).values(),
    ]
    corpus_dir = write_corpus(
        tmp_path, [(i * 10 - 50, text) for i, text in enumerate(texts)][::-1]
    )
    rows = collect_by_id(jobs.stored_tokens(spark, corpus_dir))
    offset = 0
    assert len(rows) == len(texts)
    for i, ids in enumerate(get_reference_token_ids(jobs.TOKENIZER_FILE, texts)):
        assert rows[i * 10 - 50][1:] == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_looks_up_every_token_by_position(spark, monkeypatch, tmp_path, name):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 100)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed * 4) for seed in range(30))]
    stream = [token for ids in get_reference_token_ids(name, texts) for token in ids]
    write_token_store(table(spark, texts), str(tmp_path), vocabulary(name), 2)
    positions = spark.range(-5, len(stream) + 5).toDF("position")
    assert dict(lookup_tokens(positions, str(tmp_path)).collect()) == dict(
        enumerate(stream)
    )


def test_store_keeps_null_and_duplicate_ids_and_rejects_overwrite(spark, tmp_path):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "b c"), (0, None)])
    write_args = str(tmp_path), vocabulary(jobs.TOKENIZER_FILE), 2
    write_token_store(docs, *write_args)
    stored = (
        read_token_store(spark, str(tmp_path)).orderBy("start").drop("tokens").collect()
    )
    assert list(map(tuple, stored)) == [(None, 0, 3), (0, 3, 1), (1, 4, 2), (1, 6, 2)]
    with pytest.raises(AnalysisException):
        write_token_store(docs, *write_args)

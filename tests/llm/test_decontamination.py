"""Tests for benchmark decontamination, using brute-force search as the reference."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_document_texts,
    table,
)
from tests.support import read_table_rows
from triage_prep.llm import decontamination, jobs
from triage_prep.llm.decontamination import (
    HashIndex,
    drop_contaminated,
    find_contamination,
)


def items(spark, texts):
    return table(spark, texts, key="item_id")


def collect_match_pairs(matches):
    return sorted((row.doc_id, row.item_id) for row in matches.collect())


def compute_max_containment(item, text):
    item_words, doc_words = item.split(), text.split()
    shingles = {tuple(item_words[i : i + 5]) for i in range(len(item_words) - 4)}
    hits = [tuple(doc_words[i : i + 5]) in shingles for i in range(len(doc_words) - 4)]
    return max(sum(hits[i : i + len(shingles)]) for i in range(len(hits))) / len(
        shingles
    )


@pytest.mark.parametrize("copies", [0, 1, 2, 7])
def test_hash_index_returns_all_and_only_exact_matches(copies):
    rng = random.Random(copies)
    values = [rng.getrandbits(64) for _ in range(100)]
    bits = [1 << bit for bit in range(64)]
    queries = [
        value ^ sum(rng.sample(bits, flips))
        for value in values * 2
        for flips in range(10)
    ]
    indexed = np.array(values * copies, np.uint64)
    queries = np.array(queries, np.uint64)
    expected = np.argwhere(queries[:, None] == indexed)
    assert sorted(HashIndex(indexed).search(queries)) == list(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("size", [1, 5, 183, 1000])
def test_shingle_hashes_are_equal_iff_words_are_equal(size):
    rng = np.random.default_rng(0)
    word_hashes = rng.choice(rng.integers(0, 2**64, 3, np.uint64), 900)
    shingles = [
        tuple(word_hashes[i : i + size]) for i in range(len(word_hashes) - size + 1)
    ]
    hashes = decontamination.hash_shingles(word_hashes, size)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_rejects_zero_min_similarity(spark):
    criteria = decontamination.MatchCriteria(min_similarity=0)
    with pytest.raises(ValueError, match="min_similarity"):
        find_contamination(table(spark, []), items(spark, []), criteria)


def test_finds_verbatim_items_of_any_length_at_any_offset(spark):
    benchmark = [
        generate_text(length, length) for length in [*range(5, 70), 150, 230, 1200]
    ]
    texts = [
        f"{generate_text('before', i % 3 * 7)} “{item.upper()}”!\n{generate_text('after', i % 2)}"
        for i, item in enumerate(benchmark)
    ]
    texts.append(
        f"{generate_text(0, 2**15 - 3)} {benchmark[20]} {generate_text(1, 40_000)} {benchmark[0]}"
    )
    matches = find_contamination(table(spark, texts), items(spark, benchmark)).collect()
    expected = [(i, i, i % 3 * 7, 1.0) for i in range(len(benchmark))]
    expected += [(68, 0, 2**15 - 3 + 25 + 40_000, 1.0), (68, 20, 2**15 - 3, 1.0)]
    assert sorted(map(tuple, matches)) == expected


def test_edited_item_matches_agree_with_brute_force(spark):
    rng, benchmark, texts = random.Random(0), [], []
    for i in range(400):
        benchmark.append(generate_text(i, rng.randint(15, 90)))
        words = benchmark[-1].split()
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(words) - 2, rng.randrange(len(words))])
            words[position : position + rng.randint(0, 2)] = ["zzz"] * rng.randint(0, 1)
        texts.append(
            " ".join([generate_text(f"a{i}", 40), *words, generate_text(f"b{i}", 40)])
        )
    exact_scores = {
        i: compute_max_containment(benchmark[i], text) for i, text in enumerate(texts)
    }
    expected_ids = {i for i, score in exact_scores.items() if score >= 0.8}
    matches = collect_by_id(
        find_contamination(table(spark, texts), items(spark, benchmark))
    )
    assert 200 < len(expected_ids) < 380
    assert matches.keys() == expected_ids
    assert all(
        row.similarity == pytest.approx(exact_scores[i]) for i, row in matches.items()
    )


def test_finds_items_with_middle_words_replaced(spark):
    benchmark, texts = [], []
    # Synthetic edits to items just long enough to still meet the 0.8 similarity threshold.
    for num_replaced, num_extra in product(range(3, 7), range(15)):
        benchmark.append(
            generate_text(len(benchmark), 5 * (num_replaced + 4) + 4 + num_extra)
        )
        words = benchmark[-1].split()
        start = (len(words) - num_replaced) // 2
        words[start : start + num_replaced] = generate_text(
            num_extra, num_replaced, "wxyz"
        ).split()
        texts.append(
            " ".join([generate_text("before", 9), *words, generate_text("after", 9)])
        )
    matches = collect_by_id(
        find_contamination(table(spark, texts), items(spark, benchmark))
    )
    assert sorted(matches) == list(range(len(texts)))
    for i, row in matches.items():
        assert (row.item_id, row.first_word) == (i, 9)
        assert row.similarity == pytest.approx(
            compute_max_containment(benchmark[i], texts[i])
        )
    assert drop_contaminated(table(spark, texts), items(spark, benchmark)).isEmpty()


def test_finds_items_without_their_shared_boilerplate(spark):
    questions = [generate_text(i, 40) for i in range(60)]
    benchmark = [
        f"{generate_text('preamble', 25)} {question}" for question in questions
    ]
    matches = find_contamination(table(spark, questions), items(spark, benchmark))
    assert collect_match_pairs(matches) == [(i, i) for i in range(60)]


def test_shared_boilerplate_alone_does_not_match(spark):
    preamble = generate_text("preamble", 50)
    benchmark = [f"{preamble} {generate_text(i, 8)}" for i in range(40)]
    matches = find_contamination(
        table(spark, [preamble, benchmark[7]]), items(spark, benchmark)
    )
    assert compute_max_containment(benchmark[7], preamble) > 0.8
    assert collect_match_pairs(matches) == [(1, 7)]


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 40).split()
    docs = spark.createDataFrame([(0, " ".join(words[:20])), (1, " ".join(words[20:]))])
    docs = docs.toDF("doc_id", "text").coalesce(1)
    assert find_contamination(docs, items(spark, [" ".join(words)])).isEmpty()


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_handles_edge_case_items_in_single_or_multiple_blocks(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    first = generate_text(1, 50)
    second = generate_text(2, 20)
    item_rows = [
        (0, None),
        (1, "?!"),
        (2, "two WORDS"),
        (3, first),
        (3, first),
        (4, second),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "just two words more",
        first,
        f"{second} {first}",
        (13, second),
    ]
    docs = table(spark, texts)
    benchmark = items(spark, item_rows)
    expected_pairs = [(4, 2), (12, 3), (13, 3), (13, 4), (13, 4)]
    assert collect_match_pairs(find_contamination(docs, benchmark)) == expected_pairs
    assert sorted(collect_by_id(drop_contaminated(docs, benchmark))) == [
        0,
        1,
        2,
        3,
        *range(5, 12),
    ]


def test_empty_benchmark_drops_no_rows(spark):
    assert drop_contaminated(
        table(spark, EDGE_CASE_TEXTS), items(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_contamination_report_matches_substring_search(spark, data_dir):
    benchmark = read_table_rows(data_dir, "benchmark")
    expected = [
        (doc_id, item["item_id"])
        for doc_id, text in read_document_texts(data_dir).items()
        for item in benchmark
        if item["text"].casefold() in text.casefold()
    ]
    assert (
        collect_match_pairs(jobs.contamination_report(spark, data_dir))
        == sorted(expected)
        != []
    )

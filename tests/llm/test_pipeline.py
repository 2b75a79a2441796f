"""End-to-end pipeline tests, plus edge-case and empty-input tests for every job and stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    generate_text,
    table,
    vocabulary,
    write_corpus,
)
from triage_prep.llm import byte_bpe, jobs, licenses, sketches
from triage_prep.sources.tables import read_table

PER_ROW_JOBS = [
    jobs.license_report,
    jobs.near_duplicate_report,
    jobs.page_texts,
    jobs.bpe_round_trip,
    jobs.document_fingerprints,
    jobs.quality_verdicts,
    jobs.stored_tokens,
    jobs.language_predictions,
    jobs.toxicity_scores,
]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = """score fingerprint key row identity leader count label language priority selected
    n_tokens token_ids start shard digest host path lines rank item_id labels salt""".split()


def write_edge_case_corpus(spark, output_dir):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        (20, generate_text(2, 30)),
        (20, generate_text(2, 30)),
    ]
    documents = [(*row, (None, "xx", "yy")[i % 3]) for i, row in enumerate(texts)]
    labels = [
        (0, 1, 1),
        (3, None, None),
        (5, 1, 0),
        (5, 0, 1),
        (None, 1, 1),
        (20, 1, 0),
    ]
    pages = [
        (doc_id, (None, "//a/b", "")[i % 3], text)
        for i, (doc_id, text) in enumerate(texts)
    ]
    base_dir = write_corpus(
        output_dir, documents, labels, [(None, generate_text(1, 20)), (1, None)], pages
    )
    for name in ("documents", "labels", "benchmark", "pages"):
        df = read_table(spark, base_dir, name)
        extra_columns = {
            column: F.lit("mine")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
        df.withColumns(extra_columns).write.parquet(f"{output_dir}/wide/{name}.parquet")
    return f"{output_dir}/wide"


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_edge_case_corpus(spark, tmp_path_factory.mktemp("odd-corpus"))


@pytest.mark.parametrize("job", PER_ROW_JOBS)
def test_job_returns_one_row_per_input_with_at_most_one_python_eval(
    spark, odd_corpus, job
):
    result = job(spark, odd_corpus)
    assert get_executed_plan(result).count("EvalPython") <= 1
    ids = [row[0] for row in result.collect()]
    assert sorted(ids, key=str) == sorted(
        [*range(len(EDGE_CASE_TEXTS)), None, 20, 20], key=str
    )


def test_reports_contamination_for_null_ids(spark, odd_corpus):
    assert jobs.contamination_report(spark, odd_corpus).collect() == [
        (None, None, 0, 1.0)
    ]


@pytest.mark.parametrize(
    "job", [*PER_ROW_JOBS, jobs.contamination_report, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stages_preserve_schema_and_row_values(spark, odd_corpus, stage):
    docs = read_table(spark, odd_corpus, "documents")
    filtered = stage(spark, docs, odd_corpus)
    assert (
        filtered.dtypes == docs.dtypes
        and get_executed_plan(filtered).count("EvalPython") <= 1
    )
    assert set() < set(filtered.collect()) < set(docs.collect())


def test_output_columns_overwrite_conflicting_input_columns(spark):
    docs = table(spark, ["MIT license"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    ranks = byte_bpe.Ranks.read(vocabulary(jobs.RANK_FILE))
    row = sketches.with_fingerprints(
        byte_bpe.encode(licenses.scan_licenses(docs), ranks)
    ).first()
    overwritten = {name for name in CONFLICTING_COLUMNS if row[name] != "mine"}
    assert overwritten == {"score", "labels", "token_ids", "fingerprint"}


def test_pipeline_applies_every_stage(spark, tmp_path):
    alphabets = {"xx": "abcdef", "yy": "ghijkl"}
    languages = enumerate([*alphabets] * 60)
    docs = [
        (doc_id, generate_text(doc_id, 300, alphabets[lang]), lang)
        for doc_id, lang in languages
    ]
    item = generate_text("item", 30, alphabets["xx"])
    # One synthetic document for each filter to drop: low-quality text, text without letters, a
    # near duplicate differing only in case, and text containing a benchmark item.
    bad_docs = [
        (200, " $$$ ".join(generate_text("junk", 3000, alphabets["xx"]).split()), "xx"),
        (201, "12 34 56", "xx"),
        (202, docs[4][1].replace("a", "A", 3), "xx"),
        (203, f"{generate_text('host', 200, alphabets['xx'])} {item}", "xx"),
    ]
    labels = [(doc_id, 1, 0) for doc_id in [*range(100), 201]]
    corpus_dir = write_corpus(tmp_path, docs + bad_docs, labels, [(0, item)])
    df = read_table(spark, corpus_dir, "documents")
    for (_, stage), (dropped_id, *_) in zip(corpus_pipeline.STAGES, bad_docs):
        assert set(collect_by_id(df)) - set(
            collect_by_id(stage(spark, df, corpus_dir))
        ) == {dropped_id}
    result = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert set(result) == set(range(120))
    assert all(row.n_tokens == len(row.token_ids) > 300 for row in result.values())

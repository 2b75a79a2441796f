"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage consumes the previous stage's output. All stages but the last are filters that preserve
the input schema and row values, and every stage returns an empty DataFrame for empty input. The
data directory must contain the ``documents``, ``labels`` and ``benchmark`` tables.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from triage_prep.llm import decontamination, jobs, language, quality, simhash
from triage_prep.session import build_session
from triage_prep.sinks.files import write_table
from triage_prep.sources.tables import ensure_min_parallelism, read_table
from triage_prep.workspace import make_unique_path, scratch_tables


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, with those labelled high quality as the target.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together.
    """
    return quality.resample(
        ensure_min_parallelism(docs), jobs.quality_target(spark, sf_dir)
    ).selected


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``docs``.

    Texts that are null, ambiguous or have no letters are dropped. Filtering uses the predicted
    language rather than the row's own ``lang``, which may be null.
    """
    docs = ensure_min_parallelism(docs)
    return language.filter_by_language(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(ensure_min_parallelism(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(ensure_min_parallelism(docs), benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    return jobs.encode_and_decode_documents(ensure_min_parallelism(docs))


STAGES = [
    ("quality", select_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Only the final table is retained, in ``output`` if given and otherwise in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_table(
            encode(spark, docs, sf_dir), output or make_unique_path(spark, "corpus")
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output)

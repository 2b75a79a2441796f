"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Vocabulary files are read from the
``vocabularies`` directory, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.llm import (
    byte_bpe,
    decontamination,
    language,
    licenses,
    page_differencing,
    quality,
    simhash,
    sketches,
    token_store,
    toxicity,
)
from triage_prep.llm.labelled import sample_ids, assign_fold, join_texts
from triage_prep.sources.tables import ensure_min_parallelism, read_table
from triage_prep.workspace import make_unique_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# The three notices that the licence report counts separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# Maximum number of documents labelled high quality to sample for the quality target.
MAX_TARGET_DOCUMENTS = 50_000


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their terms and the positions of common notices."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    notices = F.filter(
        "mentions", lambda mention: mention.kind.isin("notice", "nested")
    )
    base_notices = F.filter(notices, lambda notice: notice.phrase.isin(*BASE_PHRASES))
    base_labels = F.array_distinct(F.flatten(base_notices["labels"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        "score",
        "terms",
        F.array_join("must_follow", ",").alias("must_follow"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    texts = page_differencing.extract_main_text(
        ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_and_decode_documents(
        _read_documents(spark, data_dir), vocabularies
    ).drop("token_ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sketch of each document for estimating its overlap with other texts."""
    return sketches.with_fingerprints(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the quality target and whether it is sampled."""
    docs = _read_documents(spark, data_dir)
    return quality.resample(docs, quality_target(spark, data_dir)).verdicts


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity and position of each benchmark item found in each document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum."""
    output = output or make_unique_path(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = _get_tokenizer_path(vocabularies, TOKENIZER_FILE)
    token_store.write_token_store(docs, output, tokenizer_path, END_OF_DOCUMENT_ID)
    stored = token_store.read_token_store(spark, output)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 3) == 1
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the texts of up to ``MAX_TARGET_DOCUMENTS`` documents labelled high quality."""
    positive_labels = read_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return join_texts(
        _read_documents(spark, data_dir),
        sample_ids(positive_labels, MAX_TARGET_DOCUMENTS),
    )


def encode_and_decode_documents(
    docs: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Run each document through a BPE encode/decode round trip.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.
    """
    ranks = byte_bpe.Ranks.read(_get_tokenizer_path(vocabularies, RANK_FILE))
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode(docs.select("doc_id", "text"), ranks, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _get_tokenizer_path(vocabularies: str | None, filename: str) -> str:
    return os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], filename)

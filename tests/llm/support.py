"""Synthetic texts and table helpers for the corpus operator tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_table_rows

# Synthetic edge cases: null and blank texts, unusual whitespace, non-Latin scripts, control
# characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Two words",
    "it's  they'll\n\n  we'VE 12,345.6!\nNext.\n\nLast \u00a0 x\u2003y \u3000z  ",
    "!!! ??? 123",
    "ÉCOLE Straße İstanbul ǅ",
    "日本語のテキスト。中文，한국어 😀👩\u200d👩\u200d👧 ٱلْعَرَبِيَّة",
    "nul\x00 sep\x1c\x1f vt\x0b ff\x0c cr\r\n nel\x85 end",
    "before  <|endoftext|> after<|endoftext|>.\n<|endoftext|>",
]


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a reproducible text of random words, each three to eight letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def table(spark, texts, key="doc_id", text_col="text"):
    """Create a three-partition DataFrame from (id, text) pairs or from texts indexed from 0."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [dict(zip((key, text_col), pair)) for pair in pairs]
    schema = pa.schema({key: pa.int64(), text_col: pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


def vocabulary(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def write_corpus(data_dir, documents=(), labels=(), benchmark=(), pages=()):
    """Write the row tuples as Parquet tables in ``data_dir`` and return its path."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            {"doc_id": long_type, "text": string_type, "lang": string_type},
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
    }
    for name, (rows, types) in tables.items():
        arrow_table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(arrow_table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Tests comparing classifier features to a reference using Spark expressions and ``HashingTF``."""

import random

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from triage_prep.functions import evidence
from triage_prep.functions.prompts import EVENT_FIELD_COLUMNS
from triage_prep.functions.text import (
    extract_field_lines,
    extract_field_value,
    remove_field_lines,
)
from triage_prep.operators.classifier import (
    NUM_HASH_FEATURES,
    compute_num_partitions,
    with_features,
)

# Synthetic, deliberately garbled fragments for fuzz testing.
TEXT_FRAGMENTS = [
    *[f"\n{field_name}: " for field_name in EVENT_FIELD_COLUMNS],
    *[
        "Vendor: ",
        "\nVendor",
        "\nvendor: ",
        "\nSeverity: 7\n",
        "\nSuspicion score: 0.35\n",
    ],
    *[
        "\n",
        "\r",
        " ",
        ": ",
        ".",
        "_",
        "\x00",
        "0",
        "19",
        "5d",
        "NaN",
        "10.1.2.3",
        "[R_1, b]",
    ],
    *["Denied", "ΟΔΟΣ", "İ", "ß", "é", "é", "漢字", "𐐀", "😀", "٣", " ", "\U0001e4d0"],
]


def build_reference_features(df):
    text = F.col("input")
    free_text = F.lower(
        remove_field_lines(text, [c for c in EVENT_FIELD_COLUMNS if c != "Message"])
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(free_text, "[1-9]", "0"), F.lit(r"[\p{L}_]+|0+"), 0
    )
    rules = F.regexp_extract_all(
        extract_field_value(text, "Matched rules"), F.lit(r"\w+"), 0
    )
    addresses = extract_field_lines(text, evidence.IP_ADDRESS_FIELDS)
    terms = [
        F.transform(extract_field_lines(text, evidence.CATEGORICAL_FIELDS), F.lower),
        F.transform(addresses, lambda line: F.substring_index(line, ".", 2)),
        F.transform(rules, lambda name: F.concat(F.lit("Rule="), name)),
        tokens,
        F.zip_with(
            F.array_prepend(tokens, ""), tokens, lambda a, b: F.concat_ws(" ", a, b)
        ),
    ]
    for field_name, max_value in evidence.NUMERIC_FIELD_SCALES.items():
        normalized = (
            extract_field_value(text, field_name).try_cast("double") / max_value
        )
        num_thresholds_met = (
            F.when(normalized.between(0, 1), F.floor(normalized * 20) + 1)
            .otherwise(0)
            .cast("int")
        )
        terms.append(
            F.slice(
                F.lit([f"{field_name}>={step}" for step in range(21)]),
                1,
                num_thresholds_met,
            )
        )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", F.concat(*terms))).drop(
        "input", "terms"
    )


@pytest.mark.parametrize("bytes_at_a_time", [evidence.BYTES_AT_A_TIME, 500, 1])
def test_features_match_hashing_tf(spark, monkeypatch, bytes_at_a_time):
    monkeypatch.setattr(evidence, "BYTES_AT_A_TIME", bytes_at_a_time)
    rng = random.Random(1)
    texts = ["", "\n", "Vendor: only", "Message: " + "long" * 5_000 + " end"]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, input string").coalesce(
        2
    )
    assert dict(with_features(df).collect()) == dict(
        build_reference_features(df).collect()
    )


def test_feature_hashing_uses_single_arrow_eval_node(spark, capsys):
    with_features(
        spark.range(1).select(F.col("id").cast("string").alias("input"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_partition_count_is_multiple_of_cores_for_large_inputs():
    sizes = (0, 20_000, 1_000_000, 50_000_000)
    assert [compute_num_partitions(size, cores=12) for size in sizes] == [1, 5, 12, 108]

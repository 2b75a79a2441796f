"""Extract hashed term features from event text for the baseline classifier."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from triage_prep.functions.prompts import EVENT_FIELD_COLUMNS
from triage_prep.functions.terms import (
    Terms,
    build_hashed_vectors,
    build_bigrams,
    words,
)
from triage_prep.functions.text import extract_field_value

# Timestamp and source port are excluded because they don't generalise to other events.
CATEGORICAL_FIELDS = (
    "Message type",
    "Vendor",
    "Product",
    "Severity",
    "Action",
    "Source IP",
    "Destination IP",
    "Destination port",
    "Lifecycle stage",
)
IP_ADDRESS_FIELDS = ("Source IP", "Destination IP")
FIELDS = tuple(name for name in EVENT_FIELD_COLUMNS if name != "Message")

# The maximum value of each numeric field. Each range is divided into SCALE_STEPS buckets.
NUMERIC_FIELD_SCALES = {"Severity": 10, "Label confidence": 1, "Suspicion score": 1}
SCALE_STEPS = 20

# Approximate bytes of text a task processes at once, regardless of the batch's total size.
BYTES_AT_A_TIME = 2**21


def hash_evidence_features(text: Column, size: int) -> Column:
    """Hash the terms of ``text`` into a sparse binary vector of ``size`` features.

    Terms include field values, IP prefixes, matched rules and score levels, plus the unigrams and
    bigrams of the message and any non-field lines, where numbers retain only their length.
    """

    # Nested functions are pickled by value, so executors don't need the package installed.
    def extract_line_terms(
        texts: pa.Array, lowered: pa.Array, cleaned: pa.Array
    ) -> Iterator[Terms]:
        lines, lower_lines, cleaned_lines = (
            Terms.of(pc.split_pattern(array, "\n"))
            for array in (texts, lowered, pc.coalesce(cleaned, lowered))
        )
        key_values = pc.split_pattern(lines.texts, ": ", max_splits=1)
        key_indices = pc.index_in(
            key_values.values.take(key_values.offsets[:-1]), pa.array(FIELDS)
        )
        field_indices = np.where(
            np.diff(key_values.offsets) == 2, key_indices.fill_null(-1), -1
        )

        def matches_fields(field_names: Sequence[str]) -> np.ndarray:
            return np.isin(field_indices, [FIELDS.index(name) for name in field_names])

        addresses = lines.where(matches_fields(IP_ADDRESS_FIELDS))
        octets = pc.list_slice(
            pc.split_pattern(addresses.texts, ".", max_splits=2), 0, 2
        )
        networks = Terms(addresses.rows, pc.binary_join(octets, "."))
        for rows, values in (
            lower_lines.where(matches_fields(CATEGORICAL_FIELDS)),
            networks,
        ):
            yield Terms(rows, pc.binary_join_element_wise("", values, "\n"))
        unigrams = words(cleaned_lines.where(field_indices < 0))
        yield unigrams
        yield build_bigrams(unigrams)
        rows_without_words = np.flatnonzero(
            np.bincount(unigrams.rows, minlength=len(texts)) == 0
        )
        yield Terms(rows_without_words, pa.repeat("", len(rows_without_words)))

    @F.arrow_udf(VectorUDT())
    def vectorize(
        texts: pa.Array, lowered: pa.Array, cleaned: pa.Array, extra_terms: pa.Array
    ) -> pa.Array:
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_A_TIME
        vector_chunks = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        ):
            text_arrays = [
                array[start:end].cast("string") for array in (texts, lowered, cleaned)
            ]
            extras = Terms.of(extra_terms[start:end].cast(pa.list_(pa.string())))
            vector_chunks.append(
                build_hashed_vectors(
                    [*extract_line_terms(*text_arrays), extras], end - start, size
                )
            )
        return pa.concat_arrays(vector_chunks)

    # Use Spark for lowercasing, letter matching and number parsing, as in the rest of the package.
    lowered = F.lower(text)
    is_ascii = F.octet_length(text) == F.length(text)
    cleaned = F.when(~is_ascii, F.regexp_replace(lowered, r"[^\p{ASCII}\p{L}]", " "))
    level_terms = [
        _thermometer_encode(text, field_name) for field_name in NUMERIC_FIELD_SCALES
    ]
    return vectorize(
        text, lowered, cleaned, F.concat(_extract_rule_terms(text), *level_terms)
    )


def _extract_rule_terms(text: Column) -> Column:
    """Return one term per matched rule."""
    rule_names = F.regexp_extract_all(
        extract_field_value(text, "Matched rules"), F.lit(r"\w+"), 0
    )
    return F.transform(rule_names, lambda name: F.concat(F.lit("Rule="), name))


def _thermometer_encode(text: Column, field_name: str) -> Column:
    """Return one term per threshold the value meets, so that similar values share most terms."""
    scaled = (
        extract_field_value(text, field_name).try_cast("double")
        / NUMERIC_FIELD_SCALES[field_name]
    )
    term_count = F.when(
        scaled.between(0, 1), F.floor(scaled * SCALE_STEPS) + 1
    ).otherwise(0)
    threshold_terms = F.lit(
        [f"{field_name}>={step}" for step in range(SCALE_STEPS + 1)]
    )
    return F.slice(threshold_terms, 1, term_count.cast("int"))

"""Threshold-scaled sketches of texts, from built-in functions alone.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. A shingle is thus
kept in all texts or in none, and a sketch grows with its text. So sketches merge by union, and the
share of a short text's sketch that lies in a long text's estimates its containment without bias,
which a fixed-size MinHash can't do (Broder, "On the resemblance and containment of documents",
1997; Irber and others, "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import with_column_evaluated_once
from triage_prep.operators.joins import join_lookup

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def fingerprint(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """A struct of a whole text's sorted ``sketch``, and a ``digest`` of all its words.

    Words are lower-cased and lie between ASCII white space. A text with too few words for a shingle
    is one shingle, and a null or blank text has none. The digest tells apart texts so short that
    their sketches are empty.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    highest_kept = int(fraction * 2**63) - 1

    def of_words(words: Column) -> Column:
        def shingle_hash(first: Column) -> Column:
            shingle = [F.get(words, first + step) for step in range(shingle_words)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        firsts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        kept = F.filter(
            F.transform(firsts, shingle_hash), lambda value: value <= highest_kept
        )
        sketch = F.when(
            F.size(words) > 0, F.sort_array(F.array_distinct(kept))
        ).otherwise(words)
        return F.struct(sketch.alias("sketch"), F.xxhash64(words).alias("digest"))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    return _evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), of_words)


def with_fingerprints(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add each text's ``fingerprint`` as the column ``name``, without a shuffle.

    A null text is empty. Every row, repeated or not, gives one row, so no rows give none. Other
    columns pass through, unless they have that name.
    """
    return with_column_evaluated_once(
        docs, name, fingerprint(text, fraction, shingle_words)
    )


def merge(first: Column, second: Column) -> Column:
    """The fingerprint of two texts taken together, in either order."""
    sketch = F.sort_array(F.array_union(first["sketch"], second["sketch"]))
    mixed = first["digest"].bitwiseXOR(second["digest"])
    digest = F.when(mixed == 0, first["digest"]).otherwise(mixed)
    return F.struct(sketch.alias("sketch"), digest.alias("digest"))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has.

    It is 1 for equal texts, and otherwise 0 if ``part``'s sketch is empty.
    """
    return _overlap_ratio(part, whole, lambda _: F.size(part["sketch"]))


def resemblance(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity: 1 for equal texts, otherwise 0 if a sketch is empty."""
    sizes = F.size(first["sketch"]) + F.size(second["sketch"])
    return _overlap_ratio(first, second, lambda common: sizes - common)


def to_hex(value: Column) -> Column:
    """A fingerprint in hexadecimal: 16 digits for the digest, then 16 for each kept hash."""
    numbers = F.array_prepend(value["sketch"], value["digest"])
    return F.lower(
        F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n), 16, "0")), "")
    )


def containment_in_collection(
    docs: DataFrame,
    collection: DataFrame,
    doc_id: str = "doc_id",
    name: str = "fingerprint",
) -> DataFrame:
    """Per ``doc_id``, the estimated share of its shingles found anywhere in ``collection``.

    Both tables need fingerprints. The merged sketch of the collection stays a table of hashes, so
    it may have any size. Rows with one id count together; ``containment`` is null for an empty
    sketch.
    """
    sketch = F.col(name)["sketch"]
    merged = collection.select(
        F.explode(sketch).alias("hash"), F.lit(1).alias("found")
    ).distinct()
    hashes = docs.select(
        F.col(doc_id).alias("doc_id"), F.explode_outer(sketch).alias("hash")
    )
    share = F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    return join_lookup(hashes, merged, ["hash"], "left").groupBy("doc_id").agg(share)


def _overlap_ratio(
    first: Column, second: Column, total: Callable[[Column], Column]
) -> Column:
    common = F.size(F.array_intersect(first["sketch"], second["sketch"]))
    share = _evaluate_once(common, lambda count: F.try_divide(count, total(count)))
    return F.when(first["digest"] == second["digest"], 1.0).otherwise(
        F.coalesce(share, F.lit(0.0))
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, without computing ``value`` again for each element inside a lambda."""
    return F.transform(F.array(value), use)[0]

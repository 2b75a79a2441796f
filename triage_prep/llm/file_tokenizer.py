"""Encode text batches in Spark tasks using a Hugging Face ``tokenizers`` file."""

import codecs
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from triage_prep.llm import spans
from triage_prep.llm.batches import RaggedArray, to_ragged_bytes

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# A run of Latin or Cyrillic letters is a single split-pattern match in every Unicode version.
_SINGLE_WORD_PATTERN = (
    r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
)


class FileTokenizer:
    """Produces the library's token ids, without special tokens. The file is shipped with tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_span = _supports_span_encoding(json.loads(self._definition))
        self._memory = spans.create_worker_cache(spark)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._by_span:
            span_cache = self._memory.value.setdefault("spans", {})
            return spans.encode_by_span(texts, self._encode_spans, span_cache)
        encode = self._tokenizer().encode
        return _to_ragged_array(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )

    def _encode_spans(self, new_spans: pa.Array) -> RaggedArray:
        """Encode spans. Single words skip pre-tokenization, which cuts their cost to a third."""
        tokenizer, (data, offsets) = self._tokenizer(), to_ragged_bytes(new_spans)
        byte_level_text = codecs.charmap_decode(data, "strict", _ALPHABET)[0]
        boundaries = offsets.tolist()
        single_word_mask = pc.match_substring_regex(
            new_spans, _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        tokenize = tokenizer.model.tokenize
        return _to_ragged_array(
            (
                [
                    token.id
                    for token in tokenize(
                        byte_level_text[boundaries[i] : boundaries[i + 1]]
                    )
                ]
                if is_single_word
                else tokenizer.encode(
                    new_spans[i].as_py(), add_special_tokens=False
                ).ids
            )
            for i, is_single_word in enumerate(single_word_mask.tolist())
        )

    def _tokenizer(self) -> Tokenizer:
        cache = self._memory.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(self._definition)
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
        return cache["tokenizer"]


def _to_ragged_array(id_lists: Iterator[list[int]]) -> RaggedArray:
    values, offsets = [], [0]
    for ids in id_lists:
        values += ids
        offsets.append(len(values))
    return RaggedArray(np.array(values, np.int32), np.array(offsets))


def _supports_span_encoding(definition: dict) -> bool:
    """Return whether ``spans.SPLIT_PATTERN`` is the only context-dependent preprocessing step."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    added_spans, _ = spans.cut(
        pa.array([f"{token['content']}a" for token in added_tokens], pa.string())
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and len(added_spans) == len(added_tokens)
        and all(token["content"][0] in "<[" for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )

"""Encode texts as token ids, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

from gamegraph.llm.batches import EncodedWords, binary_array, flatten_bytes
from gamegraph.llm.vocabularies import WordCache
from gamegraph.llm.workers import kept_between_tasks

ID_BYTES = 4

_TEXTS_PER_CALL = 4096

# Tokenizer steps that process the text on either side of a space independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TextEncoder:
    """Produces exactly the ids of a ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core, so extra threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        can_cache_words = splits_at_spaces(config)
        self._specials = "".join(get_special_tokens(config))
        self._memo = (
            WordCache(self._encode, pa.large_binary()) if can_cache_words else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as unsigned 32-bit little-endian integers."""
        if self._memo is None:
            return list(self._encode(texts.to_pylist()))
        words = EncodedWords.spaced(texts, self._specials)
        data, offsets = flatten_bytes(
            self._memo.lookup(words.distinct).take(words.codes)
        )
        return binary_array(data, offsets[words.offsets]).to_pylist()

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


@kept_between_tasks
def text_encoder(definition: str) -> TextEncoder:
    """Return this process's encoder for a definition. Its word cache is reused across tasks."""
    return TextEncoder(definition)


def get_special_tokens(config: dict) -> list[str]:
    """Return the strings that a tokenizer always treats as a single token, longest first."""
    return sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )


def splits_at_spaces(config: dict) -> bool:
    """Return whether `EncodedWords.spaced` is known to preserve a byte-level tokenizer's output."""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    *split_steps, last_step = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    return (
        last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (
            split_steps == [_WORD_SPLIT]
            or not split_steps
            and last_step.get("use_regex", True)
        )
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(" " in t["content"] or t["rstrip"] for t in config["added_tokens"])
    )


def _get_component_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])

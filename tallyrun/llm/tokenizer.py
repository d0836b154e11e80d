"""Pretrained tokenizers, read once on the driver and broadcast to all tasks."""

import json
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tallyrun.llm.sharing import broadcast_factory

# Byte-level BPE uses this pattern to split text into words before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """A tokenizer loaded from the JSON format of the ``tokenizers`` library.

    Does not add special tokens, truncate or pad. Plain byte-level BPE uses ``tiktoken``, which
    produces the same ids several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._general: tokenizers.Tokenizer | None = None
        self._byte_level = _build_byte_level_encoding(json.loads(definition))
        if self._byte_level:
            tokens = self._byte_level.decode_tokens_bytes(
                range(self._byte_level.n_vocab)
            )
            self._token_bytes = np.array([len(token) for token in tokens])

    def ids(self, text: str) -> np.ndarray:
        """Encode text as a uint32 array of token ids."""
        if self._byte_level:
            # tiktoken's regex engine fails on a million consecutive whitespace characters.
            with suppress(ValueError):
                return self._byte_level.encode_to_numpy(text, allowed_special="all")
        return np.array(self._encode(text).ids, np.uint32)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points.

        A character split across several tokens is included in each of their spans.
        """
        if not self._byte_level:
            return tuple(
                np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
            )
        sizes = self._token_bytes[self.ids(text)]
        ends = np.cumsum(sizes)
        if text.isascii():
            return ends - sizes, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]

    def _encode(self, text: str) -> tokenizers.Encoding:
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(text, add_special_tokens=False)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer from a local JSON file, which only needs to exist on the driver."""
    return broadcast_factory(
        spark, partial(Tokenizer, Path(path).read_text(encoding="utf-8"))
    )


def _build_byte_level_encoding(definition: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(definition):
        return None
    added = {token["content"]: token["id"] for token in definition["added_tokens"]}
    char_to_byte = _build_char_to_byte_map()
    ranks = {
        token.translate(char_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in added
    }
    return tiktoken.Encoding(
        "bytes",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added,
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for byte-level BPE with no extra processing and with token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        definition["normalizer"],
        definition["post_processor"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map byte-level BPE placeholder characters (from U+0100) back to non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(non_printable)}

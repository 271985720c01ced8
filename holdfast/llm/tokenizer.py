"""A tokenizer that is loaded from a file once and serialized with the tasks that use it."""

import json
import os
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

# Pre-tokenization regex that byte-level BPE uses to split text before merging.
PRETOKENIZER_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def default_tokenizer_path() -> Path:
    """Return the path to the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tokenizer:
    """Produces the same token IDs and offsets as `tokenizers`, without adding special tokens.

    Plain byte-level BPE models use `tiktoken`, which returns the same IDs several times faster.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _byte_ranks(config) if _is_plain_byte_bpe(config) else None

    def ids(self, text: str) -> np.ndarray:
        ids = self._byte_level_ids(text)
        return np.array(self._encode(text).ids, np.uint32) if ids is None else ids

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens may share a character."""
        ids = self._byte_level_ids(text)
        if ids is None:
            return tuple(
                np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
            )
        lengths = self._token_bytes[ids]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]

    def _byte_level_ids(self, text: str) -> np.ndarray | None:
        if self._ranks:
            # tiktoken's regex engine fails on runs of about a million spaces.
            with suppress(ValueError):
                return self._byte_level.encode_to_numpy(text, allowed_special="all")
        return None

    def _encode(self, text: str) -> tokenizers.Encoding:
        return self._general.encode(text, add_special_tokens=False)

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._ranks | {
            text.encode(): token_id for text, token_id in self._added.items()
        }
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        return lengths


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with standard pre-tokenization and token IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to IDs. The file encodes unprintable bytes as code points from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable)}
    added_ids = {token["id"] for token in config["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_ids
    }

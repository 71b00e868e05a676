"""Text tokenization with a published vocabulary in the JSON format of the `tokenizers` library."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SEGMENT_CHARS = 1 << 16

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Texts that fall back to `tokenizers`: scripts whose character classes may differ between Unicode
# versions, and long runs of whitespace or non-whitespace, which make `tiktoken` backtrack.
_UNUSUAL_TEXT_PATTERN = (
    r"[^\x00-\x{4FF}\x{2010}-\x{2027}\x{20AC}]|\S{200}|[\s\v\x{85}\x{A0}]{200}"
)
# The last character before whitespace. Pre-tokenization always splits after it.
_SEGMENT_BOUNDARY_PATTERN = re.compile(r"[^\s\u180e](?=[ \n])")


class Vocabulary:
    """A tokenizer definition, loaded on the driver so that executors do not need the file.

    `path` defaults to `byte_bpe_50k.json` in the directory given by TOKENIZER_DIR.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        spec = json.loads(file.read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(spec)
        self._ranks = _extract_merge_ranks(spec)
        added_token_patterns = (
            re.escape(token["content"]) for token in spec["added_tokens"]
        )
        self._unusual = "|".join([_UNUSUAL_TEXT_PATTERN, *added_token_patterns])
        self._separable = bool(self._ranks) and not any(
            token["rstrip"] or _SEGMENT_BOUNDARY_PATTERN.search(token["content"])
            for token in spec["added_tokens"]
        )
        self._general = self._fast = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_general": None, "_fast": None}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids that `tokenizers` gives each full text, without adding special tokens.

        With a plain byte-level vocabulary, ordinary texts use `tiktoken`, which gives the same ids
        four times as fast. Long texts are then also split at token boundaries and encoded in
        segments, since `tokenizers` needs over 100 bytes of memory per input byte.
        """
        for text, is_unusual in self._classified(texts):
            if self._separable and len(text) > SEGMENT_CHARS:
                segments = self._classified(pa.array(_split_segments(text)))
                yield np.concatenate([self._ids(*segment) for segment in segments])
            else:
                yield self._ids(text, is_unusual)

    def _classified(self, texts: pa.Array) -> Iterator[tuple[str, bool]]:
        strings = (
            text.as_buffer().to_pybytes().decode(errors="replace") for text in texts
        )
        return zip(strings, pc.match_substring_regex(texts, self._unusual).to_pylist())

    def _ids(self, text: str, is_unusual: bool) -> np.ndarray:
        encode = (
            self._encode_any if is_unusual or not self._ranks else self._encode_ordinary
        )
        return np.array(encode(text), "<u4")

    def _encode_any(self, text: str) -> list[int]:
        self._general = self._general or tokenizers.Tokenizer.from_str(self._definition)
        return self._general.encode(text, add_special_tokens=False).ids

    def _encode_ordinary(self, text: str) -> list[int]:
        self._fast = self._fast or tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return self._fast.encode_ordinary(text)


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SEGMENT_BOUNDARY_PATTERN.search(text, start + SEGMENT_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or spec["normalizer"]
        or any(map(model.get, unsupported))
    ):
        return None
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return None
    merges = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    in_order = [model["vocab"][token] for token in merges] == list(
        range(256, 256 + len(merges))
    )
    if not in_order or not pre_tokenizer.get("use_regex", True):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merges]
    }

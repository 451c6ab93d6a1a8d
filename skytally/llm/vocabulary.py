"""Shared tokenizer utilities: vocabulary loading, pre-tokenization and a bounded cache."""

import base64
import functools
import os
import re
import sys
from collections.abc import Callable, Hashable
from pathlib import Path

import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE. Tokens never cross the boundaries of the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_FILE_BYTES = 64 << 20
# The last code point of the Basic Multilingual Plane (BMP), unassigned in every Unicode version.
_UNASSIGNED = "\uffff"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file for broadcasting. Executors do not need a local copy."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in read_vocabulary_file(path).splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PreTokenizer:
    """Splits text into regex matches at the same boundaries as the tokenizer libraries.

    `regex` may support a newer Unicode version than those libraries. Letters and digits they do not recognize are
    matched as unassigned characters, so token ids do not depend on the installed `regex` version.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._unknown = _find_unsupported_chars()
        # List BMP characters individually and cover all higher planes with one range to keep the search fast.
        bmp_chars = "".join(
            sorted(char for char in self._unknown if char < _UNASSIGNED)
        )
        self._suspects = re.compile(f"[{bmp_chars}{_UNASSIGNED}-{chr(sys.maxunicode)}]")

    def __call__(self, text: str) -> list[str]:
        masked = text if text.isascii() else self._suspects.sub(self._mask, text)
        if masked == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[piece.start() : piece.end()]
            for piece in self._pattern.finditer(masked)
        ]

    def _mask(self, match: re.Match) -> str:
        return _UNASSIGNED if match[0] in self._unknown else match[0]


@functools.cache
def _find_unsupported_chars() -> frozenset[str]:
    """Return the characters that `regex` classifies as letters or digits but tiktoken does not."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alphanumerics = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    encoding = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics).difference(
        encoding.decode(encoding.encode_ordinary("".join(alphanumerics)))
    )


class BoundedCache(dict):
    """Memoizes a single-argument function. Evicts all entries when the total weight of the keys exceeds `capacity`."""

    def __init__(
        self, function: Callable, capacity: int, weigh: Callable[[Hashable], int] = len
    ):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._weigh = weigh
        self._load = 0

    def __missing__(self, key: Hashable):
        result = self._function(key)
        self._load += self._weigh(key)
        if self._load > self._capacity:
            self.clear()
            self._load = 0
        self[key] = result
        return result

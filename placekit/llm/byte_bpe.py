"""Encoding whole texts with a byte-level BPE tokenizer file, many texts per task.

The file is the JSON that the ``tokenizers`` library writes. Its vocabulary is handed to
``tiktoken``, which gives the same ids several times faster. The file's content travels with the
job, so executors need no copy of it.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


@functools.cache
def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, with its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

#: tiktoken fails on about a million white-space characters in a row; this many are left to ``tokenizers``.
LONG_SPACE = 100_000


class ByteBpe:
    """Encodes texts to ids; the strings of the file's added tokens get those tokens' ids."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if all(c in to_byte for c in token)}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or merged != sorted(merged):
            raise ValueError("not a byte-level BPE vocabulary with ids in merge order")
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.size = 1 + max([*ranks.values(), *added.values()])
        self._added = tuple(added)
        # White space before a word goes to the word only as one space, which takes a look ahead.
        # Texts without adjacent white space do without it, and then splitting is faster.
        self._content = content
        self._any = tiktoken.Encoding("any", pat_str=WORDS + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=added)
        self._plain = tiktoken.Encoding("plain", pat_str=WORDS + r"|\s", mergeable_ranks=ranks, special_tokens={})

    def tokens(self) -> list[bytes]:
        """The bytes of every vocabulary entry."""
        return self._any.token_byte_values()

    @functools.cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._content.decode())

    def ids(self, text: str) -> array:
        """The ids of a text as unsigned 32-bit integers."""
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return array("I", self._library.encode(text, add_special_tokens=False).ids)
        if any(token in text for token in self._added):
            return array("I", self._any.encode(text, allowed_special="all"))
        spaced_once = len(" ".join(text.split())) == len(text)
        return array("I", (self._plain if spaced_once else self._any).encode_ordinary(text))


@functools.lru_cache(maxsize=2)
def byte_bpe(content: bytes) -> ByteBpe:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    return ByteBpe(content)

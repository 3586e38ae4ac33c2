"""Byte-level BPE token ids from a tokenizer's JSON file.

The ids are those of the `tokenizers` library for the same file; the merges
run in `tiktoken`, which needs a fraction of the time on text with many
different words.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule of byte-level BPE files of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run this long without a change between space and text overflows the fast
# splitter's stack; such texts take the slower library.
LONG_RUN = re.compile(r"\S{50000}|\s{50000}")


def default_tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others are numbered
    upwards from U+0100 in byte order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            parsed = json.load(f)
        byte_of = _byte_of_letter()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._path = path
        self._special = set(special)
        self._fast = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _slow(self) -> Tokenizer:
        """The library's own tokenizer; few texts need it, so it takes memory only then."""
        return Tokenizer.from_file(self._path)

    def encode(self, text: str | None, special: bool = True) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a null text has none.

        With `special`, the names of special tokens in a text become those
        tokens; without, they are ordinary text.
        """
        if not text:
            return np.zeros(0, np.uint32)
        if len(text) >= 50000 and LONG_RUN.search(text):
            self._slow.encode_special_tokens = not special
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special=self._special if special else set(), disallowed_special=())


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this worker process, loaded once."""
    return ByteTokenizer(path)

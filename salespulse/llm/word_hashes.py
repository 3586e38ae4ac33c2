"""Hashes of the words and word sequences of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
MIX = np.uint64(0xFF51AFD7ED558CCD)
SPAN = 1 << 20
TEXTS_AT_ONCE = 500


def plain_words(text: Column) -> Column:
    """Lower-case words (runs of letters, marks and digits) with single spaces between them; empty for null."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(""))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = (_powers(BASE, SPAN), _powers(pow(BASE, -1, 1 << 64), SPAN))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.StringArray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of texts from `plain_words`, and where each text's words begin (one more than texts).

    With `first_bytes` only so much of each word's beginning counts.

    A word's hash is a polynomial over its bytes, read off running sums, so
    the work is a few vectorised passes over the bytes whatever the words are.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    spaces = np.flatnonzero(data == 32)
    filled = offsets[1:] > offsets[:-1]
    starts = np.sort(np.concatenate([offsets[:-1][filled], spaces + 1]))
    ends = np.sort(np.concatenate([offsets[1:][filled], spaces]))
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        first, last = starts[i], ends[j - 1]
        powers, inverse = _POWERS if last - first <= SPAN else (_powers(BASE, last - first), _powers(pow(BASE, -1, 1 << 64), last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * powers[:last - first], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * inverse[starts[i:j] - first]
        i = j
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.StringArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the distinct hashes of `size` words in a row, ascending, and how often each occurs.

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    if len(texts) > TEXTS_AT_ONCE:  # keeps memory low whatever the batch holds
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            yield from shingle_sets(texts.slice(i, TEXTS_AT_ONCE), size)
        return
    words, begins = word_hashes(texts)
    rows = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        rows = rows * np.uint64(BASE) + words[k:k + len(rows)]
    rows = mixed(rows)
    for start, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(rows[start:end - size + 1], return_counts=True)
        elif end > start:
            whole = np.bitwise_xor.reduce(words[start:end] * _POWERS[0][1:end - start + 1])
            yield np.array([whole], np.uint64), np.ones(1, np.int64)
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)

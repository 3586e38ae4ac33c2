"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers' tokens are stretches of the same bytes. The ends that they
share cut a text into groups, and every two tokens whose stretches overlap are
linked. Counted over all documents, the links say which token of one
vocabulary stands for which of the other.

The shorter list of token ends drives a galloping search into the longer one:
steps double until they pass an end, and a binary search finishes. What it
finds gives the groups (ends present in both) and, as differences of ranks,
the range of tokens that each token overlaps.

Pairs of ids are numbered within blocks of documents, so that only a block's
distinct pairs are shuffled to be counted, not its links. A document keeps the
numbers of its own pairs in a row of its own: no row grows with the block.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.byte_tokens import _byte_of_letter, byte_tokenizer, default_tokenizer_file
from salespulse.llm.sentence_pieces import default_model_file
from salespulse.llm.staging import in_small_batches, staged

# Distinct pairs of every document, added up over a block, and pairs of a block per stored row.
PAIRS_PER_BLOCK, PAIRS_PER_ROW = 1 << 18, 4096
TEXTS_AT_ONCE = 256
TEXT_AT_ONCE = 1 << 18


def gallop(shorter: list[int], longer: list[int]) -> tuple[list[int], list[bool]]:
    """Per item of one ascending list the number of smaller items in the other, and whether it is there too."""
    ranks, shared, low, n = [], [], 0, len(longer)
    for item in shorter:
        high, step = low, 1
        while high < n and longer[high] < item:
            low = high + 1
            high += step
            step += step
        if low < high:
            low = bisect_left(longer, item, low, min(high, n))
        ranks.append(low)
        shared.append(low < n and longer[low] == item)
    return ranks, shared


class Alignment:
    """Groups and links of two tokenizations of the same bytes, given the lengths of their tokens (at least one each)."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        swapped = len(lengths_b) < len(lengths_a)
        shorter, longer = (lengths_b, lengths_a) if swapped else (lengths_a, lengths_b)
        ranks, shared = (np.array(x) for x in gallop(np.cumsum(shorter).tolist(), np.cumsum(longer).tolist()))
        # A token overlaps from the first one that ends after its start to the first that ends at or after its end.
        first = np.concatenate([[0], (ranks + shared)[:-1]])
        many = ranks - first + 1
        one = np.repeat(np.arange(len(ranks)), many)
        other = np.arange(len(one)) - np.repeat(np.cumsum(many) - many - first, many)
        ends = np.flatnonzero(shared) + 1, ranks[shared] + 1
        # Linked tokens of a and of b by number, and how many tokens of each end with every group.
        self.a, self.b = (other, one) if swapped else (one, other)
        self.ends_a, self.ends_b = ends[::-1] if swapped else ends


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """The digits of every number below `size` as characters, zeros in front, and a place for a separator."""
    numbers = np.arange(size)
    places = 10 ** np.arange(len(str(size - 1)) - 1, -1, -1)
    digits = (numbers[:, None] // places % 10 + ord("0")).astype(np.uint8)
    digits[:, :-1][numbers[:, None] < places[:-1]] = 0
    return np.column_stack([digits, np.zeros(size, np.uint8)])


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, vocabulary: int) -> bytes:
    """The groups as `a1,a2|b1;a3|b2,b3`."""
    of_a, of_b = (np.repeat(np.arange(len(e)), np.diff(e, prepend=0)) for e in (found.ends_a, found.ends_b))
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], found.ends_b])[of_a]
    place_b = np.arange(len(ids_b)) + found.ends_a[of_b]
    characters = np.empty((len(ids_a) + len(ids_b), _decimals(vocabulary).shape[1]), np.uint8)
    characters[place_a], characters[place_b] = _decimals(vocabulary)[ids_a], _decimals(vocabulary)[ids_b]
    characters[:, -1] = ord(",")
    characters[place_a[found.ends_a - 1], -1] = ord("|")
    characters[place_b[found.ends_b - 1], -1] = ord(";")
    return characters[characters > 0].tobytes()[:-1]


class TokenizerPair:
    """A byte-level BPE tokenizer and a SentencePiece model, both without special tokens."""

    def __init__(self, tokenizer_file: str, model_file: str):
        self._bytes = byte_tokenizer(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            parsed = json.load(f)
        letters, special = _byte_of_letter(), {t["content"] for t in parsed["added_tokens"]}
        vocabulary = {i: t for t, i in parsed["model"]["vocab"].items()}
        lengths = np.zeros(max(vocabulary) + 1, np.int64)
        for i, token in vocabulary.items():
            lengths[i] = len(token.encode()) if token in special else sum(c in letters for c in token)
        self._lengths_a = lengths
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self._pieces.get_piece_size()
        self._spelling = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(map(self._pieces.id_to_piece, range(n)))]
        self._lengths_b = np.array([len(s) for s in self._spelling])
        self.vocabulary = max(len(lengths), n)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, Alignment] | None]:
        """Ids of both and their alignment per text; none where a tokenizer does not give the text back."""
        for text, pieces in zip(texts, self._pieces.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            if not text or b"".join(map(self._spelling.__getitem__, pieces)) != whole.encode():
                yield None
                continue
            ids_a, ids_b = self._bytes.encode(whole, special=False).astype(np.int64), np.array(pieces)
            lengths_a, lengths_b = self._lengths_a[ids_a], self._lengths_b[ids_b]
            yield (ids_a, ids_b, Alignment(lengths_a, lengths_b)) if lengths_a.sum() == lengths_b.sum() else None


@lru_cache(maxsize=1)
def tokenizer_pair(tokenizer_file: str, model_file: str) -> TokenizerPair:
    """The two tokenizers of this worker process, loaded once."""
    return TokenizerPair(tokenizer_file, model_file)


DOCUMENT = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
ROWS = f"block long, {', '.join(f'{c} {t}' for c, t in DOCUMENT.items())}, places array<int>, first int, pairs array<long>, counts array<long>"


def _lists(parts: list[np.ndarray], of: pa.DataType) -> pa.Array:
    """One list per part."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), of))


def _aligned_rows(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Two kinds of rows, numbered by block.

    A document has its figures, the places of its distinct pairs among those
    of its block, and how often it links each. Rows with `pairs` hold a
    stretch of the block's pairs, from the place `first`, and their counts.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
        doc_ids, texts, held = [], [], 0
        for doc_id, text in zip(*batch.columns, strict=True):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= TEXT_AT_ONCE or len(texts) >= TEXTS_AT_ONCE:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
        yield doc_ids, texts

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = tokenizer_pair(tokenizer_file, model_file), TaskContext.get().partitionId() << 32
        rows, linked, times, held = [], [], [], 0
        nothing = np.zeros(0, np.int64)

        def block() -> Iterator[pa.RecordBatch]:
            pairs, places = np.unique(np.concatenate(linked), return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, places, np.concatenate(times))
            figures = [pa.array(c, pa.string() if t == "string" else pa.int64()) for c, t in zip(zip(*rows, strict=True), DOCUMENT.values(), strict=True)]
            own = np.split(places, np.cumsum([len(x) for x in linked])[:-1])
            absent = lambda of: pa.nulls(len(rows), of)
            names = ["block", *DOCUMENT, "places", "first", "pairs", "counts"]
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(rows)), *figures, _lists(own, pa.int32()), absent(pa.int32()), absent(pa.list_(pa.int64())),
                                              _lists(times, pa.int64())], names=names)
            starts = range(0, len(pairs), PAIRS_PER_ROW)
            absent = lambda of: pa.nulls(len(starts), of)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(starts), pa.int64()), *[absent(f.type) for f in figures], absent(pa.list_(pa.int32())), pa.array(starts, pa.int32()),
                                              *[_lists([x[i:i + PAIRS_PER_ROW] for i in starts], pa.int64()) for x in (pairs, counts)]], names=names)

        for batch in batches:
            for doc_ids, texts in runs(batch):
                for doc_id, found in zip(doc_ids, pair.encode(texts), strict=True):
                    if found is None:
                        rows.append((doc_id, 0, 0, 0, 0, ""))
                        own = nothing, nothing
                    else:
                        ids_a, ids_b, groups = found
                        own = np.unique(ids_a[groups.a] << 32 | ids_b[groups.b], return_counts=True)
                        digest = hashlib.sha256(groups_text(ids_a, ids_b, groups, pair.vocabulary)).hexdigest()
                        rows.append((doc_id, len(ids_a), len(ids_b), len(groups.ends_a), len(groups.a), digest))
                    linked.append(own[0])
                    times.append(own[1])
                    held += len(own[0]) + 1
                    if held >= PAIRS_PER_BLOCK:
                        yield from block()
                        rows, linked, times, held, number = [], [], [], 0, number + 1
        if rows:
            yield from block()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ROWS)


def _added_up(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with the sums over their links; `known` has the totals of the block's pairs."""
    place = known.column("place").to_numpy()
    values = np.zeros((2, place.max(initial=-1) + 1), np.int64)
    values[:, place] = known.column("best").to_numpy(), known.column("total").to_numpy()
    places, counts = (documents.column(c).combine_chunks() for c in ("places", "counts"))
    ends = np.cumsum(pc.list_value_length(places).to_numpy())
    sums = np.zeros((2, len(places.flatten()) + 1), np.int64)
    np.cumsum(values[:, places.flatten().to_numpy()] * counts.flatten().to_numpy(), axis=1, out=sums[:, 1:])
    n_best, count_sum = np.diff(sums[:, ends], prepend=0)
    figures = [documents.column(c) for c in DOCUMENT]
    return pa.table([*figures[:5], n_best, count_sum, figures[5]], names=[*list(DOCUMENT)[:5], "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in every one of `documents` (doc_id, text).

    The byte-level tokenizer reads a space and the text, the SentencePiece
    model the text, to which it adds that space. Returns one row per document:
    doc_id, n_a and n_b (tokens of each), n_groups, n_links, n_best (links
    whose pair of ids is linked most often of all pairs with that second id,
    ties included), count_sum (over its links, how often their pairs are linked
    in all documents) and groups_sha256. Null and empty texts, and those that a
    tokenizer changes, have zeros and an empty digest. An empty table gives no rows.
    """
    in_small_batches(documents.sparkSession)
    rows = staged(_aligned_rows(documents, tokenizer_file, model_file), "aligned_tokens")
    pairs = rows.where("pairs is not null").select("block", "first", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        F.col("block").alias("of_block"), (F.col("first") + F.col("place")).alias("place"), F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = staged(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair_counts")
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))
    ranked = totals.join(best, second == F.col("second")).select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    # Each block gets the totals of its own pairs back.
    known = pairs.join(ranked, "pair").select("of_block", "place", "total", "best")
    answered = rows.where("pairs is null").select("block", *DOCUMENT, "places", "counts")
    return answered.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        _added_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its token groups and links between a byte-level BPE and a SentencePiece vocabulary."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer_file(), default_model_file())

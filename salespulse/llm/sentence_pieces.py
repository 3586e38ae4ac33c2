"""Encoding and decoding with a SentencePiece BPE model by a streaming Viterbi search.

A text's lattice holds every vocabulary piece at every place. Merging
characters by score leaves exactly one piece that can end at each position:
the one whose pair with the piece before it stays apart when the two are
merged from scratch. So each position needs one back pointer, and no piece
reaches further back than the longest one. The search keeps that window only
and commits ids whenever all back pointers in it lead to one boundary. Memory
does not depend on a text's length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A stretch between spaces: no piece of the supported models crosses its ends.
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_STRETCHES = 500_000
REMEMBERED_LENGTH = 48
REMEMBERED_PAIRS = 1_000_000
IDS_PER_BATCH = 1 << 20


def default_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._normalize = model.normalize
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.pieces))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self._spelling = [byte_of.get(i) or p.encode() for i, p in enumerate(self.pieces)]
        self.id_of = {self.pieces[i]: i for i in plain}
        self.score = {self.pieces[i]: model.get_score(i) for i in plain}
        self.longest = max(map(len, self.id_of))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id_of):
            raise ValueError("pieces that cross a space are not supported")
        self._ending = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self._ending.add_word(piece, (i, len(piece)))
        self._ending.make_automaton()
        self._stays_apart: dict[tuple[int, int], bool] = {}
        self._stretches: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge characters by score, best pair first and leftmost among equals: the model's definition."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = score.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: int, piece: int) -> bool:
        """Whether `piece` can follow `before` (-1: the start of a stretch)."""
        known = self._stays_apart.get((before, piece))
        if known is None:
            if len(self._stays_apart) >= REMEMBERED_PAIRS:
                self._stays_apart.clear()
            parts = ([self.pieces[before]] if before >= 0 else []) + [self.pieces[piece]]
            known = self._stays_apart[before, piece] = self.merged("".join(parts)) == parts
        return known

    def _search_word(self, text: str) -> tuple[int, ...]:
        """`search` for a stretch that fits into the window."""
        piece_to, start_of = [None] * (len(text) + 1), [0] * (len(text) + 1)
        piece_to[0] = -1
        apart, fits = self._stays_apart, self._fits
        for end, (piece, length) in self._ending.iter(text):
            if piece_to[end + 1] is None and (before := piece_to[end + 1 - length]) is not None:
                known = apart.get((before, piece))
                if known or known is None and fits(before, piece):
                    piece_to[end + 1], start_of[end + 1] = piece, end + 1 - length
        end, ids = len(text), []
        if piece_to[end] is None:  # holds a character outside the vocabulary
            return tuple(self.search(text))
        while end:
            ids.append(piece_to[end])
            end = start_of[end]
        return tuple(ids[::-1])

    def search(self, text: str) -> Iterator[int]:
        """Ids of one stretch, committed as soon as every surviving path shares them."""
        last = {0: (-1, 0)}  # position: (piece that ends there, its start)
        matches = self._ending.iter(text)
        match = next(matches, None)
        committed = 0
        for end in range(1, len(text) + 1):
            known = False
            while match and match[0] + 1 == end:
                piece, length = match[1]
                known |= length == 1
                before = last.get(end - length)
                if before and end not in last and self._fits(before[0], piece):
                    last[end] = (piece, end - length)
                match = next(matches, None)
            if not known:  # a character outside the vocabulary: nothing merges with it
                yield from self._path(last, committed, end - 1)
                yield from self._spelled(text[end - 1])
                last, committed = {end: (-1, end)}, end
            elif end - committed > 4 * self.longest:
                ends = {p for p in range(end - self.longest + 1, end + 1) if p in last}
                while len(ends) > 1:  # walk the latest path back until all meet
                    latest = max(ends)
                    ends = ends - {latest} | {last[latest][1]}
                meet = ends.pop()
                if meet > committed:
                    yield from self._path(last, committed, meet)
                    last, committed = {p: v for p, v in last.items() if p >= meet}, meet
        yield from self._path(last, committed, len(text))

    @staticmethod
    def _path(last: dict[int, tuple[int, int]], start: int, end: int) -> list[int]:
        ids = []
        while end > start:
            piece, end = last[end]
            ids.append(piece)
        return ids[::-1]

    def _spelled(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; null and empty texts have none."""
        ids: list[int] = []
        known = self._stretches
        for stretch in STRETCH.findall(self._normalize(text)) if text else ():
            found = known.get(stretch)
            if found is None:
                if len(stretch) > REMEMBERED_LENGTH:
                    ids.extend(self.search(stretch))
                    continue
                if len(known) >= REMEMBERED_STRETCHES:  # frequent ones move on to the new generation
                    self._older, known = known, {}
                    self._stretches = known
                found = known[stretch] = self._older.get(stretch) or self._search_word(stretch)
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; a space mark in the original text comes back as a space."""
        text = b"".join(map(self._spelling.__getitem__, ids)).decode(errors="replace")
        return text.replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of this worker process, loaded once."""
    return PieceModel(path)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, the ids of the whole text, and whether decoding them gives the text back.

    One output row per input row; null and empty texts have no ids and come
    back as the empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            rows, held = [], 0
            for i, (doc_id, text) in enumerate(zip(*batch.columns, strict=True), 1):
                text = text.as_py() or ""
                ids = model.encode(text)
                rows.append((doc_id, np.array(ids, np.int32), model.decode(ids) == text.replace(SPACE, " ")))
                held += len(ids)
                if held >= IDS_PER_BATCH or i == batch.num_rows:
                    doc_ids, lists, same = zip(*rows, strict=True)
                    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d.as_py() for d in doc_ids], pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(lists)), pa.array(same)],
                        names=["doc_id", "ids", "restored"])
                    rows, held = [], 0

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids: doc_id, ids, n_ids and restored."""
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model_file())
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")

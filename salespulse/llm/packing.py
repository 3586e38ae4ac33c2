"""Packing documents into training sequences with a controlled source mixture.

Every source with many tokens has its own queue. All others share one, in which
each source's documents are spaced as evenly as its tokens allow, so that any
stretch of it holds every source's share within one document.
In each window a queue is credited with its share of the window's tokens and
serves as many whole tokens as its credit pays for; the unpaid fraction, its
deficit, is carried to the next window. After `w` windows a queue has
therefore served `floor(w * window * share)` tokens, whoever asks. That makes
every piece's place a matter of arithmetic on its position in its queue: tasks
carry deficits across their borders without talking to each other, and only
the shared queue's rows are shuffled. Windows follow each other without gaps and are cut into
sequences, so only the last sequence of all can be short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespulse.llm.byte_tokens import byte_tokenizer, default_tokenizer_file
from salespulse.llm.staging import in_small_batches, staged

SEPARATOR = 0
SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 1024
# A source with at least this part of all tokens has a queue of its own, so
# there are at most 256 of those and the schedule stays small.
OWN_QUEUE_PART = 256
TOKENS_PER_BATCH = 1 << 20
# The shared queue is put in order in so many parts.
SHARED_PARTS = 4096


class MixtureSchedule:
    """Where each queue's tokens go; `weights` are the target proportions, as integers."""

    def __init__(self, tokens: list[int], weights: list[int], window: int):
        self.tokens, self.weights, self.window, self.whole = tokens, weights, window, sum(weights)
        self.served = lru_cache(maxsize=4096)(self._served)

    def _served(self, windows: int) -> tuple[list[int], int]:
        """Tokens that each queue has served after so many windows, and all together."""
        each = [min(t, windows * self.window * w // self.whole) for t, w in zip(self.tokens, self.weights, strict=True)]
        return each, sum(each)

    def spans(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int]]:
        """(place in the packed stream, length) of a stretch of a queue's tokens, window by window."""
        end = start + length
        w = max(0, start * self.whole // (self.window * self.weights[queue]) - 1)
        while start < end:
            before, placed = self.served(w)
            after, _ = self.served(w + 1)
            if after[queue] > start:
                ahead = sum(after[q] - before[q] for q in range(queue))
                n = min(end, after[queue]) - start
                yield placed + ahead + start - before[queue], n
                start += n
            w += 1


def _tokenized(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids per document, with its number in its task and its place among the task's tokens of the same source."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, block, done, number = byte_tokenizer(tokenizer_file), TaskContext.get().partitionId(), {}, 0
        end = np.array([SEPARATOR], np.uint32)
        pa.default_memory_pool().release_unused()  # what earlier stages left in this worker process
        for batch in batches:
            rows, held = [], 0
            for i, (doc_id, source, text) in enumerate(zip(*batch.columns, strict=True), 1):
                source = source.as_py()
                ids = np.concatenate([tokenizer.encode(text.as_py()), end])
                rows.append((doc_id.as_py(), source, block, number, done.get(source, 0), len(ids), ids))
                done[source] = done.get(source, 0) + len(ids)
                number += 1
                held += len(ids)
                if held >= TOKENS_PER_BATCH or i == batch.num_rows:
                    *columns, lists = zip(*rows, strict=True)
                    offsets = np.cumsum([0, *columns[5]], dtype=np.int32)
                    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                    arrays.append(pa.ListArray.from_arrays(offsets, np.concatenate(lists).view(np.int32)))
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "source", "block", "number", "block_start", "n_tokens", "ids"])
                    rows, held = [], 0

    return documents.select(F.col("doc_id").cast("long"), "source", "text").mapInArrow(
        encode, "doc_id long, source string, block int, number long, block_start long, n_tokens long, ids array<int>")


def pack_documents(documents: DataFrame, tokenizer_file: str, targets: dict[str, int] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of documents (doc_id, source, text) placed in sequences without padding between them.

    `targets` gives sources integer weights; other sources share one queue.
    Without it every window has the mixture of the whole corpus. When a source
    runs out, the others go on in their proportions. A document is its ids
    and a separator; a null or empty text is the separator alone, and a null
    source is a source. Returns one row per piece: doc_id, start and length in
    its document, doc_tokens, sequence_id, offset there, and ids as
    little-endian unsigned 32-bit integers. An empty table gives no rows.
    """
    spark = documents.sparkSession
    in_small_batches(spark)
    tokenized = staged(_tokenized(documents, tokenizer_file), "tokenized")
    blocks = staged(tokenized.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")), "block_tokens")
    if targets is None:
        counts = blocks.groupBy("source").agg(F.sum("block_tokens").alias("n"))
        total = blocks.agg(F.sum("block_tokens")).first()[0] or 0
        large = counts.where(F.col("n") * OWN_QUEUE_PART >= total).collect()
        queues = {r["source"]: i for i, r in enumerate(sorted(large, key=lambda r: (-r["n"], str(r["source"]))))}
    else:
        queues = {source: i for i, source in enumerate(targets)}
    shared = len(queues)
    listed = F.broadcast(spark.createDataFrame(list(queues.items()), "queue_source string, queue int"))
    with_queue = lambda df: df.join(listed, F.col("source").eqNullSafe(F.col("queue_source")), "left").withColumn(
        "queue", F.coalesce("queue", F.lit(shared))).drop("queue_source")

    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    queued = with_queue(blocks)
    starts = staged(queued.where(F.col("queue") < shared).withColumn("queue_start", F.coalesce(
        F.sum("block_tokens").over(before("block").partitionBy("queue")), F.lit(0))), "queue_starts")
    # A document's spot is how far its source has come, from a beginning of the source's own on a circle of length 1.
    of_source = Window.partitionBy("source")
    sources = queued.where(F.col("queue") == shared).select(
        F.col("source").alias("of_source"), F.col("block").alias("of_block"), F.sum("block_tokens").over(of_source).alias("source_tokens"),
        F.coalesce(F.sum("block_tokens").over(before("block").partitionBy("source")), F.lit(0)).alias("source_start"))
    came = (F.col("source_start") + F.col("block_start")) / F.col("source_tokens")
    began = F.pmod(F.xxhash64("source"), F.lit(1 << 30)) / (1 << 30)
    spot = (came + began) % 1
    mixed = staged(
        with_queue(tokenized.select("source", "block", "number", "block_start", "n_tokens")).where(F.col("queue") == shared)
        .join(sources, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
        .select("block", "number", "n_tokens", spot.alias("spot"), F.floor(spot * SHARED_PARTS).alias("part")), "shared_queue")
    parts = mixed.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).withColumn(
        "part_start", F.coalesce(F.sum("part_tokens").over(before("part")), F.lit(0)))
    places = mixed.withColumn("place", F.coalesce(F.sum("n_tokens").over(before("spot", "block", "number").partitionBy("part")), F.lit(0))).join(
        F.broadcast(parts), "part").select("block", "number", (F.col("part_start") + F.col("place")).alias("start"))
    totals = {r["queue"]: r["n"] for r in queued.groupBy("queue").agg(F.sum("block_tokens").alias("n")).collect()}
    tokens = [totals.get(q, 0) for q in range(len(queues) + 1)]
    weights = tokens if targets is None else [*targets.values(), max(1, tokens[-1] * sum(targets.values()) // max(1, sum(tokens[:-1])))]
    window = sequence_tokens * window_sequences

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = MixtureSchedule(tokens, weights, window)
        for batch in batches:
            doc_ids, queue, start, lists = batch.columns
            values, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            rows, held = [], 0
            for i, (doc_id, q, s) in enumerate(zip(doc_ids.to_pylist(), queue.to_pylist(), start.to_pylist(), strict=True)):
                ids, done = values[offsets[i]:offsets[i + 1]], 0
                for at, n in schedule.spans(q, s, len(ids)):
                    while n:
                        sequence, offset = divmod(at, sequence_tokens)
                        take = min(n, sequence_tokens - offset)
                        rows.append((doc_id, done, take, len(ids), sequence, offset, ids[done:done + take].tobytes()))
                        at, n, done = at + take, n - take, done + take
                held += len(ids)
                if held >= TOKENS_PER_BATCH or i + 1 == batch.num_rows:
                    *numbers, packed = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int64()) for c in numbers), pa.array(packed, pa.binary())],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                    rows, held = [], 0

    rows = with_queue(tokenized)
    own = rows.where(F.col("queue") < shared).join(starts.select("queue", "block", "queue_start"), ["queue", "block"]).select(
        "doc_id", "queue", (F.col("queue_start") + F.col("block_start")).alias("start"), "ids")
    others = rows.where(F.col("queue") == shared).join(places, ["block", "number"]).select("doc_id", "queue", "start", "ids")
    return own.union(others).mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece with the CRC-32 of its ids."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """`pack_documents` with the standard settings and a check sum in place of the ids."""
    pieces = pack_documents(documents, default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

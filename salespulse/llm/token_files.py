"""Counting the tokens of each document in flat token files without an index.

A token file is nothing but ids of fixed width, each document ended by one
separator id. Blocks of a file are scanned independently, each with one
vectorised comparison; then a prefix scan over the blocks' summaries tells
every block where the document it begins in started and how many documents
came before, which stitches documents that lie across blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespulse.llm.byte_tokens import byte_tokenizer, default_tokenizer_file
from salespulse.llm.staging import staged
from salespulse.session import run_dir

END_OF_DOCUMENT = 50256
TOKEN_TYPE = "<u2"
BLOCK_BYTES = 1 << 22


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write one flat token file per task under `folder`; say which documents went where.

    Returns file, file_bytes (null but for a file's last document), document
    (its number in the file) and doc_id. Each attempt of a task writes a file
    of its own, and only files of finished tasks are listed. A null text is
    empty; the end-of-document token's name inside a text is ordinary text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        store, place = fs.FileSystem.from_uri(folder)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        end, written, document = np.array([END_OF_DOCUMENT], TOKEN_TYPE).tobytes(), 0, 0
        store.create_dir(place, recursive=True)
        with store.open_output_stream(f"{place}/{name}") as out:
            for batch in batches:
                for text in batch.column(1):
                    written += out.write(tokenizer.encode(text.as_py(), special=False).astype(TOKEN_TYPE).tobytes())
                    written += out.write(end)
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n), pa.nulls(n, pa.int64()), pa.array(range(document, document + n), pa.int64()), batch.column(0)],
                    names=["file", "file_bytes", "document", "doc_id"])
                document += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([written], pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())],
            names=["file", "file_bytes", "document", "doc_id"])

    return staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        write, "file string, file_bytes long, document long, doc_id long"), "token_file_listing")


def count_document_tokens(files: DataFrame, folder: str, separator: int = END_OF_DOCUMENT,
                          token_type: str = TOKEN_TYPE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the token files (file, file_bytes) under `folder`.

    Returns file, document (numbered from 0), start (ids before it in the
    file), n_tokens without the separator, and closed: false for ids after a
    file's last separator. Files may be of any size; empty ones have no
    documents.
    """
    width = np.dtype(token_type).itemsize
    spark = files.sparkSession

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch["file"], batch["block_start"], strict=True):
                with store.open_input_file(f"{place}/{file}") as source:
                    ids = np.frombuffer(source.read_at(block_bytes, start), token_type)
                ends = np.flatnonzero(ids == separator) + start // width
                yield pd.DataFrame({"file": [file], "block_start": [start], "n_ids": [len(ids)], "ends": [ends]})

    blocks = files.where("file_bytes > 0").select(
        "file", F.explode(F.sequence(F.lit(0), F.col("file_bytes") - 1, F.lit(block_bytes))).alias("block_start"))
    scanned = staged(
        blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "block_start")
        .mapInPandas(scan, "file string, block_start long, n_ids long, ends array<long>"), "scanned_blocks")

    in_file = Window.partitionBy("file").orderBy("block_start")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    summaries = scanned.select("file", "block_start", "n_ids", F.size("ends").alias("n_ends"), last_end.alias("last_end"))
    carried = summaries.select(
        "file", "block_start",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents_before"),
        (F.coalesce(F.max("last_end").over(before), F.lit(-1)) + 1).alias("open_since"),
    )
    placed = scanned.join(carried, ["file", "block_start"]).select(
        "file", "documents_before", "open_since", "ends", F.posexplode("ends").alias("position", "end"))
    start = F.when(F.col("position") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("position") - 1) + 1)
    closed = placed.select(
        "file", (F.col("documents_before") + F.col("position")).alias("document"),
        start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed"))
    whole = summaries.groupBy("file").agg(
        F.sum("n_ends").alias("document"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("start"), F.sum("n_ids").alias("n_ids"))
    rest = whole.where("n_ids > start").select(
        "file", "document", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(rest)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens from the files alone."""
    folder = run_dir(spark, "token_files")
    listing = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer_file(), folder)
    counts = count_document_tokens(listing.where("file_bytes is not null").select("file", "file_bytes"), folder)
    return listing.where("document is not null").select("file", "document", "doc_id").join(counts, ["file", "document"]).select(
        "doc_id", "file", "document", "start", "n_tokens")

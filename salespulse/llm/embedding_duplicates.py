"""Near-duplicate embeddings found through binary codes.

Equal vectors are first reduced to one. Every vector then visits the few cells
whose random directions it is closest to, so that similar vectors meet in some
cell. There each vector is also a binary code: the signs of its components
after a random rotation, with a correction factor that makes the code's inner
product with another vector an unbiased estimate of their cosine. Only pairs
whose confidence bound reaches the threshold are computed exactly, in double
precision. A cell reports how many links each vector has and one link per
vector to its group, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.components import connected_components
from salespulse.llm.nearest_neighbours import usable
from salespulse.llm.staging import staged, with_group_totals

COSINE = 0.9
# Vectors per cell if each went to one cell only, and the cells each visits.
CELL_VECTORS, VISITS = 512, 8
# A cell's vectors are compared in blocks of about so many, and so many rows at once.
BLOCK_VECTORS, ROWS_AT_ONCE = 6144, 512
# Standard deviations of the estimate that the confidence bound allows for.
CONFIDENCE = 5.0


@lru_cache(maxsize=8)
def rotation(n_dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(n_dims).normal(size=(n_dims, n_dims)))
    return q * np.sign(np.diag(r))


@lru_cache(maxsize=8)
def _directions(n_dims: int, side: int) -> np.ndarray:
    drawn = np.random.default_rng([side, n_dims]).normal(size=(2, side, n_dims))
    return drawn / np.linalg.norm(drawn, axis=2, keepdims=True)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1 in double precision, however long or short they are."""
    scaled = vectors.astype(float)
    scaled = scaled / abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def visited_cells(units: np.ndarray, side: int, visits: int = VISITS) -> np.ndarray:
    """The cells each vector visits, out of `side` squared.

    A cell stands for one direction of each of two random sets; a vector
    visits those with the largest sum of inner products.
    """
    near, found = min(visits, side), []
    for directions in _directions(units.shape[1], side):
        closeness = units @ directions.T
        best = np.argsort(-closeness, axis=1, kind="stable")[:, :near]
        found.append((best, np.take_along_axis(closeness, best, 1)))
    (one, a), (two, b) = found
    cells = (one[:, :, None] * side + two[:, None, :]).reshape(len(units), -1)
    order = np.argsort(-(a[:, :, None] + b[:, None, :]).reshape(len(units), -1), axis=1, kind="stable")[:, :visits]
    return np.take_along_axis(cells, order, 1)


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and each code's inner product with its own vector, by which estimates are divided."""
    rotated = units @ rotation(units.shape[1])
    signs = np.where(rotated >= 0, 1.0, -1.0) / math.sqrt(units.shape[1])
    return signs, (signs * rotated).sum(axis=1)


def margins(factors: np.ndarray, n_dims: int, cosine: float = COSINE) -> np.ndarray:
    """How far an estimate may lie below the cosine of a pair at or above the threshold.

    The error comes from the part of the other vector at right angles to the
    coded one, which is short for similar vectors.
    """
    spread = min(1.0, CONFIDENCE / math.sqrt(max(1, n_dims - 1)))
    return math.sqrt(1 - cosine * cosine) * np.sqrt(np.maximum(0, 1 - factors * factors)) / factors * spread + 1e-5


def linked(units: np.ndarray, cosine: float = COSINE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (i < j) with at least that cosine, in parts."""
    signs, factors = binary_codes(units)
    rotated = (units @ rotation(units.shape[1])).astype(np.float32)
    codes = (signs / factors[:, None]).astype(np.float32)
    least = (cosine - margins(factors, units.shape[1], cosine)).astype(np.float32)
    for start in range(0, len(units), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        i, j = np.nonzero(codes[rows] @ rotated[start:].T >= least[rows, None])
        i, j = (i + start)[i < j], (j + start)[i < j]
        for k in range(0, len(i), 1 << 17):
            a, b = i[k:k + (1 << 17)], j[k:k + (1 << 17)]
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            yield a[exact], b[exact]


def _groups(adjacent: np.ndarray) -> np.ndarray:
    """The first row of each row's group of linked rows."""
    first = np.full(len(adjacent), -1)
    for start in np.flatnonzero(adjacent.any(axis=1)).tolist():
        if first[start] < 0:
            first[start], front = start, np.array([start])
            while len(front):
                reached = np.zeros(len(adjacent), bool)
                for k in range(0, len(front), ROWS_AT_ONCE):
                    reached |= adjacent[front[k:k + ROWS_AT_ONCE]].any(axis=0)
                front = np.flatnonzero(reached & (first < 0))
                first[front] = start
    return first


def _compared(block: pa.Table, cosine: float) -> pa.Table:
    """node, its number of linked vectors in this meeting of two blocks, and a node of its group."""
    node, copies, part = (block.column(c).to_numpy() for c in ("node", "copies", "block"))
    vectors, cells = (np.stack(block.column(c).to_numpy(zero_copy_only=False)) for c in ("embedding", "cells"))
    own_cell, across = block.column("cell")[0].as_py(), block.column("first")[0].as_py() != block.column("second")[0].as_py()
    links, adjacent = np.zeros(len(node), np.int64), np.zeros((len(node), len(node)), bool)
    for i, j in linked(unit_vectors(vectors), cosine):
        # Two vectors may meet in several cells; the smallest one counts their link.
        common = cells[i][:, :, None] == cells[j][:, None, :]
        lowest = np.where(common.any(axis=2), cells[i], np.iinfo(np.int64).max).min(axis=1)
        counts = (lowest == own_cell) & ((part[i] != part[j]) if across else True)
        i, j = i[counts], j[counts]
        links += np.bincount(i, copies[j], len(node)).astype(np.int64) + np.bincount(j, copies[i], len(node)).astype(np.int64)
        adjacent[i, j] = adjacent[j, i] = True
    group = _groups(adjacent)
    found = np.flatnonzero(group >= 0)
    return pa.table({"node": node[found], "links": links[found], "linked_to": node[group[found]]})


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between `vectors` (vec_id, embedding) whose cosine is at least `cosine`.

    Returns one row per row with a vec_id: vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id that links lead to, its
    own included) and kept (whether that is its own). Null, empty and zero vectors and
    those with null or non-finite components link with nothing, and vectors
    link only with those of their own length. Repeated rows are vectors of
    their own; different vectors under one id share their links. An empty
    table gives no rows.
    """
    vector = F.col("embedding")
    # Equal vectors have equal hashes; 128 bits keep different ones apart.
    keyed = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), vector, F.when(usable(vector), F.xxhash64(vector)).alias("hash"),
        F.when(usable(vector), F.xxhash64(F.lit(1), vector)).alias("more"))
    rows = staged(keyed.select("vec_id", "hash", "more"), "vector_hashes")
    nodes = staged(keyed.where("hash is not null").groupBy("hash", "more").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    ).select("node", "copies", "embedding"), "vectors")
    side = math.ceil(math.sqrt(nodes.count() / CELL_VECTORS)) or 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for n_dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == n_dims))
                units = unit_vectors(np.stack(part.column("embedding").to_numpy(zero_copy_only=False)))
                cells = visited_cells(units, side) + (n_dims << 40)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=[*part.schema.names, "cells"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = staged(nodes.mapInArrow(visit, f"node long, copies long, embedding {kind}, cells array<long>"), "cells")
    blocks = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    met = (
        placed.withColumn("cell", F.explode("cells")).join(staged(blocks, "cell_sizes"), "cell")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "copies", "embedding", "cells", "cell", "block",
                F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
    )
    found = staged(met.groupBy("cell", "first", "second").applyInArrow(
        lambda block: _compared(block, cosine), "node long, links long, linked_to long"), "links")
    degrees = found.groupBy(F.col("node").alias("linked_node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("linked_to").alias("b")).where("a <> b"))

    def with_links(groups: DataFrame) -> DataFrame:
        return groups.join(degrees, F.col("node") == F.col("linked_node"), "left").join(
            components, F.col("node") == F.col("id"), "left").select(
            "hash", "more", "copies", "links", F.coalesce("component", "node").alias("component"))

    joined = with_group_totals(rows.where("hash is not null"), ["hash", "more"], {"lowest": F.min("vec_id"), "n": F.count(F.lit(1))},
                               {"node": F.min("lowest"), "copies": F.sum("n")}, extend=with_links)
    alone = rows.where("hash is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked_rows = joined.select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("component").alias("component_id"))
    return linked_rows.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates: n_links, component_id and kept."""
    return embedding_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

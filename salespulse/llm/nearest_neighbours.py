"""Approximate nearest neighbours from pruned proximity graphs.

Vectors are dealt over shards of bounded size and similar length, so that a
very long vector does not drown the differences between short ones. A shard
builds graphs of a few thousand vectors, in which every vector is linked to near ones;
pruning keeps a link only where no kept neighbour is much closer to the
target, so links point in many directions and a search reaches any place in few
steps. A beam search answers every query in every graph. A shard merges its
graphs' answers before they are merged with those of other shards. Equal
vectors are one node, so thousands of copies cost nothing.

Searches run for many queries at once: each step expands the best unvisited
candidates of every query with one vectorised distance computation. Graphs
live only in the task that built them, so neither they nor blocks of queries
are stored or sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespulse.llm.staging import staged

# Vectors per shard at most; smaller tables still get several shards, which are searched side by side.
SHARD_VECTORS, LEAST_VECTORS, LEAST_SHARDS = 131_072, 4096, 24
GRAPH_VECTORS = 16384
# Links that pruning keeps, nearest vectors it chooses from, and far links in either direction.
LINKS, CANDIDATES, FAR = 32, 64, 8
RELAXATION = 1.2
# Points kept by a search, those expanded in a step, and the share of points (one in so many) it begins at.
BEAM, EXPANDED, ENTRY_STEP = 96, 16, 4
QUERIES_AT_ONCE, ROWS_AT_ONCE = 128, 256


def beam_search(points: np.ndarray, links: np.ndarray, targets: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The `beam` points with the largest inner products that a search meets, in no order, per target; -1 is none.

    It begins at the best of every fourth point. Each step
    follows the links of the best points that were not expanded yet.
    """
    n, size = len(targets), len(points)
    entries = np.arange(0, size, ENTRY_STEP)
    near = np.full((n, max(beam, len(entries))), -np.inf, np.float32)
    ids = np.full(near.shape, -1)
    near[:, :len(entries)], ids[:, :len(entries)] = targets @ points[entries].T, entries
    # The last column stands for missing links, which count as seen.
    seen = np.zeros((n, size + 1), np.int32)
    seen[:, entries] = seen[:, -1] = -1
    best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
    near, ids = np.take_along_axis(near, best, 1), np.take_along_axis(ids, best, 1)
    unopened, active = np.where(ids >= 0, near, -np.inf), np.arange(n)
    while len(active := active[np.isfinite(unopened[active]).any(axis=1)]):
        open_ = unopened[active]
        chosen = np.argpartition(-open_, EXPANDED - 1, axis=1)[:, :EXPANDED]
        here = np.where(np.isfinite(np.take_along_axis(open_, chosen, 1)), np.take_along_axis(ids[active], chosen, 1), -1)
        np.put_along_axis(open_, chosen, -np.inf, 1)
        new = np.where(here[:, :, None] >= 0, links[here], -1).reshape(len(active), -1)
        row, place = np.nonzero(seen[active[:, None], new] == 0)
        met = new[row, place]
        seen[active[row], met] = place + 1  # of a point met twice, the last place stays
        first = seen[active[row], met] == place + 1
        row, place, met = row[first], place[first], met[first]
        found = np.full(new.shape, -np.inf, np.float32)
        found[row, place] = np.einsum("ij,ij->i", points[met], targets[active[row]])
        all_near = np.concatenate([near[active], found], axis=1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, best, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new], axis=1), best, 1)
        unopened[active] = np.take_along_axis(np.concatenate([open_, found], axis=1), best, 1)
    return np.where(np.isfinite(near), ids, -1)


def pruned(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most LINKS of each node's candidates (nearest first, -1 is none), each unless a kept one is much closer to it than the node is."""
    there = points[candidates]
    square = (points[nodes[0]] ** 2).sum()  # all points have the same length
    near = square - np.matmul(there, points[nodes][:, :, None])[:, :, 0]
    between = RELAXATION * RELAXATION * (square - np.matmul(there, there.transpose(0, 2, 1)))
    left, n_kept = candidates >= 0, np.zeros(len(nodes), int)
    kept = np.full((len(nodes), LINKS), -1)
    for i in range(candidates.shape[1]):
        row = np.flatnonzero(left[:, i] & (n_kept < LINKS))
        kept[row, n_kept[row]] = candidates[row, i]
        n_kept[row] += 1
        left[row, i + 1:] &= between[row, i, i + 1:] > near[row, i + 1:]
    return kept


def _ranked(node: np.ndarray, other: np.ndarray, order: np.ndarray, size: int, width: int) -> np.ndarray:
    """Per node the first `width` others by `order`, padded with -1."""
    by_node = np.lexsort((order, node))
    node, other = node[by_node], other[by_node]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    out = np.full((size, width), -1)
    out[node[place < width], place[place < width]] = other[place < width]
    return out


def build_graph(points: np.ndarray) -> np.ndarray:
    """Links per point, padded with -1, for points of one length.

    They are pruned from each point's nearest ones, and again together with
    the points that link to it. A few far links, kept in both directions, join
    groups that have no near link between them.
    """
    size, links = len(points), []
    width = min(CANDIDATES, size - 1)
    if not width:
        return np.full((size, 1), -1)
    parts = [np.arange(i, min(i + ROWS_AT_ONCE, size)) for i in range(0, size, ROWS_AT_ONCE)]
    for nodes in parts:
        far = -(points[nodes] @ points.T)
        far[np.arange(len(nodes)), nodes] = np.inf
        found = np.argpartition(far, width - 1, axis=1)[:, :width]
        found = np.take_along_axis(found, np.argsort(np.take_along_axis(far, found, 1), axis=1), 1)
        links.append(pruned(points, nodes, found))
    links = np.concatenate(links)
    node, place = np.nonzero(links >= 0)
    pairs = np.unique(np.concatenate([node * size + links[node, place], links[node, place] * size + node]))
    node, other = pairs // size, pairs % size
    both = _ranked(node, other, -np.einsum("ij,ij->i", points[node], points[other]), size, CANDIDATES)
    links = np.concatenate([pruned(points, nodes, both[nodes]) for nodes in parts])
    node, other = np.repeat(np.arange(size), FAR), np.random.default_rng(7).integers(0, size, size * FAR)
    back = _ranked(other, node, np.arange(len(node)), size, FAR)
    return np.concatenate([links, other.reshape(size, FAR), back], axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _doublings(vector: Column) -> Column:
    """The vector's length as a power of two, rounded up; squares of huge or tiny components are never taken."""
    largest = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(F.transform(vector, lambda x: x / largest), F.lit(0.0), lambda s, x: s + x * x)
    return F.ceil(F.log2(largest) + F.log2(squares) / 2).cast("int")


def _raised(points: np.ndarray, doublings: int) -> np.ndarray:
    """The points with one more component that makes all lengths equal: the nearest then has the largest inner product."""
    scaled = np.ldexp(points.astype(float), -doublings)
    squares = (scaled * scaled).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(squares.max() - squares)]).astype(np.float32)


def _answers(doublings: int, nodes: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The `k` nearest vectors of every query in one shard."""
    n_dims = nodes.column("n_dims")[0].as_py()
    points, asked = (t.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, n_dims) for t in (nodes, queries))
    copies, query_ids = nodes.column("vec_ids").combine_chunks(), queries.column("query_id").to_numpy()
    vec_ids, n_copies = copies.flatten().to_numpy(), copies.value_lengths().to_numpy().astype(np.int64)
    starts, graphs = np.cumsum(n_copies) - n_copies, []
    for own in np.array_split(np.arange(len(points)), -(-len(points) // GRAPH_VECTORS)):
        raised = _raised(points[own], doublings)
        graphs.append((own[0], raised, build_graph(raised)))
    out = []
    for i in range(0, len(asked), QUERIES_AT_ONCE):
        exact, ids = asked[i:i + QUERIES_AT_ONCE].astype(float), query_ids[i:i + QUERIES_AT_ONCE]
        targets = np.column_stack([exact / abs(exact).max(axis=1, keepdims=True), np.zeros(len(exact))]).astype(np.float32)
        found = [(first, beam_search(raised, links, targets)) for first, raised, links in graphs]
        found = np.concatenate([np.where(x >= 0, x + first, -1) for first, x in found], axis=1)
        scores = np.where(found >= 0, (points[found].astype(float) * exact[:, None, :]).sum(axis=2), -np.inf)
        # The query itself may be among them, and equal scores are told apart by vec_id.
        least = -np.partition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, min(k, scores.shape[1] - 1)]
        row, place = np.nonzero((scores >= least[:, None]) & (found >= 0))
        node = found[row, place]
        many = n_copies[node]
        copy = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        row, score, vec_id = np.repeat(row, many), np.repeat(scores[row, place], many), vec_ids[np.repeat(starts[node], many) + copy]
        other = vec_id != ids[row]
        row, score, vec_id = row[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, -score, row))
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
        out.append(pa.table({"query_id": ids[row[order]], "vec_id": vec_id[order], "score": score[order]}))
    return pa.concat_tables(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The `k` vectors with the largest inner product for every query among `vectors` (vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score (the inner product in
    double precision), ties to the smaller vec_id; a query is not its own
    neighbour. Null, empty and zero vectors and those with null or non-finite
    components take no part, and vectors meet only those of their own length.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vector = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.cast(kind), is_query.alias("is_query")).where(usable(vector) & F.col("vec_id").isNotNull())
    # Equal vectors have equal hashes; 128 bits keep different ones apart.
    keyed = rows.select("vec_id", "embedding", F.xxhash64(vector).alias("hash"), F.xxhash64(F.lit(1), vector).alias("more"))
    # Of equal vectors only the first k + 1 can be among a query's k nearest.
    copies = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("hash", "more").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    nodes = copies.groupBy("hash", "more").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
    nodes = staged(nodes.select("hash", "embedding", "vec_ids", F.size("embedding").alias("n_dims"), _doublings(vector.cast("array<double>")).alias("doublings")), "nodes")
    n = F.count(F.lit(1))
    shards = F.greatest(F.ceil(n / shard_vectors), F.least(F.ceil(n / LEAST_VECTORS), F.lit(LEAST_SHARDS))).cast("int")
    sizes = staged(nodes.groupBy("n_dims", "doublings").agg(shards.alias("shards")), "shards")
    dealt = nodes.join(F.broadcast(sizes), ["n_dims", "doublings"]).select(
        "n_dims", "doublings", F.pmod("hash", "shards").cast("int").alias("shard"), "embedding", "vec_ids")
    asked = rows.where("is_query").withColumn("n_dims", F.size("embedding")).join(F.broadcast(sizes), "n_dims").select(
        F.col("n_dims").alias("of_dims"), F.col("doublings").alias("of_doublings"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("of_shard"),
        F.col("vec_id").alias("query_id"), "embedding")

    def search(key: tuple, own: pa.Table, queries: pa.Table) -> pa.Table:
        if not own.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _answers(key[1].as_py(), own, queries, k)

    # A small shard takes long, so shards are dealt over tasks by their number, not by their bytes.
    tasks = 2 * (sizes.agg(F.sum("shards")).first()[0] or 1)
    keys, of_keys = ["n_dims", "doublings", "shard"], ["of_dims", "of_doublings", "of_shard"]
    found = dealt.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *of_keys).groupBy(*of_keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

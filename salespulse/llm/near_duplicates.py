"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the weighted set of its five-word shingles. Improved consistent
weighted sampling draws shingles from it so that two documents draw the same
one with a probability equal to their weighted Jaccard similarity. Documents
that agree in a whole band of draws share a bucket. Each is first compared with
one representative of its bucket, which settles most buckets. Where a bucket's
documents are not all linked by then, every two that no chain of links connects
are compared, block by block. What is similar enough is linked, and linked
documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.components import connected_components
from salespulse.llm.staging import staged, with_group_totals
from salespulse.llm.word_hashes import BASE, plain_words, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS_PER_BAND = 12, 4
# A bucket's documents are compared in blocks of about so many documents and bytes.
BLOCK_DOCUMENTS, BLOCK_BYTES = 256, 1 << 23
SHINGLES_AT_ONCE = 4096
# Document frequencies are kept for hashed shingles, so the table has a fixed
# size. Shingles in fewer than one of COMMON documents have full weight.
FREQUENCY_BITS = 18
COMMON = 100
POOL_BITS = 16


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed shingle, over all documents (doc_id, words).

    From 1 for shingles that few documents have down to 7/8 for one that all
    have. The range is narrow because a group of near-duplicates makes its own
    shingles common, and its members must still reach the same similarity.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for shingles, _ in shingle_sets(batch.column(0), SHINGLE_WORDS):
                seen[np.unique(shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] += 1
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(filled, -1)), pa.array(np.append(seen[filled], n))], names=["shingle", "n"])

    counts = documents.select("words").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    total = counts.loc[counts["shingle"] == -1, "n"].sum()
    counts = counts[counts["shingle"] >= 0]
    rarity = np.ones(1 << FREQUENCY_BITS, np.float32)
    rarity[counts["shingle"]] = np.minimum(1, np.log((total + 1) / (counts["n"] + 1)) / np.log(COMMON))
    return (7 + rarity) / 8


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """A fixed pool of the sampler's random variates, and a multiplier per draw that picks from it."""
    random = np.random.default_rng(20240229)
    n = 1 << POOL_BITS
    r, c, beta = random.gamma(2, 1, n), random.gamma(2, 1, n), random.random(n)
    multipliers = random.integers(0, 1 << 63, BANDS * DRAWS_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    return r.astype(np.float32), np.log(c).astype(np.float32), beta.astype(np.float32), multipliers


def draw(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per draw, as a hash of the shingle and its quantised weight."""
    r_of, log_c_of, beta_of, multipliers = _variates()
    log_weights = np.log(weights).astype(np.float32)[:, None]
    least, found = np.full(len(multipliers), np.inf, np.float32), np.zeros(len(multipliers), np.uint64)
    columns = np.arange(len(multipliers))
    for i in range(0, len(shingles), 2048):
        part = shingles[i:i + 2048, None]
        pick = ((part * multipliers) >> np.uint64(64 - POOL_BITS)).astype(np.int32)
        r = r_of[pick]
        t = np.floor(log_weights[i:i + 2048] / r + beta_of[pick])
        a = log_c_of[pick] - r * (t - beta_of[pick] + 1)
        best = a.argmin(axis=0)
        value = a[best, columns]
        drawn = part[best, 0] ^ (t[best, columns].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found = np.where(value < least, drawn, found)
        least = np.minimum(value, least)
    return found


def _bands(documents: DataFrame, weights) -> DataFrame:
    """doc_id, a digest of its words, their size in bytes, and a hash per band of draws (none for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = _variates()[3][:DRAWS_PER_BAND]
        for batch in batches:
            bands = []
            for shingles, n in shingle_sets(batch.column(2), SHINGLE_WORDS):
                if len(shingles):
                    drawn = draw(shingles, n * weights.value[(shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)])
                    keys = (drawn.reshape(BANDS, DRAWS_PER_BAND) * mix).sum(axis=1, dtype=np.uint64)
                    bands.append((keys ^ (keys >> np.uint64(32))).view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pc.binary_length(batch.column(2)).cast(pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "size", "bands"])

    return documents.select("doc_id", "digest", "words").mapInArrow(sign, "doc_id long, digest binary, size long, bands array<long>")


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> float:
    """Similarity of two shingle sets with counts: shared weight by joint weight."""
    mass = lambda s, n: float((n * weights[(s >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]).sum())
    shared, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    common = mass(shared, np.minimum(one[1][i], other[1][j]))
    joint = mass(*one) + mass(*other) - common
    return common / joint if joint else 1.0


def _compared(pairs: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """Pairs (a, b) with whether their documents are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*(shingle_sets(batch.column(i), SHINGLE_WORDS) for i in (2, 3)), strict=True)
            similar = [weighted_jaccard(a, b, weights.value) >= SIMILARITY for a, b in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.bool_())], names=["a", "b", "similar"])

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    return both.select("a", "b", plain_words(F.col("a_text")), plain_words(F.col("b_text"))).mapInArrow(compare, "a long, b long, similar boolean")


def similarities(sets: list[tuple[np.ndarray, np.ndarray]], others: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """`weighted_jaccard` of each of `sets` (rows) with each of `others` (columns)."""
    both = [*sets, *others]
    # The k-th occurrence of a shingle is an item of its own, so that common items add up to the smaller count.
    copies = np.concatenate([n for _, n in both])
    shingles = np.repeat(np.concatenate([s for s, _ in both]), copies)
    nth = np.arange(len(shingles)) - np.repeat(np.cumsum(copies) - copies, copies)
    owner = np.repeat(np.arange(len(both)), [int(n.sum()) for _, n in both])
    weight = weights[(shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(float)
    mass = np.bincount(owner, weight, len(both))
    items, first, item, holders = np.unique(
        shingles + nth.astype(np.uint64) * np.uint64(BASE), return_index=True, return_inverse=True, return_counts=True)
    column = np.where(holders > 1, np.cumsum(holders > 1) - 1, -1)[item]
    item_weight = weight[first[holders > 1]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(others)))
    for start in range(0, len(item_weight), SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + SHINGLES_AT_ONCE]))
        held = np.zeros((len(both), min(SHINGLES_AT_ONCE, len(item_weight) - start)))
        held[owner[part], column[part] - start] = 1
        common += (held[:len(sets)] * item_weight[start:start + SHINGLES_AT_ONCE]) @ held[len(sets):].T
    joint = mass[:len(sets), None] + mass[len(sets):] - common
    return np.where(joint > 0, common / np.where(joint > 0, joint, 1), 1.0)


def _linked_in_buckets(rows: DataFrame, links: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """Further links (a, b) between documents that share a bucket of `rows` (doc_id, size, bucket) and are not connected by `links`."""

    def compare(block: pa.Table) -> pa.Table:
        ids, component, mine = (block.column(c).to_numpy() for c in ("doc_id", "component", "block"))
        one, other = (np.flatnonzero(mine == block.column(c)[0].as_py()) for c in ("first", "second"))
        found = []
        if component.min() < component.max() and len(one) and len(other):
            sets = list(shingle_sets(pa.concat_arrays(block.column("words").chunks), SHINGLE_WORDS))
            similar = similarities([sets[i] for i in one], [sets[i] for i in other], weights.value) >= SIMILARITY
            similar &= component[one][:, None] != component[other]
            top = {c: c for c in component.tolist()}
            for i, j in np.argwhere(similar).tolist():  # one link between two components is enough
                ends = []
                for c in (int(component[one[i]]), int(component[other[j]])):
                    while top[c] != c:
                        top[c] = c = top[top[c]]
                    ends.append(c)
                if ends[0] != ends[1]:
                    top[max(ends)] = min(ends)
                    found.append((ids[one[i]], ids[other[j]]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    labelled = staged(rows.join(connected_components(links), F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "size", "bucket", F.coalesce("component", "doc_id").alias("component")), "labelled")
    # The documents of a bucket's lowest component, often most of them, need no comparison with each other.
    lowest = staged(with_group_totals(labelled, ["bucket"], {"low": F.min("component"), "high": F.max("component")},
                                      {"lowest": F.min("low"), "highest": F.max("high")}).where("lowest < highest"), "unsettled")
    n, size, inside = F.lit(1), F.col("size"), F.col("component") == F.col("lowest")
    parts = {"n_in": F.count(F.when(inside, n)), "n_out": F.count(F.when(~inside, n)),
             "size_in": F.sum(F.when(inside, size).otherwise(0)), "size_out": F.sum(F.when(~inside, size).otherwise(0))}
    blocks = lambda side: F.ceil(F.greatest(F.sum(f"n_{side}") / BLOCK_DOCUMENTS, F.sum(f"size_{side}") / BLOCK_BYTES)).cast("int")
    dealt = with_group_totals(lowest, ["bucket"], parts, {"blocks_in": blocks("in"), "blocks_out": blocks("out")})
    spot = F.xxhash64("doc_id", F.lit(1))
    dealt = dealt.withColumn("block", F.when(inside, F.pmod(spot, F.col("blocks_in"))).otherwise(
        F.col("blocks_in") + F.pmod(spot, F.col("blocks_out"))).cast("int"))
    partners = F.sequence(F.when(inside, F.col("blocks_in")).otherwise(F.lit(0)), F.col("blocks_in") + F.col("blocks_out") - 1)
    worded = dealt.join(texts, "doc_id").select("doc_id", "bucket", "component", "block", partners.alias("partners"), plain_words(F.col("text")).alias("words"))
    met = worded.withColumn("partner", F.explode("partners")).select(
        "doc_id", "bucket", "component", "block", "words", F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
    return met.groupBy("bucket", "first", "second").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near-duplicates, for every document (doc_id, text).

    Case, punctuation and spacing do not matter. Texts without any word are
    alike only when identical, and null counts as empty. Rows without a doc_id
    belong to no class and are left out. An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    worded = texts.withColumn("words", plain_words(F.col("text"))).withColumn(
        "digest", F.unhex(F.md5(F.when(F.col("words") == "", F.concat(F.lit(" "), "text")).otherwise(F.col("words")))))
    weights = spark.sparkContext.broadcast(shingle_weights(worded))
    signed = staged(_bands(worded, weights), "signatures")
    members = staged(with_group_totals(signed.select("doc_id", "digest"), ["digest"], {"lowest": F.min("doc_id")}, {"same_as": F.min("lowest")}), "same_words")
    firsts = members.where("doc_id = same_as").select("doc_id").distinct()
    signed = signed.join(firsts, "doc_id").dropDuplicates(["doc_id"])
    rows = staged(signed.select("doc_id", "size", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "size", F.xxhash64("band", "value").alias("bucket")), "buckets")
    shared = staged(with_group_totals(rows, ["bucket"], {"lowest": F.min("doc_id"), "n": F.count(F.lit(1))},
                                      {"first_id": F.min("lowest"), "members": F.sum("n")}).where("members > 1"), "candidates")
    pairs = shared.where("doc_id > first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(_compared(pairs, texts, weights).where("similar").select("a", "b"), "compared")
    further = staged(_linked_in_buckets(shared.select("doc_id", "size", "bucket"), links, texts, weights), "compared")
    components = connected_components(links.union(further))
    return members.join(components, F.col("same_as") == F.col("id"), "left").select(
        "doc_id", F.coalesce("component", "same_as").alias("class_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their class, with all their columns; rows without a doc_id stay."""
    classes = staged(near_duplicate_classes(documents), "near_duplicates")
    gone = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return documents.join(gone, documents["doc_id"] == F.col("gone_id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))

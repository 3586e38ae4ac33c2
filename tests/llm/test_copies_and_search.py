"""Exact and near copies, nearest vectors and archives against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from salespulse.llm import nearest_neighbours
from salespulse.llm.exact_duplicates import drop_exact_duplicates, new_index
from salespulse.llm.near_duplicates import (
    FREQUENCY_BITS, drop_near_duplicates, near_duplicate_classes, similarities, weighted_jaccard,
)
from salespulse.llm.nearest_neighbours import nearest
from salespulse.llm.staging import staged
from salespulse.llm.warc_archive import read_archives, write_archives
from salespulse.llm.word_hashes import shingle_sets
from salespulse.session import run_dir


def test_largest_id_of_each_text_stays_and_the_index_remembers(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "A"), (7, "c"), (7, "c"), (None, "d"), *((i, "hot") for i in range(10, 400))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    index = new_index(spark)
    groups = index.add(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 7
    assert {(r.keep_id, r.group_size) for r in groups} == {(2, 2), (3, 1), (5, 2), (6, 1), (7, 2), (None, 1), (399, 390)}
    later = spark.createDataFrame([(500, "a", "x"), (501, "new", "x")], docs.schema)
    assert [r.doc_id for r in drop_exact_duplicates(later, index).collect()] == [501]
    kept = drop_exact_duplicates(docs, new_index(spark))
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(["2", "3", "5", "6", "7", "None", "399"])
    assert new_index(spark).add(docs.limit(0)).count() == 0


def test_near_copies_share_a_class(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    rows, truth = [], {}
    for group in range(12):  # made-up texts, each with a few edited copies
        base = [word() for _ in range(200)]
        for copy in range(1 + group % 4):
            text = list(base)
            for _ in range(copy):
                text[pick.randrange(200)] = word()
            truth[len(rows)] = group
            rows.append((len(rows), " ".join(text) if copy % 2 else " ".join(text).upper() + "!"))
    odd = [(900, None), (901, ""), (902, "!!!"), (903, "two words"), (904, "Two, words"), (905, "x " * 30_000), (None, "lost")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, bands int")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    firsts = {g: min(i for i in truth if truth[i] == g) for g in truth.values()}
    assert found == {i: firsts[g] for i, g in truth.items()} | {900: 900, 901: 900, 902: 902, 903: 903, 904: 903, 905: 905}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 12 + 4 + 1
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_inside_one_large_template_are_found(spark):
    pick = random.Random(8)
    words = lambda n: ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(n)]
    template, rows = words(340), []  # made-up texts: a long shared passage, then a part that only two have
    for _ in range(300):
        own = words(40)
        rows += [" ".join([*template, *own, *words(20)]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {i: i - i % 2 for i in range(600)}


def test_similarities_of_blocks_equal_those_of_pairs():
    pick, weights = random.Random(9), np.linspace(0.875, 1, 1 << FREQUENCY_BITS)
    texts = [" ".join(pick.choice("ab") for _ in range(pick.randint(1, 60))) for _ in range(40)]
    sets = list(shingle_sets(pa.array(texts), 5))
    assert np.allclose(similarities(sets[:15], sets[10:], weights), [[weighted_jaccard(a, b, weights) for b in sets[10:]] for a in sets[:15]])


def test_graph_search_finds_nine_of_ten(spark):
    random_ = np.random.default_rng(4)
    points = random_.normal(size=(1500, 16))
    points[100:160] = points[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] * 16), (5100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 20 == 0, k=10, shard_vectors=600).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], points[own["vec_id"]] @ points[query])
        scores = np.round(points @ points[query], 9)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 750
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("factor", [1e4, 1e20, 1e200])
def test_one_very_long_vector_does_not_hide_the_others(spark, factor):
    points = np.random.default_rng(6).normal(size=(1000, 16))
    points[7] *= factor
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        best = [i for i in np.argsort(-(points @ points[query])) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 500


def records_of(archive: bytes) -> dict[str, tuple[str, str]]:
    """Type and content by record, read by the rules of the formats alone: a dictionary frame, then a WARC record per frame."""
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    size = int.from_bytes(archive[4:8], "little")
    known = archive[8:8 + size]
    kind = zstandard.DICT_TYPE_FULLDICT if known[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    reader, left, found = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known, kind)), archive[8 + size:], {}
    while left:
        frame = reader.decompressobj()
        head, block = frame.decompress(left).split(b"\r\n\r\n", 1)
        left = frame.unused_data
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(block) == int(fields["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Type"} <= fields.keys()
        dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        status, http = block[:-4].split(b"\r\n", 1)
        assert status == b"HTTP/1.1 200 OK"
        found[fields["WARC-Record-ID"]] = fields["WARC-Type"], http.split(b"\r\n\r\n", 1)[1].decode()
    return found


def test_archive_files_hold_valid_records(spark):
    rows = [(1, "http://a.example/", "<p>made up</p>" * 20), (2, None, "<p>made up</p>" * 20), (3, "http://b.example/", None)]
    folder = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    found = {}
    for file in spark.read.format("binaryFile").load(f"{folder}/*.warc.zst").collect():
        found |= records_of(bytes(file.content))
    html = rows[0][2]
    assert found == {"<urn:page:1>": ("response", html), "<urn:page:2>": ("revisit", ""), "<urn:page:3>": ("response", "")}


def test_archives_give_every_page_back(spark):
    shared = "<p>shared</p>" * 20
    rows = [(1, "http://a/", shared), (2, None, shared), (3, "http://b/\r\nX: 1", "é" * 60), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"),
            *((i, "u", shared) for i in range(10, 60)), (70, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int").repartition(3)
    folder = run_dir(spark, "test-archives")
    found = {r.page_id: r for r in read_archives(write_archives(pages.drop("digest"), folder), folder).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {2, *range(10, 60)}
    assert {r.refers_to for r in found.values()} == {None, 1} and found[2].payload_digest == found[1].payload_digest
    with pytest.raises(Exception):
        read_archives(spark.createDataFrame([("missing",)], "file string"), folder).collect()


def test_a_growing_table_gets_larger_shards_before_it_gets_more(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(nearest_neighbours, "staged", lambda df, purpose: stored.setdefault(purpose, staged(df, purpose)))
    vectors = spark.range(120_000).select(F.col("id").alias("vec_id"), F.array(0.9 * F.cos("id"), 0.9 * F.sin("id")).alias("embedding"))
    nearest(vectors, F.col("vec_id") % 20 == 0)
    assert stored["shards"].agg(F.sum("shards")).first()[0] <= 24  # each query searches them all

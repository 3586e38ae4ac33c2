"""Token ids, token files, sentence pieces and packing against direct encodings."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salespulse.llm.byte_tokens import byte_tokenizer, default_tokenizer_file
from salespulse.llm.packing import pack_documents
from salespulse.llm.sentence_pieces import default_model_file, encode_documents, piece_model
from salespulse.llm.token_files import count_document_tokens, write_token_files
from salespulse.session import run_dir

TEXTS = ["", None, "Hello  world\n\n", "naïve 中文 🎉 don't", "<|endoftext|> x", "a" * 70_000, " " * 300, "same", "same", "long text " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(3)


def test_ids_equal_the_tokenizers_library():
    direct = Tokenizer.from_file(default_tokenizer_file())
    for text in TEXTS:
        assert byte_tokenizer(default_tokenizer_file()).encode(text).tolist() == direct.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("targets", [None, {"s0": 3, "s1": 1}])
def test_packing_places_every_id_once_without_gaps(spark, docs, targets):
    pieces = pack_documents(docs, default_tokenizer_file(), targets, sequence_tokens=64, window_sequences=4).toPandas()
    pieces["at"] = pieces["sequence_id"] * 64 + pieces["offset"]
    pieces = pieces.sort_values("at")
    assert (pieces["at"].to_numpy() == np.concatenate([[0], np.cumsum(pieces["length"])[:-1]])).all()
    tokenizer = byte_tokenizer(default_tokenizer_file())
    for i, text in enumerate(TEXTS):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        whole = np.append(tokenizer.encode(text), 0).astype("<u4").tobytes()
        assert zlib.crc32(b"".join(own["ids"])) == zlib.crc32(whole) and set(own["doc_tokens"]) == {len(whole) // 4}
    assert pack_documents(docs.limit(0), default_tokenizer_file()).count() == 0


def test_windows_keep_the_mixture_of_long_and_of_small_sources(spark):
    # Made-up texts: one long document with a third of all tokens, and 600 sources of one document each.
    rows = [(0, "long", "word " * 15_000), *((i, f"small{i:03}", "word " * 50) for i in range(1, 601))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(1)
    pieces = pack_documents(docs, default_tokenizer_file(), sequence_tokens=64, window_sequences=64).toPandas()
    pieces["window"] = pieces["sequence_id"] // 64
    whole = pieces["length"].sum()
    for part in (pieces["doc_id"] == 0, pieces["doc_id"].between(1, 300)):
        shares = pieces[part].groupby("window")["length"].sum().reindex(range(whole // 4096), fill_value=0) / 4096
        assert abs(shares - pieces[part]["length"].sum() / whole).max() < 0.15


def test_a_thousand_small_sources_keep_their_shares_everywhere(spark):
    # Made-up texts: sources of 1 to 20 documents of 10 to 100 words, in the order of their sources.
    pick = random.Random(9)
    sizes = {s: [pick.randrange(10, 100) for _ in range(pick.randrange(1, 21))] for s in range(1000)}
    rows = [(s * 100 + i, f"source{s:04}", "word " * n) for s, documents in sizes.items() for i, n in enumerate(documents)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartitionByRange(5, "doc_id")
    pieces = pack_documents(docs, default_tokenizer_file(), sequence_tokens=64, window_sequences=256).toPandas()
    pieces["source"], pieces["window"] = pieces["doc_id"] // 100, pieces["sequence_id"] // 256
    whole = pieces["length"].sum()
    served = pieces.pivot_table(index="window", columns="source", values="length", aggfunc="sum", fill_value=0)
    longest = pieces.groupby("source")["doc_tokens"].max()
    fair = pieces.groupby("source")["length"].sum() * 256 * 64 / whole
    # A window may begin and end inside a document, so it can hold up to one more or less than its share.
    assert len(served) > 20 and (abs(served.iloc[:-1] - fair) <= longest + 1 + 0.02 * fair).to_numpy().all()


def test_files_alone_give_every_documents_tokens(spark, docs):
    folder = run_dir(spark, "test-token-files")
    listing = write_token_files(docs, default_tokenizer_file(), folder)
    files = listing.where("file_bytes is not null").select("file", "file_bytes")
    tokenizer = byte_tokenizer(default_tokenizer_file())
    for block in (64, 1 << 20):  # documents lie across many blocks, or within one
        counts = count_document_tokens(files, folder, block_bytes=block).join(listing.drop("file_bytes"), ["file", "document"])
        assert {r.doc_id: r.n_tokens for r in counts.collect()} == {i: len(tokenizer.encode(t, special=False)) for i, t in enumerate(TEXTS)}


def test_piece_search_equals_merging():
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    pick, parts = random.Random(1), ["a", "the", "ing", "  ", " ", "é", "🎉", "\n", "ß", "中文", "1", "...", "▁", "http://"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "abcthe" * 5000, " " * 1001 + "x" * 501]:
        assert piece_model(default_model_file()).encode(text) == library.encode(text), text[:50]


def test_pieces_give_texts_back(spark, docs):
    rows = encode_documents(docs, default_model_file()).collect()
    assert len(rows) == len(TEXTS) and all(r.restored for r in rows)

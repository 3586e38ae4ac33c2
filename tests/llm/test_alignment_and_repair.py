"""Token alignment, conversation repair and embedding links against brute force."""

from __future__ import annotations

import hashlib
import heapq
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salespulse.llm import conversation_repair, embedding_duplicates, token_alignment
from salespulse.llm.byte_tokens import default_tokenizer_file
from salespulse.llm.conversation_repair import INSERT, repair_conversations, repairs
from salespulse.llm.sentence_pieces import default_model_file
from salespulse.llm.staging import staged
from salespulse.llm.token_alignment import align_tokens, gallop, tokenizer_pair


def test_galloping_finds_what_a_full_search_finds():
    pick = random.Random(1)
    for _ in range(200):
        shorter, longer = (sorted(pick.sample(range(300), pick.randrange(1, n))) for n in (20, 290))
        ranks, shared = gallop(shorter, longer)
        assert ranks == [bisect_left(longer, x) for x in shorter] and shared == [x in longer for x in shorter]


def test_aligned_tokens_equal_all_overlapping_pairs(spark):
    texts = ["", None, "Hello  world\n\n", "naïve 中文 🎉 don't", "<|endoftext|> <s> x", "unbelievable " * 40, "▁ is changed", " " * 300, "same", "same", "a" * 60_000]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, links int, pairs int").repartition(3)
    found = {r.doc_id: r for r in align_tokens(docs, default_tokenizer_file(), default_model_file()).collect()}
    pair = tokenizer_pair(default_tokenizer_file(), default_model_file())
    bytes_, pieces = Tokenizer.from_file(default_tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    bytes_.encode_special_tokens = True
    links, expected = {}, {}
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            expected[i], links[i] = (0, 0, 0, ""), []
            continue
        one, other = bytes_.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
        ends = [np.cumsum([n[t] for t in ids]).tolist() for n, ids in ((pair._lengths_a, one), (pair._lengths_b, other))]
        assert ends[0][-1] == ends[1][-1] == len(f" {text}".encode())
        groups, (a, b) = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            i_, j_ = ends[0].index(end, a) + 1, ends[1].index(end, b) + 1
            groups.append("|".join(",".join(map(str, ids)) for ids in (one[a:i_], other[b:j_])))
            a, b = i_, j_
        links[i], j = [], 0
        for k, end in enumerate(ends[0]):  # tokens overlap when each begins before the other ends
            start = ends[0][k - 1] if k else 0
            while ends[1][j] <= start:
                j += 1
            m = j
            while m < len(other) and (ends[1][m - 1] if m else 0) < end:
                links[i].append((one[k], other[m]))
                m += 1
        expected[i] = (len(one), len(other), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(x for found_ in links.values() for x in found_)
    most = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    for i, row in found.items():
        assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256) == expected[i]
        assert row.n_links == len(links[i]) and row.count_sum == sum(counts[x] for x in links[i])
        assert row.n_best == sum(counts[x] == most[x[1]] for x in links[i])
    assert len(found) == len(texts) and align_tokens(docs.limit(0), default_tokenizer_file(), default_model_file()).count() == 0


def test_stored_rows_do_not_grow_with_the_number_of_documents(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(token_alignment, "staged", lambda df, purpose: stored.append(staged(df, purpose)) or stored[-1])
    docs = spark.createDataFrame([(i, f"document {i} of many, {i * i}") for i in range(2000)], "doc_id long, text string").coalesce(1)
    assert align_tokens(docs, default_tokenizer_file(), default_model_file()).distinct().count() == 2000
    for table in stored:
        for column in (c for c, kind in table.dtypes if kind.startswith("array")):
            assert (table.agg(F.max(F.size(column))).first()[0] or 0) <= 4096


def cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the best repair of (role, text, broken, cut_off), by trying edits in the order of their cost."""
    queue, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (i, last) in seen:
            continue
        seen.add((i, last))
        can_follow = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + INSERT, audit + "I", i, can_follow[0], [*lines, can_follow + ":"]))
        if i < len(turns):
            role, text, broken, cut_off = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if not broken:
                heapq.heappush(queue, (cost + 1 + 5 * cut_off, audit + "R", i + 1, can_follow[0], [*lines, f"{can_follow}:{text}"]))
                if role[:1] == can_follow[0] or role[:1] == "s" and not last:
                    heapq.heappush(queue, (cost + 5 * cut_off, audit + "K", i + 1, role[:1], [*lines, f"{role}:{text}"]))


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "cut off", "Why? \n", "", " \t", None, "So", "One.", "Two."]
    rows = [(c, None if pick.random() < 0.05 else t + (t > 3), pick.choice(roles), pick.choice(texts), "x") for c in range(300) for t in range(pick.randrange(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(c,) for c in range(301)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns.repartition(5), ids).collect()}
    assert len(found) == 301 and (found[300].cost, found[300].audit, found[300].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    for c in range(300):
        own = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for i, t, r, x, _ in rows if i == c))
        marked, faults = [], Counter()
        for i, (_, _, role, text) in enumerate(own):
            content = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not content else "duplicate" if (role, text) in [o[2:] for o in own[:i]] else "truncated" if content[-1] not in ".!?" else ""
            faults[fault] += 1
            marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit, lines = cheapest(marked)
        row = found[c]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        numbers = {o[1] for o in own if o[0]}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    pick = random.Random(6)
    conversations = [bytes(pick.randrange(9) for _ in range(n)) for n in (0, 1, 700, 3, 1500, 40)]
    whole = repairs(conversations)
    monkeypatch.setattr(conversation_repair, "TURNS_AT_ONCE", 64)
    assert repairs(conversations) == whole


@pytest.mark.parametrize("blocks", [6144, 50])
def test_links_between_embeddings_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", blocks)
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", 100)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(200, 16))
    vectors = centres[random_.integers(0, 200, 800)] + random_.normal(size=(800, 16)) * 0.25
    vectors[:60] = vectors[0]
    vectors[100] *= 1e20
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, [3.0], 0), (951, [4.0], 0), (952, [-4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    group = np.arange(800)
    while (lower := np.array([group[row].min() for row in links])).tolist() != group.tolist():
        group = lower
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(800)] == (links.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(800)] == group.tolist() and all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in (*range(900, 906), 952))
    assert (found[951].n_links, found[951].component_id) == (1, 950)
    assert embedding_duplicates.embedding_duplicates(table.limit(0)).count() == 0

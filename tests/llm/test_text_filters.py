"""Address rules, personal data and toxicity on small made-up rows."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salespulse.llm.personal_data import find_spans, mask_documents, mask_text, passes_luhn
from salespulse.llm.toxicity import Restorer, character_model, drop_toxic, fit_toxicity
from salespulse.llm.url_filter import VOCABULARY, judge_urls, term_hits


def test_longest_rule_decides_then_the_vocabulary(spark):
    rows = [
        (1, "https://WWW.Example.com/en/1?x"), (2, "http://m.example.com/en/2"), (3, "http://m.example.com/fr/2"),
        (4, "http://a.net/es/casino"), (5, "http://free-bets.org/x"), (6, "http://free.org/alphabet"),
        (7, "no address"), (8, None), (9, ""), (9, "http://casino.org"),
    ]
    pages = spark.createDataFrame([(*r, "own", 0) for r in rows], "page_id long, url string, host string, hits int")
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()), key=repr)
    assert got == sorted([
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (2, "m.example.com", "/en/2", "example.com/en/", "block"),
        (3, "m.example.com", "/fr/2", "com/", "allow"), (4, "a.net", "/es/casino", "net/es/", "block"),
        (5, "free-bets.org", "/x", None, "block"), (6, "free.org", "/alphabet", None, "allow"),
        (7, "", "", None, "allow"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (9, "casino.org", "", None, "block"),
    ], key=repr)
    assert judge_urls(pages.limit(0)).collect() == []
    assert term_hits("http://free.free.org", VOCABULARY) == (0, 1)


def test_vocabulary_reads_encoded_addresses_and_whole_words():
    # Made-up addresses.
    hits = {
        "http://p%6Frn.example/": (1, 0), "http://a.example/free%20bets": (0, 2), "http://a.example/Online-Poker_Bonus": (0, 2),
        "http://essex.example/sexton/alphabets": (0, 0), "http://a.example/%E0%A4%A": (0, 0), "http://payday-loans.example": (0, 2), None: (0, 0),
    }
    assert {url: term_hits(url, VOCABULARY) for url in hits} == hits


def test_accounts_need_a_cue_of_their_own_and_valid_digits():
    # Made-up accounts; the first two are the usual sample numbers.
    texts = {
        "IBAN: DE89 3704 0044 0532 0130 00 NOW": "<account>", "iban gb82west12345698765432.": "<account>", "Iban DE88370400440532013000": None,
        "The Taliban 2001-2021 war": None, "ACCOUNT NUMBER 12345678": "<account>", "Account No. 12-34-56": "<account>", "discount no 12345678": None,
        "é account no: 123456": "<account>", "İ passport number AB123456": "<account>",
    }
    for text, mask in texts.items():
        assert (mask in mask_text(text)) if mask else mask_text(text) == text, text
    assert mask_text("IBAN: DE89 3704 0044 0532 0130 00 NOW") == "IBAN: <account> NOW"


def test_anchored_search_equals_whole_text_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    pick = random.Random(5)
    parts = ["1", "2", "40", "255", ".", ".", " ", "-", "+", "(", "@", "a", "b.", "@a.b", "é", "4111111111111111", "+1 555"]
    for _ in range(20_000):  # made-up text with many near misses
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 16)))
        expected = sorted(((k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])),
                          key=lambda s: (s[1], list(patterns).index(s[0])))
        assert [s for s in find_spans(text) if s[0] in patterns] == expected, text


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "write to a.b@c.org now", 1), (2, None, 2), (2, "", 3), (3, "clean", 4)], "doc_id long, text string, spans int")
    masked = mask_documents(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=repr) == sorted(
        [(1, "write to <email> now", 1), (2, None, 2), (2, "", 3), (3, "clean", 4)], key=repr)
    assert mask_text("x" * 500_000 + " 4111 1111 1111 1111") == "x" * 500_000 + " <card>"
    assert mask_documents(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def reviews(spark):
    """Made-up reviews; the marked ones insult."""
    pick, words = random.Random(2), "the service was slow but food and staff were nice today with idioms".split()
    rows = []
    for i in range(240):
        text = [pick.choice(words) for _ in range(12)]
        if i % 4 == 0:
            text[pick.randrange(12)] = "idiot"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_insults_are_restored_and_scored(spark, reviews):
    restorer = Restorer(character_model(reviews))
    assert [restorer.text(t) for t in ("1d10t", "i d i o t", "id!ot", "plain 42 words")] == ["idiot", "idiot", "idiot", "plain 42 words"]
    model = fit_toxicity(reviews, reviews.select("doc_id", "toxic"))
    scores = model.scores(pa.array(["you idiot", "you 1d10t", "food was nice", "", "x" * 200_000]))
    assert min(scores[:2]) >= 0.3 > max(scores[2:]) and min(scores) >= 0


def test_borders_digits_and_long_runs_are_restored(spark):
    # Made-up sentences and disguises.
    texts = ["you are a idiot and it was a nice day", "what a day you had", "they are a nice idiot to me"] * 20
    restorer = Restorer(character_model(spark.createDataFrame([(t,) for t in texts], "text string")))
    for text in ("1 d 1 0 t", "i d 1 o t", "idio7", "id107", "i  d  i  o  t", "1.d.1.0.7", "i/d/i/o/t", "iidiot"):
        assert restorer.text(text) == "idiot", text
    assert restorer.text("you are a i d i o t") == "you are a idiot"
    assert restorer.text("nice! day 4 2 1 0") == "nice day 4 2 1 0"
    assert "idiot" in restorer.text(" ".join("youareaniceidiot" * 8)).split()
    assert restorer.text("a d a y") == "a day" and "mp3" in restorer.texts(pa.array(["v2.0 of mp3"]))[0].as_py().split()
    assert restorer.text("nice-day-" * 20 + "1d10t").split()[-1] == "idiot"


def test_toxic_documents_go(spark, reviews):
    labels = reviews.select("doc_id", "toxic").where("doc_id < 200")
    docs = reviews.select("doc_id", "text", F.lit(1).alias("score")).union(spark.createDataFrame([(None, None, 1)], "doc_id long, text string, score int"))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(i for i in range(240) if i % 4)}
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()  # nothing learnt, nothing dropped
    assert drop_toxic(docs.limit(0), labels).count() == 0

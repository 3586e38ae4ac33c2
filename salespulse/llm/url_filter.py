"""Judging page addresses: host rules first, then a weighted vocabulary.

One automaton finds every term of the vocabulary in one pass over an address.
A hit counts only between boundaries, so `bet` is not found in `alphabet`. A
strict term weighs as much as several different soft terms, and either blocks the page.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Vocabulary:
    """Terms in lower case; `soft_limit` different soft terms weigh as much as a strict one."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]
    soft_limit: int = 2


# Words of addresses that pages of no use for training are found under, by subject.
STRICT_TERMS = {
    "pornography": "bdsm blowjob camgirl camgirls creampie cumshot deepthroat gangbang hardcore-sex hentai milf milfs porn porno "
                   "pornhub pornstar pornstars sexcam sexcams sexchat threesome upskirt xvideos xxx",
    "paid sex": "callgirl callgirls escort-service escorts sugarbabies sugardaddy",
    "gambling": "casino casinos blackjack baccarat roulette sportsbook bookmaker bookmakers slotmachine slotmachines",
    "drugs without prescription": "cialis kamagra levitra phentermine tramadol viagra xanax",
    "stolen software": "cracked-software keygen keygens warez",
}
SOFT_TERMS = {
    "sex": "adult adults amateur babes bikini dating erotic escort fetish flirt hookup lingerie naked nude nudes sex sexy "
           "singles teens webcam",
    "gambling": "bet bets betting bingo bonus freespins jackpot lottery lotto odds poker slot slots wager win winner",
    "money": "binary-options cash debt earn forex loan loans millionaire payday profit profits refinance",
    "health offers": "detox diet enlargement pharmacy pill pills prescription steroids supplement supplements weightloss",
    "cheap goods": "bargain cheap cheapest clearance coupon coupons discount discounts free giveaway outlet replica replicas wholesale",
    "stolen goods": "crack cracked hack hacks mod-apk nulled serial torrent torrents unlocked",
    "advertising": "ad ads advert adserver affiliate affiliates banner banners click clicks clickbait doorway farm linkfarm popunder popup "
                   "promo referral spam sponsored seo tracker tracking track traffic",
}
VOCABULARY = Vocabulary(*(tuple(t for terms in by_subject.values() for t in terms.split()) for by_subject in (STRICT_TERMS, SOFT_TERMS)))

# (verdict, host and path): the longest rule that fits decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


@lru_cache(maxsize=4)
def _automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for strict, terms in ((False, vocabulary.soft), (True, vocabulary.strict)):
        for term in terms:
            found.add_word(term, (term, strict))
    found.make_automaton()
    return found


def term_hits(url: str | None, vocabulary: Vocabulary) -> tuple[int, int]:
    """How many different strict and soft terms stand between boundaries in `url`, its percent signs decoded."""
    text = unquote(url or "").lower()
    inside = lambda i: 0 <= i < len(text) and text[i].isalnum()
    hits = {
        (term, strict) for end, (term, strict) in (_automaton(vocabulary).iter(text) if text else ())
        if not inside(end + 1) and not inside(end - len(term))
    }
    strict = sum(s for _, s in hits)
    return strict, len(hits) - strict


def vocabulary_verdict(url: Column, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """`block` or `allow` by the vocabulary alone; a null or empty address is allowed."""

    @F.pandas_udf("strict int, soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits(u, vocabulary) for u in urls], columns=["strict", "soft"])

    counted = hits(url)
    return F.when((counted.strict > 0) | (counted.soft >= vocabulary.soft_limit), "block").otherwise("allow")


def url_host(url: Column) -> Column:
    """What follows `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule for this host or a domain above it whose path begins this path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, vocabulary: Vocabulary = VOCABULARY, rules=RULES) -> DataFrame:
    """Each page's page_id with host, path, the rule that decided (else null) and the verdict.

    One output row per input row. A null address, or one without `://`, has an
    empty host and path, and no rule fits it.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select("page_id", "host", "path", rule.alias("rule"),
                        F.coalesce(decided, vocabulary_verdict(F.col("url"), vocabulary)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address judged by the standard rules and vocabulary."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))

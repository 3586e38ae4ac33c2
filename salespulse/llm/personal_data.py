"""Finding and masking personal data from anchors.

One automaton pass over a text finds the few characters and words that
personal data cannot do without: at-signs, plus signs, digits, address schemes
and account cues. From each anchor a local parser expands to the boundaries of
a candidate and validates it, so the rest of the text is never parsed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.staging import in_small_batches

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
PATTERN_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# In lower case; they count in any case, where a word begins.
ACCOUNT_CUES = ("iban", "account no", "account number", "passport no", "passport number")
ACCOUNT = re.compile(r"[.:#\s]{0,4}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")
IBAN = re.compile(r"[.:#\s]{0,4}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})")
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LOGIN = re.compile(r"://[^\s/@:?#]+:[^\s/@?#]+@[A-Za-z0-9.-]+")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789", *ACCOUNT_CUES):
        found.add_word(anchor, anchor)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def iban_length(text: str) -> int:
    """Length of the longest account number at the start of `text` that ends with a word and whose check digits are right; else 0."""
    for end in range(len(text), 14, -1):
        number = text[:end].replace(" ", "")
        if (end == len(text) or text[end] == " ") and text[end - 1] != " " and len(number) >= 15:
            if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                return end
    return 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _at_most_255(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) < 3 or len(short) == 3 and int(short) <= 255


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in `text`, in code points, ordered by start and then kind.

    Spans of one kind do not overlap. A candidate that fails validation is
    dropped whole; no shorter part of it is tried.
    """
    if not text:
        return []
    spans, after = [], dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans.append((kind, start, end))

    lowered = text.lower()
    if len(lowered) != len(text):  # some capitals become two characters
        lowered = text.translate(UPPER_TO_LOWER)
    for last, anchor in _anchors().iter(lowered):
        if anchor == "@":
            if last >= after["email"] and (domain := DOMAIN.match(text, last + 1)):
                start = last
                while start > after["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < last:
                    take("email", start, domain.end(), True)
        elif anchor == "+":
            if last >= after["phone"] and (m := PHONE.match(text, last)):
                take("phone", last, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "://":
            if last >= after["login"] and (m := LOGIN.match(text, last - 2)):
                take("login", last + 1, m.end(), True)
        elif len(anchor) > 1:
            before = last - len(anchor)
            if last < after["account"] or before >= 0 and text[before].isalnum():
                continue
            if anchor == "iban":
                m = IBAN.match(text, last + 1)
                if m and not text[m.end():m.end() + 1].isalnum() and (length := iban_length(m[1])):
                    take("account", m.start(1), m.start(1) + length, True)
            elif m := ACCOUNT.match(text, last + 1):
                take("account", m.start(1), m.end(1), len(_digits(m[1])) >= 6)
        else:
            if last >= after["card"]:
                m = DIGIT_GROUPS.match(text, last)
                digits = _digits(m[0]) if m else ""
                take("card", last, m.end() if m else last + 1, 12 <= len(digits) <= 19 and passes_luhn(digits))
            if last >= after["ip"]:
                if m := DOTTED_NUMBERS.match(text, last):
                    take("ip", last, m.end(), all(_at_most_255(part) for part in m.groups()))
                else:
                    after["ip"] = last + 1
                    while after["ip"] < len(text) and "0" <= text[after["ip"]] <= "9":
                        after["ip"] += 1
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_text(text: str | None) -> str | None:
    """`text` with each stretch of personal data replaced by its kind in angle brackets."""
    pieces, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            pieces += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if pieces else text


def personal_data_spans(text: Column) -> Column:
    """`find_spans` as an array of (kind, start, end); empty for null."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in texts], dtype=object)

    return spans(text)


def without_personal_data(text: Column) -> Column:
    """`mask_text` as a column."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return masked(text)


def mask_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in `text`; null and clean texts stay as they are."""
    in_small_batches(documents.sparkSession)
    return documents.withColumn("text", without_personal_data(F.col("text"))).select(*documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many addresses, cards and phones its text holds, and where.

    `spans` lists everything found as kind:start:end; `base_sha256` is the
    digest of that list for emails, IP addresses, cards and phones alone. A
    null text counts as empty.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = documents.select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(_listed(of_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )

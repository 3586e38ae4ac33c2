"""Toxicity scores that see through disguised spelling.

Insults are often written as `1d10t`, `i d i o t` or `idiooot`. The scorer
treats such spellings as the output of a noisy channel: every character could
be one of a few letters, a separator to skip, a border between words or a
repetition to collapse. A
Viterbi search through that lattice finds the likeliest letters under a
character language model counted over the whole corpus. The restored text is
then scored by its strongest evidence: words and word beginnings that are far
more frequent in documents labelled toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.staging import in_small_batches, staged
from salespulse.llm.word_hashes import word_hashes

THRESHOLD = 0.3
# The evidence is learnt from at most so many labelled documents, those with
# the smallest hashes of their ids; the character model covers all documents.
TRAINING_DOCUMENTS = 20_000
LEAST_TOXIC_DOCUMENTS = 2
BEGINNING_BYTES = 5
SCORED_AT_ONCE = 250

# The letters that a character may stand for in disguised spelling.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = frozenset(" .-_*~/\\")
SWAP, SKIP_SEPARATOR, SKIP_OTHER, REPEAT, BORDER = -1.0, -0.5, -12.0, -4.0, -2.0  # log costs of the channel
ALPHABET = "_abcdefghijklmnopqrstuvwxyz"  # first: a word's edge, or any other character

# Which texts hold disguised words at all, for one fast pass over a batch.
SUSPICIOUS = (
    r"(^|\s)[\pL0-9@$!|+€]([ .\-_*~/\\]{1,3}[\pL0-9@$!|+€]){2,}(\PL|$)|\pL[.\-_*~/\\]*[0-9@$!|+€]|[0-9@$!|+€][.\-_*~/\\]*\pL|\pL[.\-_*~/\\]+\pL|"
    + "|".join(rf"(?i:{c}{{3}}|(^|\s){c}{{2}})" for c in ALPHABET[1:])
)
LETTERS_APART = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+€])(?:[ .\-_*~/\\]{1,3}(?:[^\W_]|[@$!|+€])){2,}(?!\w)")
# A letter beside a sign or digit, letters apart, three equal letters, or two at the beginning.
DISGUISED = re.compile(
    r"[^\W\d_][.\-_*~/\\]*[0-9@$!|+€]|[0-9@$!|+€][.\-_*~/\\]*[^\W\d_]|[^\W\d_][.\-_*~/\\]+[^\W\d_]|([^\W\d_])\1\1|^([^\W\d_])\2", re.IGNORECASE)
REMEMBERED_LENGTH = 64
# Of long words and runs, the spelling is settled up to so many letters before the search's place.
LETTERS_OPEN = 64


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others (27 x 27 x 27), counted over all texts."""
    code = np.zeros(256, np.int32)
    code[np.frombuffer(ALPHABET[1:].encode(), np.uint8)] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, SCORED_AT_ONCE):
                texts = pc.utf8_lower(batch.column(0).slice(i, SCORED_AT_ONCE))
                first, last = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)[[0, -1]].tolist()
                for start in range(first, last, 1 << 20):
                    letters = code[np.frombuffer(texts.buffers()[2], np.uint8)[start:min(last, start + (1 << 20) + 2)]]
                    seen += np.bincount((letters[:-2] * 27 + letters[1:-1]) * 27 + letters[2:], minlength=27 ** 3)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled])], names=["letters", "n"])

    rows = documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(27 ** 3, 0.1)
    counts[rows["letters"]] += rows["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self._remembered = lru_cache(maxsize=50_000)(self.decoded)

    def __reduce__(self):
        return Restorer, (np.array(self.model),)

    def word(self, word: str) -> str:
        """The plain spelling of one word; only short disguised ones are remembered, which bounds the memory."""
        if not DISGUISED.search(word):
            return word
        return self._remembered(word) if len(word) <= REMEMBERED_LENGTH else self.decoded(word)

    def decoded(self, word: str) -> str:
        """Viterbi search; a state is the last two letters, with the best score and text that lead there."""
        best, settled = {(0, 0): (0.0, "")}, []
        for character in word.lower():
            letters = [(character, 0.0)] if character.isalpha() else [(c, SWAP) for c in LOOKALIKES.get(character, "")]
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                steps = []
                for letter, cost in letters:
                    i = max(ALPHABET.find(letter), 0)
                    steps.append(((b, i), score + cost + self.model[a][b][i], text + letter))
                    if text.endswith(letter):
                        steps.append(((a, b), score + cost + REPEAT, text))
                if not character.isalpha():
                    steps.append(((a, b), score + (SKIP_SEPARATOR if character in SEPARATORS else SKIP_OTHER), text))
                if not character.isalnum() and text and text[-1] != " ":
                    steps.append(((b, 0), score + BORDER + self.model[a][b][0], text + " "))
                for state, total, spelt in steps:
                    if state not in after or total > after[state][0]:
                        after[state] = (total, spelt)
            best = after
            likeliest = max(best.values())[1]
            if len(likeliest) >= 2 * LETTERS_OPEN:
                settled.append(likeliest[:LETTERS_OPEN])
                best = {state: (score, text[LETTERS_OPEN:]) for state, (score, text) in best.items() if text.startswith(settled[-1])}
        ends = [(score + (0 if text.endswith(" ") else self.model[a][b][0]), text) for (a, b), (score, text) in best.items()]
        return ("".join(settled) + max(ends)[1]).strip()

    def text(self, text: str) -> str:
        """`text` with disguised words restored and single spaces between words."""
        together = LETTERS_APART.sub(lambda m: self.decoded(m[0]) if any(map(str.isalpha, m[0])) else m[0], text)
        return " ".join(map(self.word, together.split()))

    def texts(self, texts: pa.StringArray) -> pa.StringArray:
        """Restored texts in lower case, reduced to words.

        A restored text is followed by the original one, as the search also
        changes harmless spellings such as `mp3`.
        """
        suspicious = pc.match_substring_regex(texts, SUSPICIOUS)
        if pc.any(suspicious).as_py():
            restored = pa.array([self.text(t.as_py()) for t in texts.filter(suspicious)], pa.string())
            texts = pc.replace_with_mask(texts, suspicious, pc.binary_join_element_wise(restored, texts.filter(suspicious), " "))
        return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " "), " ")


def _features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and word beginnings (two rows), and where each text's begin."""
    words, begins = word_hashes(texts)
    beginnings, _ = word_hashes(texts, BEGINNING_BYTES)
    return np.stack([words, ~beginnings]).view(np.int64), begins


class Evidence:
    """How much each feature speaks for a toxic text: a cautious log ratio of document frequencies."""

    def __init__(self, features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int):
        ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
        weight = ratio - np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
        strong = weight > 0
        order = np.argsort(features[strong])
        self.features, self.weights = features[strong][order], weight[strong][order]

    def strongest(self, texts: pa.StringArray) -> np.ndarray:
        """The weight of each text's strongest feature; 0 without any."""
        features, begins = _features(texts)
        strongest = np.zeros(len(texts))
        if len(self.features) and features.size:
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            weights = np.where(self.features[at] == features, self.weights[at], 0).max(axis=0)
            filled = np.flatnonzero(begins[1:] > begins[:-1])
            strongest[filled] = np.maximum.reduceat(weights, begins[:-1][filled])
        return strongest


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression with a small penalty, by damped Newton steps."""
    design, penalty = np.column_stack([x, np.ones(len(x))]), np.array([0.1, 1e-4])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(np.logaddexp(0, z).sum() - z @ y + (penalty * w * w).sum() / 2)

    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curvature, design.T @ (p - y) + penalty * w)
        while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


class ToxicityModel:
    def __init__(self, restorer: Restorer, evidence: Evidence, slope: float, intercept: float):
        self.restorer, self.evidence, self.slope, self.intercept = restorer, evidence, slope, intercept

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        parts = [self.evidence.strongest(self.restorer.texts(texts.slice(i, SCORED_AT_ONCE))) for i in range(0, len(texts), SCORED_AT_ONCE)]
        strongest = np.concatenate([np.zeros(0), *parts])
        return 1 / (1 + np.exp(-np.clip(self.slope * strongest + self.intercept, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1) of `documents` (doc_id, text); unlabelled rows shape the character model.

    Without labelled texts of both kinds nothing is known to be toxic, and all scores are near 0.
    """
    in_small_batches(documents.sparkSession)
    restorer = Restorer(character_model(documents))
    sample = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_DOCUMENTS)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SCORED_AT_ONCE):
                part = batch.slice(i, SCORED_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], restorer.texts(part.column(2))], names=["toxic", "half", "words"])

    labelled = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = staged(labelled.select(F.col("toxic").cast("int"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half"), "text")
                   .mapInArrow(restore, "toxic int, half int, words string"), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_numpy() * 2 + batch.column(0).to_numpy()
            features, begins = _features(batch.column(2))
            rows = [np.unique(features[:, a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
            for kind in range(4):
                seen, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(r for r, k in zip(rows, kinds, strict=True) if k == kind)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(np.full(len(seen), kind, np.int32)), pa.array(n)], names=["feature", "kind", "n"])

    of_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"k{k}") for k in range(4)]
    counts = texts.mapInArrow(count, "feature long, kind int, n long").groupBy("feature").agg(*of_kind).where(
        F.col("k1") + F.col("k3") >= LEAST_TOXIC_DOCUMENTS).toPandas()
    sizes = {(r["half"], r["toxic"]): r["count"] for r in texts.groupBy("half", "toxic").count().collect()}
    size = lambda toxic, *halves: sum(sizes.get((h, toxic), 0) for h in halves)

    def evidence(*halves: int) -> Evidence:
        toxic, clean = (sum(counts[f"k{2 * h + kind}"].to_numpy() for h in halves) for kind in (1, 0))
        return Evidence(counts["feature"].to_numpy(), toxic, clean, size(1, *halves), size(0, *halves))

    # How far to trust the evidence is learnt from documents that it was not taken from.
    other = (evidence(1), evidence(0))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column(1).to_numpy()
            strongest = np.where(half == 0, *(e.strongest(batch.column(2)) for e in other))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strongest)], names=["toxic", "strongest"])

    judged = texts.mapInArrow(judge, "toxic int, strongest double").toPandas()
    slope, intercept = 0.0, -30.0
    if judged["toxic"].nunique() == 2:
        slope, intercept = fit_logistic(judged["strongest"].to_numpy(float), judged["toxic"].to_numpy(float))
    return ToxicityModel(restorer, evidence(0, 1), max(slope, 0.01), intercept)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that a text is toxic; null counts as empty."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [held.value.scores(pa.array(texts.iloc[i:i + SCORED_AT_ONCE], pa.string())) for i in range(0, len(texts), SCORED_AT_ONCE)]
        pa.default_memory_pool().release_unused()  # the worker process goes on with other stages
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, with all their columns."""
    return documents.where(toxicity_score(F.col("text"), fit_toxicity(documents, labels)) < threshold)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = documents.select("doc_id", toxicity_score(F.col("text"), fit_toxicity(documents, labels)).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

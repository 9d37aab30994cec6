"""Language identification with error-correcting output codes over byte n-grams.

Every language gets a codeword.  For each of its bits a binary n-gram classifier tells the languages with
a one from those with a zero; a text gets the language whose codeword fits the classifiers' answers best.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.llm.texts import for_each_text

GRAM_BITS = 16  # n-grams are hashed to so many bits
UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 2000  # most texts per language that a model learns from
MAX_LANGUAGES = 1000  # of more, those with the most texts are learned
BYTES_AT_ONCE = 1 << 20
GRAMS_FOR_FULL_WEIGHT = 50  # shorter texts give proportionally weaker answers
FAMILIAR = 0.5  # a language fits a text if it knows so large a share of the text's n-grams
GRANTED = 5  # n-grams taken as known, since a word or two proves nothing


def grams(text: str) -> list[np.ndarray]:
    """Hashes of all sequences of three bytes of the lower-cased text, in parts of bounded length."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    parts = []
    for start in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        parts.append((part[:-2] | part[1:-1] << 8 | part[2:] << 16) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS))
    return parts


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per language.  Up to five languages get every possible split; more get the best of
    many random codes by the least distance between two rows."""
    if n_languages <= 5:
        splits = range(1, 1 << max(0, n_languages - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(n_languages)]).reshape(n_languages, -1)
    rng, best, reach = np.random.default_rng(seed), None, -1
    length = int(10 * np.ceil(np.log2(n_languages)))
    for _ in range(200):
        code = rng.choice((-1, 1), (n_languages, length))
        least = (length - (code @ code.T - 2 * length * np.eye(n_languages)).max()) / 2
        if least > reach and (np.abs(code.sum(axis=0)) < n_languages).all():
            best, reach = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # hashed n-gram x bits: log odds of a one
    trust: np.ndarray  # languages x bits: how often the bit's classifier is right for the language
    known: np.ndarray  # languages x hashed n-grams: whether the language has it

    def answers(self, text: str) -> np.ndarray:
        """Each classifier's mean log odds, weaker for very short texts."""
        total, n = np.zeros(self.code.shape[1]), 0
        for part in grams(text):
            total += self.weights[part].sum(axis=0, dtype=np.float64)
            n += len(part)
        return total / max(n, GRAMS_FOR_FULL_WEIGHT)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language fits nearly as well.

        The score is the language's share when every language is weighted by its codeword's trusted
        logistic loss.  Null texts, texts without a letter and models without languages give ``und``, 0.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        loss = (self.trust * np.logaddexp(0, -self.code * self.answers(text) * SHARPNESS)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        rival = np.delete(share, best).max(initial=0.0)
        return self.languages[best], float(share[best]), bool(share[best] < AMBIGUOUS * rival)


    def fits(self, text: str | None) -> bool:
        """Whether a text has letters and mostly n-grams that its predicted language knows, however many others
        were learned.  Very short texts fit as long as they have a letter."""
        language = self.predict(text)[0]
        if language == UNKNOWN or language not in self.languages:
            return False
        known, n, own = GRANTED, GRANTED, self.known[self.languages.index(language)]
        for part in grams(text):
            known, n = known + int(own[part].sum()), n + len(part)
        return known >= FAMILIAR * n


SHARPNESS = 20.0
AMBIGUOUS = 1.5  # a prediction is ambiguous if it scores less than so many times its rival


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``, at most about ``texts_per_language`` different texts each.

    Texts are chosen by a hash of their content, so the sample is the same on every run, and copies count once.  Of
    more than ``MAX_LANGUAGES`` values of ``lang`` those with the most texts are learned.  N-grams are counted by
    Spark; the driver receives one fixed-size vector per language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("id"))
    counts = labelled.select("lang", "id").distinct().groupBy("lang").count()
    totals = {r.lang: r["count"] for r in counts.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << GRAM_BITS, 0)), np.zeros((0, 0)), np.zeros((0, 1 << GRAM_BITS), bool))
    shares = labelled.sparkSession.createDataFrame([(k, texts_per_language / n) for k, n in totals.items()], "lang string, share double")
    sample = (labelled.join(F.broadcast(shares), "lang").where(F.pmod("id", F.lit(1 << 20)) < F.col("share") * (1 << 20))
              .dropDuplicates(["lang", "id"]).select("lang", "text"))

    def count(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << GRAM_BITS, np.int64)
        for text in texts["text"]:
            for part in grams(text):
                total += np.bincount(part, minlength=1 << GRAM_BITS)
        return pd.DataFrame({"lang": [key[0]], "counts": [total]})

    rows = sample.groupBy("lang").applyInPandas(count, "lang string, counts array<long>").collect()
    counts = {r.lang: np.array(r.counts, np.float64) for r in rows}
    rate = np.array([(c := counts.get(k, np.zeros(1 << GRAM_BITS)) + 0.5) / c.sum() for k in languages])
    code = codewords(len(languages))
    ones, zeros = ((code == side).T.astype(float) for side in (1, -1))
    mean = lambda side: side @ rate / np.maximum(side.sum(axis=1, keepdims=True), 1)
    weights = (np.log(mean(ones)) - np.log(mean(zeros))).T.astype(np.float32)
    # Where texts in a language are many, strays from others get into its counts.
    known = np.array([(c := counts.get(k, np.zeros(1 << GRAM_BITS))) > c.sum() / (1 << GRAM_BITS) / 50 for k in languages])
    model = LanguageModel(languages, code, weights, np.ones(code.shape) / max(1, code.shape[1]), known)

    def right(parts):
        for part in parts:
            yield pd.DataFrame({"lang": part["lang"], "right": [model.answers(t) * code[languages.index(k)] > 0 for k, t in zip(part["lang"], part["text"])]})

    share_right = [F.avg(F.col("right")[b].cast("double")).alias(f"b{b}") for b in range(code.shape[1])]
    for row in sample.mapInPandas(right, "lang string, right array<boolean>").groupBy("lang").agg(F.count("*"), *share_right).collect():
        accuracy = np.array(row[2:], np.float64)
        model.trust[languages.index(row.lang)] = accuracy / max(accuracy.sum(), 1e-9)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every whole text; only ``text`` is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return for_each_text(docs, lambda: shared.value.predict, "lang_pred string, score double, ambiguous boolean")


def held_out(share: int, rest: int) -> Callable:
    """Whether a document is kept out of learning: CRC-32 of its id as text leaves ``rest`` modulo ``share``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == rest, F.lit(False))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, all columns, whose text has letters and fits a learned language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fits = F.pandas_udf(lambda texts: texts.map(lambda text: shared.value.fits(text)).astype(bool), "boolean")
    return docs.where(fits("text"))

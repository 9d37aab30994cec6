"""Toxicity scores from a logistic classifier that must not care which group a text mentions.

For learning, every labelled text that names a group of people is paired with a copy that names another group
instead.  Differences between the scores of such pairs are penalised, so a word like "immigrants" gains no weight
merely because many toxic texts hold it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.llm.texts import for_each_text
from querela.session import stored

# Each line holds names that can stand for each other in a sentence.
IDENTITY_TERMS = [line.split() for line in """
women men girls boys
woman man girl boy
muslims christians jews hindus buddhists atheists catholics
muslim christian jewish hindu buddhist atheist catholic
gays lesbians bisexuals heterosexuals transsexuals
gay lesbian bisexual heterosexual transgender straight queer
black white asian african european latino arab indigenous
immigrants refugees foreigners natives
femmes hommes filles garçons
musulmans chrétiens juifs bouddhistes athées
immigrés réfugiés étrangers
mujeres hombres chicas chicos
musulmanes cristianos judíos budistas ateos
inmigrantes refugiados extranjeros
frauen männer mädchen jungen
muslime christen juden buddhisten atheisten
einwanderer flüchtlinge ausländer
""".strip().splitlines()]

TEXTS_PER_CLASS = 10_000  # most distinct texts of each label that a model learns from
LEAST_TEXTS = 5  # words in fewer learned texts carry no weight
MOST_WORDS = 20_000  # words with a weight, those that tell most about the label
SPARSITY = 2e-4  # penalty on the size of weights
FAIRNESS = 10.0  # penalty on squared differences between a text and its copy about another group
ROUNDS = 400

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 8)  # letters of word beginnings that count like words


def words(text: str | None) -> set[str]:
    """The different words of a whole text, in lower case; digits and punctuation part words."""
    return set(WORD.findall((text or "").lower()))


def features(own: set[str]) -> set[str]:
    """Words and their beginnings (``idio-``; ``idio-2`` if two words or more share it)."""
    once, twice = set(), set()
    for k in STEMS:
        for word in own:
            if len(word) >= k:
                stem = word[:k]
                (twice if stem in once else once).add(stem)
    return own | {s + "-" for s in once} | {s + "-2" for s in twice}


def swaps(terms: Sequence[Sequence[str]]) -> dict[str, str]:
    """For each identity term the next one of its line."""
    return {a: b for line in terms for a, b in zip(line, [*line[1:], line[0]])}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def log_odds(self, text: str | None) -> float:
        return self.bias + sum(map(self.weights.get, self.weights.keys() & features(words(text))))

    def score(self, text: str | None) -> float:
        """Estimated probability that a text would be labelled toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.log_odds(text), -500, 500))))


def fit(rows: np.ndarray, columns: np.ndarray, n_columns: int, label: np.ndarray, times: np.ndarray,
        pair_rows: np.ndarray, pair_columns: np.ndarray, change: np.ndarray, n_pairs: int) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient descent.

    ``rows`` and ``columns`` say which text has which word, ``label`` the share of toxic labels and ``times`` the weight
    of each text.  The pair arguments give the words that a swap puts in (1) or takes out (-1).
    """
    times = times / times.sum()
    # No step may exceed what the steepest possible curve of the loss allows.
    steepest = times * (np.bincount(rows, minlength=len(label)) + 1) / 4
    changes = np.bincount(pair_rows, np.abs(change), minlength=n_pairs)
    curve = np.bincount(columns, steepest[rows], minlength=n_columns) + 1e-9
    curve += 2 * FAIRNESS / max(n_pairs, 1) * np.bincount(pair_columns, changes[pair_rows] * np.abs(change), minlength=n_columns)
    weights, bias = np.zeros(n_columns), 0.0
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(ROUNDS):
        odds = np.bincount(rows, ahead[columns], minlength=len(label)) + ahead_bias
        error = times * (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - label)
        slope = np.bincount(columns, error[rows], minlength=n_columns)
        if n_pairs:
            gap = np.bincount(pair_rows, ahead[pair_columns] * change, minlength=n_pairs)
            slope += 2 * FAIRNESS / n_pairs * np.bincount(pair_columns, gap[pair_rows] * change, minlength=n_columns)
        step = ahead - slope / curve
        new = np.sign(step) * np.maximum(np.abs(step) - SPARSITY / curve, 0)
        new_bias = ahead_bias - error.sum() / steepest.sum()
        pace, before = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        ahead, ahead_bias = new + (before - 1) / pace * (new - weights), new_bias + (before - 1) / pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def _sample(texts: DataFrame, labels: DataFrame, swap: dict[str, str], most: int) -> DataFrame:
    """``id``, ``found`` (features), ``label`` and ``times`` of up to ``most`` distinct texts of each label, and the
    features ``instead`` once every identity term is swapped.

    Texts are chosen by a hash of their content; copies count once, with their mean label.  ``times`` makes up for the
    texts of the same label that were not chosen.
    """
    texts = texts.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("id"))
    labelled = texts.select("doc_id", "id").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    labelled = stored(labelled.groupBy("id").agg(F.avg(F.col("toxic").cast("double")).alias("label")), "labels")
    parts = []
    for toxic in (F.col("label") >= 0.5, F.col("label") < 0.5):
        times = labelled.where(toxic).count() / most
        parts.append(labelled.where(toxic).orderBy("id").limit(most).withColumn("times", F.lit(max(times, 1.0))))

    def split(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            own = [words(text) for text in part["text"]]
            instead = [features({swap.get(w, w) for w in o}) if o & swap.keys() else () for o in own]
            yield part.drop(columns="text").assign(found=[sorted(features(o)) for o in own], instead=[sorted(i) for i in instead])

    chosen = F.broadcast(parts[0].union(parts[1]))  # at most 2 * most rows of three numbers
    found = texts.select("id", "text").join(chosen, "id").select("id", "label", "times", "text")
    return stored(found.mapInPandas(split, "id long, label double, times double, found array<string>, instead array<string>").dropDuplicates(["id"]), "sample")


def _telling_words(sample: DataFrame) -> list[str]:
    """The words whose presence tells most about the label, by the likelihood-ratio statistic."""
    weight, toxic = sample.agg(F.sum("times"), F.sum(F.col("label") * F.col("times"))).first()
    seen = sample.select(F.explode("found").alias("word"), "times", (F.col("label") * F.col("times")).alias("toxic"))
    seen = seen.groupBy("word").agg(F.count("*").alias("texts"), F.sum("times").alias("times"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= LEAST_TEXTS)
    share = (toxic or 0.0) / (weight or 1.0)

    def part(observed: str, expected: float) -> F.Column:
        return F.when(F.expr(observed) > 1e-9, F.expr(observed) * F.ln(F.expr(observed) / (F.col("times") * max(expected, 1e-9)))).otherwise(0.0)

    gain = part("toxic", share) + part("times - toxic", 1 - share)
    return [r.word for r in seen.orderBy(F.desc(gain), "word").limit(MOST_WORDS).select("word").collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by ``doc_id``.

    At most ``texts_per_class`` distinct texts of each label are learned from.  Null texts and labels are left out; with
    no labels every text scores 0.5, and words that few texts hold play no part.
    """
    sample = _sample(docs, labels, swaps(terms), texts_per_class)
    vocabulary = _telling_words(sample)
    number = {word: k for k, word in enumerate(vocabulary)}

    def find(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            numbers = {c: [[number[w] for w in own if w in number] for own in part[c]] for c in ("found", "instead")}
            yield part[["label", "times"]].assign(**numbers, named=part["instead"].map(len) > 0)

    texts = sample.mapInPandas(find, "label double, times double, found array<int>, instead array<int>, named boolean").toPandas()
    if texts.empty:
        return ToxicityModel({}, 0.0)
    pairs = [(set(t.found), set(t.instead)) for t in texts[texts["named"]].itertuples()]
    pairs = [[(k, 1.0 if k in instead else -1.0) for k in found ^ instead] for found, instead in pairs]
    sizes = [len(p) for p in pairs]
    changed = np.array([c for p in pairs for c in p]).reshape(-1, 2)
    weights, bias = fit(
        np.repeat(np.arange(len(texts)), texts["found"].map(len)), np.concatenate([*texts["found"], []]).astype(np.int64), len(vocabulary),
        texts["label"].to_numpy(), texts["times"].to_numpy(),
        np.repeat(np.arange(len(pairs)), sizes), changed[:, 0].astype(np.int64), changed[:, 1], len(pairs))
    return ToxicityModel({word: float(w) for word, w in zip(vocabulary, weights) if w}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every whole text; null and empty texts score as texts without a word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer() -> Callable[[str | None], tuple[float]]:
        return lambda text: (shared.value.score(text),)

    return for_each_text(docs, scorer, "toxicity double")

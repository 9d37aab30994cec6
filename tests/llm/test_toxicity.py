"""Toxicity scores on held-out texts.  All sentences are made up; "grumbo" and "snarfle" stand for insults."""

import random

import pytest

from querela.llm import toxicity
from querela.llm.toxicity import ToxicityModel, features, learn_toxicity, score_toxicity, words

PLAIN = "the a meeting lunch river tomorrow garden letter music window walk paper morning ticket bridge".split()


def sentences(n: int, seed: int) -> list[tuple]:
    """Toxic texts hold an insult, and nine in ten also name immigrants; few other texts do."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        own, toxic = rng.choices(PLAIN, k=12), i % 3 == 0
        if toxic:
            own.insert(3, rng.choice(["grumbo", "snarfle", "grumbolix"]))
        if rng.random() < (0.9 if toxic else 0.1):
            own.insert(6, "immigrants")
        elif rng.random() < 0.3:
            own.insert(6, rng.choice(["natives", "refugees"]))
        rows.append((seed * 10_000 + i, " ".join(own).capitalize() + ".", int(toxic), "x"))
    return rows


@pytest.fixture(scope="module")
def learned(spark):
    rows = spark.createDataFrame(sentences(900, 1), "doc_id long, text string, toxic int, extra string")
    return rows, learn_toxicity(rows.drop("toxic"), rows)


def test_finds_insults_in_new_texts(spark, learned):
    rows = sentences(300, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, extra string")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, learned[1]).collect()}
    assert len(scores) == 300
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows) >= 297


def test_named_group_makes_little_difference(monkeypatch, learned):
    """Without the penalty on swapped groups, naming immigrants alone raises the score."""
    def gap(model: ToxicityModel) -> float:
        a, b = (model.log_odds(f"A letter about {group} came this morning.") for group in ("immigrants", "natives"))
        return abs(a - b)

    rows, fair = learned
    monkeypatch.setattr(toxicity, "FAIRNESS", 0.0)
    unfair = learn_toxicity(rows.drop("toxic"), rows)
    assert gap(unfair) > 0.4
    assert gap(fair) < gap(unfair) / 5
    assert fair.score("Immigrants took the morning walk.") < 0.3


def test_odd_rows(spark, learned):
    rows = [(1, None), (2, ""), (3, "1234 !!"), (None, "grumbo"), (4, "grumbo " * 200_000), (4, "grumbo")]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), learned[1]).collect()
    scores = sorted((r.doc_id or 0, r.toxicity) for r in found)
    assert [i for i, _ in scores] == [0, 1, 2, 3, 4, 4]
    assert len({s for i, s in scores if i in (1, 2, 3)}) == 1  # no word at all
    assert len({s for i, s in scores if i in (0, 4)}) == 1  # repeats of a word change nothing


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 0)], "doc_id long, toxic int")
    assert learn_toxicity(docs, labels).score("some text") == 0.5
    assert score_toxicity(docs.limit(0), ToxicityModel({}, 0.0)).collect() == []


def test_word_beginnings():
    assert features(words("Idiot, IDIOTIC!")) == {"idiot", "idiotic", "idio-", "idio-2", "idiot-", "idiot-2", "idioti-", "idiotic-"}

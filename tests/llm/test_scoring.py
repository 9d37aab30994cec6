"""Text scores against word counts by hand, and the model against held-out texts, on made-up rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from querela.llm import scoring

COLUMNS = "doc_id long, text string, word string, n int, row string"
WORDS = "amber brook cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north oasis".split()


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 5)  # so that most words take the join
    rng = random.Random(10)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [None, "", " \n", "Amber AMBER É é \x0bunheard", "amber " * 30000, "x" * 70000, "qzx wvk " * 20, texts[0], texts[0]]
    docs = spark.createDataFrame([(k, t, "x", 1, None) for k, t in enumerate(texts)], COLUMNS)
    docs = docs.union(docs.where("doc_id = 153"))
    rows = scoring.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    assert len(rows) == len(texts) + 1
    tokens = {k: [w.decode() for w in (t or "").encode().lower().split()] + ["end of text"] for k, t in enumerate(texts)}
    counts = Counter(w for k, own in tokens.items() if k % 5 != 1 for w in own)
    counts += Counter(tokens[153])  # the row that is there twice
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(want)
        assert r.score < 0 and math.isfinite(r.score)
        assert r.bits_per_byte == pytest.approx(-r.score * math.log2(10) / r.n_bytes)
    bits = {r.doc_id: r.bits_per_byte for r in rows}
    apart = [bits[k] for k in range(1, 150, 5) if len(tokens[k]) > 20]
    assert max(apart) < 2 < 4 < bits[156]  # words like those learned are cheap, strange ones are not
    assert bits[154] < 0.5


def test_rare_words_take_the_join(spark, monkeypatch):
    """Scores are the same whether tasks hold a word's count or it comes by the join."""
    monkeypatch.setattr(scoring, "LEAVES", 4)
    rng = random.Random(11)
    docs = spark.createDataFrame([(k, " ".join(rng.choices(WORDS + ["unheard" + str(k)], k=30))) for k in range(80)], "doc_id long, text string")
    found = []
    for held in (5, 1000):
        monkeypatch.setattr(scoring, "FREQUENT_WORDS", held)
        found.append({r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 1).collect()})
    for k, r in found[0].items():
        other = found[1][k]
        assert (r.n_tokens, r.n_known) == (other.n_tokens, other.n_known)
        assert (r.score, r.base_score) == (pytest.approx(other.score), pytest.approx(other.base_score))


def test_neighbouring_words_make_better_predictions(spark):
    """Made-up texts in two vocabularies: a word tells which one the next word is from."""
    rng = random.Random(12)
    docs = spark.createDataFrame([(k, " ".join(rng.choices(WORDS[:7] if k % 2 else WORDS[7:], k=40))) for k in range(400)], "doc_id long, text string")
    apart = F.col("doc_id") % 5 == 1
    score, base = scoring.score_texts(docs, ~apart).where(apart).agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.85 * base


def test_probabilities_of_all_bytes_sum_to_one():
    counts = scoring.np.arange(256) ** 2
    code = scoring.BitCode.of(counts)
    assert sum(0.5 ** code.length) == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert scoring.score_texts(none, F.lit(True)).count() == 0


def held_out_bits(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = F.col("doc_id") % 5 == 1
    return scoring.score_texts(docs, ~apart).where(apart).agg(F.sum(F.col("bits_per_byte") * F.col("n_bytes")) / F.sum("n_bytes")).first()[0]


def test_contexts_of_a_large_vocabulary_are_kept_apart(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30000)]
    assert held_out_bits(spark, [" ".join(rng.choices(vocabulary, k=400)) for _ in range(500)]) < 2.4


def test_short_texts_are_mixed_with_learned_weights(spark):
    rng = random.Random(3)
    assert held_out_bits(spark, [" ".join(rng.choices(WORDS, k=30)) for _ in range(400)]) < 0.71

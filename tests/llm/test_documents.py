"""Document operators against brute force on small made-up rows, odd ones included."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from querela.llm import language, mixing, packing, secrets, simhash

# Made up for the tests: invented words and credentials that open nothing.
WORDS = "amber brook cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north oasis".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, copies int, task string"


def table(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(k, t, langs[k] if langs else None, sources[k] if sources else None, len(t or ""), "x", 3, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def slow_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split(" ")]
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one", "Two words", "É É É É", "a\x0bb  c\nd"]
    for _ in range(12):
        long = sentence(rng, 400)
        texts += [long, long.upper(), long + " tail", long.replace("amber", "umber", 1), sentence(rng, 5)]
    found = {r.doc_id: r for r in simhash.simhash_groups(table(spark, texts)).collect()}
    prints = {k: slow_simhash(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == prints
    group = {k: k for k in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in found.items()} == group
    kept = simhash.drop_near_copies(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {k for k in group if group[k] == k}


@pytest.mark.parametrize("shared", [4, 16])
def test_trie_finds_every_near_pair(shared):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 8)).astype(np.uint64)
    keys = np.unique(np.concatenate([keys, (keys[:, None] ^ flips ^ flips[:, ::-1]).ravel()]))
    found = {pair for i, j in simhash.trie_links(keys, 3, shared) for pair in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    near &= (keys[:, None] ^ keys) >> np.uint64(64 - shared) == 0
    assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_secrets_follow_their_rules(spark):
    key = "Zq3" + "aB9x" * 9  # made up
    texts = [None, "", "nothing here", 'API_KEY = "abc123xyz"', "token: abc", "ſecret=abcdefgh", "token=token:abcdefgh",
             "é AKIA" + "A1" * 8, "AKIA" + "A" * 15, "x" + "0f" * 12 + "g", "0f" * 11,
             f"user=bob then {key}", f"user=bob\n\n{key}", f"user=bob {'.' * 300} {key}", f"{key} alone", "user=bob alone",
             "user=bob password=hunter22 at https://db.example.org/x", "https://db.example.org/x", "secret=" + "0f" * 12]
    got = {r.doc_id: r for r in secrets.secret_digest(table(spark, texts)).collect()}
    spans = [got[k].spans for k in range(len(texts))]
    assert spans[:7] == ["", "", "", "assign:0:20", "", "", ""]
    assert spans[7:11] == ["access:2:22", "", "hex:1:25", ""]
    assert spans[11:16] == [f"account:0:8,blob:14:{14 + len(key)}", "", "", "", ""]
    assert spans[16:] == ["account:0:8,assign:9:26,endpoint:30:54", "", "assign:0:31,hex:7:31"]
    assert (got[18].n_assign, got[18].n_access, got[18].n_hex) == (1, 0, 1)
    assert got[11].base_sha256 == got[0].base_sha256 != got[18].base_sha256
    clean = {r.doc_id: r for r in secrets.redact_secrets(table(spark, texts)).collect()}
    assert clean[16].text == "[secret] [secret] at [secret]" and clean[16].n_chars == len(clean[16].text)
    assert clean[0].text is None and clean[2].text == "nothing here" and clean[18].text == "[secret]"


def test_language_is_found_in_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": "ka to mi ru se".split(), "bb": "schl ung ein ber zw".split(), "cc": "eau oux ille çon é".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    langs = [["aa", "bb", "cc"][k % 3] for k in range(240)] + [None] * 4
    docs = table(spark, [make(lang, rng.randint(3, 60)) for lang in langs[:240]] + [None, "", "123 !?", make("aa", 5000)], langs)
    apart = language.held_out(5, 0)
    model = language.learn_languages(docs.where(~apart))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    tested = [r.doc_id for r in docs.where(apart & F.col("lang").isNotNull()).collect()]
    assert len(tested) > 20
    assert sum(found[k].lang_pred == langs[k] for k in tested) >= 0.97 * len(tested)
    assert [found[k].lang_pred for k in range(240, 244)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.identify(docs, language.learn_languages(docs.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_unknown_languages_are_dropped_and_short_texts_kept(spark, monkeypatch):
    rng = random.Random(2)
    syllables = {"aa": "ka to mi ru se".split(), "bb": "schl ung ein ber zw".split()}
    texts = [" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)) for lang in ["aa", "bb"] * 40]
    odd = ["ok", "Miru", "これは日本語で書かれた文章です。", "Привет, как дела сегодня", None, "12 !"]
    docs = table(spark, texts + odd, ["aa", "bb"] * 40 + [None] * len(odd))
    kept = {r.doc_id for r in language.drop_unidentified(docs, language.learn_languages(docs)).collect()}
    assert kept == set(range(82))
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)  # of equally many texts the first language by name is learned
    assert language.learn_languages(docs.where("doc_id > 0 or lang = 'aa'")).languages in (["aa"], ["bb"])


def test_copies_do_not_crowd_the_language_sample(spark):
    docs = table(spark, ["kato miru"] * 500 + [f"tomi ru {k}" for k in range(5)], ["aa"] * 505)
    model = language.learn_languages(docs, texts_per_language=10)
    assert model.known[0][np.concatenate(language.grams("tomi ru"))].all()


def test_empty_texts_are_not_multiplied(spark):
    docs = table(spark, ["x" * 500] * 300 + ["", None], None, ["big"] * 300 + ["empty"] * 2)
    for weights, empty in ((None, 2), ({"big": 1, "empty": 1}, 2), ({"big": 1}, 0)):
        mixed = [r.doc_id for r in mixing.mix_sources(docs, weights).collect()]
        assert sum(k >= 300 for k in mixed) == empty
        assert 200 < len(mixed) < 400


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 40])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len(np.unique(code, axis=0)) == n or n == 1
    if n > 2:
        assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= 4 * (n > 3) or n == 3


def test_mixing_reaches_target_shares_and_repeats_exactly(spark):
    rng = random.Random(2)
    sources = ["hot"] * 2000 + ["mid"] * 600 + ["rare"] * 20 + [None] * 3
    docs = table(spark, [sentence(rng, 10) for _ in sources], sources=sources)
    mixed = mixing.mix_sources(docs, {"hot": 1, "mid": 2, "rare": 1})
    assert mixed.columns == docs.columns
    rows = [r.doc_id for r in mixed.collect()]
    assert rows == [r.doc_id for r in mixing.mix_sources(docs, {"hot": 1, "mid": 2, "rare": 1}).collect()]
    share = {s: sum(sources[k] == s for k in rows) / len(rows) for s in ("hot", "mid", "rare", None)}
    assert share == pytest.approx({"hot": 0.25, "mid": 0.5, "rare": 0.25, None: 0}, abs=0.04)
    assert rows != sorted(rows)
    by_size = [sources[r.doc_id] for r in mixing.mix_sources(docs).collect()]
    assert by_size.count("hot") / by_size.count("mid") == pytest.approx((2000 / 600) ** 0.5, rel=0.15)


def test_rows_without_an_id_are_drawn_apart(spark):
    docs = table(spark, [f"text {k:04}" for k in range(400)], sources=["a"] * 400).withColumn("doc_id", F.lit(None).cast("long"))
    assert 200 < mixing.mix_sources(docs).distinct().count() < 300  # a share of 1 - 1/e, not all or none


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 16.0])
def test_poisson_table(spark, mean):
    table_ = spark.range(1).select(mixing.poisson_table(F.lit(mean)).alias("t")).first().t
    assert sum(1 - p for p in table_) == pytest.approx(mean, abs=1e-9)  # the mean is the sum of the upper tails


def test_packing_places_every_token_once(spark):
    rng = random.Random(4)
    texts = [None, "", "é" * 10, "x" * 64, "x" * 63, "x" * 65, "x" * 1000] + ["x" * rng.randint(0, 60) for _ in range(300)]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id in (0, 6, 20)"))
    rows = packing.pack_sequences(docs, (16, 32, 64)).collect()
    repeats = [k for k in range(len(texts)) for _ in range(1 + (k in (0, 6, 20)))]
    placed = sorted((r.doc_id, r.start + k) for r in rows for k in range(r.length))
    assert placed == sorted((d, k) for d in repeats for k in range(len((texts[d] or "").encode()) + 1))
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.offset + r.length))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), spans in sequences.items():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip([(0, 0), *spans], spans)) and spans[-1][1] <= length
        assert length == 16 or spans[-1][1] > length // 2
    total = sum(r.length for r in rows)
    assert total > 0.95 * sum(length for _, length in sequences)


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    assert simhash.simhash_groups(none).count() == simhash.drop_near_copies(none).count() == 0
    assert secrets.secret_digest(none).count() == secrets.redact_secrets(none).count() == 0
    model = language.learn_languages(none)
    assert language.identify(none, model).count() == language.drop_unidentified(none, model).count() == 0
    assert mixing.mix_sources(none).count() == packing.pack_sequences(none).count() == 0

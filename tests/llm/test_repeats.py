"""Repeated strings against brute force on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from querela.llm import repeats

COLUMNS = "doc_id long, text string, anchor string, content int, size int"


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, None) for k, t in enumerate(texts)], COLUMNS)


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        cover = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                cover[k:k + length] = b"\1" * length
        spans = "".join(map(str, cover)).replace("0", " ").split()
        yield len(d), sum(cover), len(spans), bytes(b for b, c in zip(d, cover) if not c)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_removed_bytes_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)  # small ones make shards that have to be merged
    rng = random.Random(8)
    text = lambda n, letters="abcdeé \n": "".join(rng.choice(letters) for _ in range(n))
    passages = [text(n) for n in (39, 40, 41, 90, 300)]
    texts = [None, "", "a" * 39, "a" * 40, "a" * 200, "ab" * 70, "\0" * 50, text(41, "\0\1")]
    texts += [text(rng.randint(0, 50)) + rng.choice(passages) + text(rng.randint(0, 50)) + rng.choice(passages) for _ in range(60)]
    texts += [texts[10]] * 5 + [texts[11] + "x", "y" + texts[11]]
    line = text(60)
    texts += [text(30) + line + text(30) for _ in range(25)]
    rows = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts), 40).collect()}
    got = [(r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for _, r in sorted(rows.items())]
    assert got == list(brute(texts, 40))


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "m" * 50), (1, "m" * 50), (None, "n" * 39 + "o"), (None, "n" * 39 + "o"), (2, "p" * 39 + "q")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs, 40).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 40)]
    assert repeats.remove_repeats(docs.where("doc_id > 5"), 40).count() == 0


@pytest.mark.parametrize("letters", [2, 200])
def test_suffix_array_and_common_prefixes(letters):
    rng = np.random.default_rng(9)
    data = rng.integers(0, letters, 3000).astype(np.uint8)
    data[1000:1900] = data[:900]
    text, order = data.tobytes(), repeats.suffix_array(data, 64)
    prefixes = [text[k:k + 64] for k in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(3000))
    shared = [0] + [next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(prefixes, prefixes[1:])]
    assert repeats.common_prefixes(data, order, 64).tolist() == shared

"""Near-duplicate documents by SimHash: fingerprints of word shingles, joined by walking a binary trie."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.llm.components import connected_components, unite
from querela.llm.texts import for_each_text
from querela.session import stored

SEED = 42
SHINGLES_AT_ONCE = 1 << 15
FINGERPRINTS_PER_TASK = 1 << 19
PAIRS_AT_ONCE = 1 << 20
SMALL_NODE_PAIR = 64  # node pairs with at most so many key pairs are compared key by key


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint as a signed integer: each bit's majority over the shingles' XXH64 hashes.

    A-Z count as a-z; words are split at ASCII white space.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        end = min(n, start + SHINGLES_AT_ONCE)
        shifted = [words[start + k:end + k] for k in range(min(shingle_words, len(words)))]
        hashes = b"".join([xxhash.xxh64_digest(x, SEED) for x in map(b" ".join, zip(*shifted))])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def trie_links(keys: np.ndarray, max_bits: int, shared_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of keys at most ``max_bits`` apart, among keys that agree in their first ``shared_bits``.

    ``keys`` are sorted distinct unsigned integers, so a trie node is a range of them.  Pairs of nodes go
    down the trie together, one bit a level, with the count of bits that differ so far; a pair beyond
    ``max_bits`` is given up.  Large sets of pairs are walked part by part, which bounds memory.
    """
    cuts = np.flatnonzero(np.diff(keys >> np.uint64(64 - shared_bits))) + 1
    low, high = np.r_[0, cuts], np.r_[cuts, len(keys)]
    todo = [(63 - shared_bits, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        product = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = (product <= SMALL_NODE_PAIR) | (bit < 0)
        yield from _compare(keys, pairs[:, small], product[small], max_bits)
        a0, a2, b0, b2, apart = pairs = pairs[:, ~small]
        if not pairs.size:
            continue
        one = np.uint64(1 << bit)
        middle = lambda first: np.searchsorted(keys, keys[first] & ~(one - np.uint64(1)) | one)
        a1, b1, same = middle(a0), middle(b0), a0 == b0
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, apart]), np.stack([a1, a2, b1, b2, apart]),
            np.stack([a0, a1, b1, b2, apart + 1]), np.stack([a1, a2, b0, b1, apart + 1])[:, ~same]], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((bit - 1, children[:, alive]))


def _compare(keys: np.ndarray, pairs: np.ndarray, product: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.cumsum(product)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        a, _, b, b_end, _ = np.repeat(pairs[:, start:stop], product[start:stop], axis=1)
        k = np.arange(ends[stop - 1] - done) - np.repeat(ends[start:stop] - product[start:stop] - done, product[start:stop])
        i, j = a + k // (b_end - b), b + k % (b_end - b)
        near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
        yield i[near], j[near]
        start = stop


def _trie_join(max_bits: int, block: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*parts, pd.DataFrame({"turn": [], "key": []}, dtype="int64")])
        for turn, own in rows.groupby("turn"):
            keys = np.unique(own["key"].to_numpy(np.int64).view(np.uint64))
            parent = np.arange(len(keys))
            for left, right in trie_links(keys, max_bits, block):
                parent = unite(parent, left, right)
            linked = np.flatnonzero(parent != np.arange(len(keys)))
            back = np.uint64(turn)
            keys = keys if not turn else (keys >> back) | (keys << (np.uint64(64) - back))
            yield pd.DataFrame({"a": keys[linked].view(np.int64), "b": keys[parent[linked]].view(np.int64)})
    return run


def fingerprint_groups(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links among distinct 64-bit ``fingerprint`` values: ``node`` and ``component`` for linked ones.

    Cut into ``max_bits + 1`` blocks, two fingerprints within ``max_bits`` agree in one block at least.
    Each fingerprint is dealt out once per block, turned so that this block comes first; those that share
    it meet in one task, which joins its trie with itself and returns one link per merged fingerprint.
    """
    block, spark = 64 // (max_bits + 1), fingerprints.sparkSession
    distinct = fingerprints.select("fingerprint").distinct()
    distinct = stored(distinct, "fingerprints")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                distinct.count() * (max_bits + 1) // FINGERPRINTS_PER_TASK + 1)
    f = F.col("fingerprint")
    turned = [F.struct(F.lit(k * block).cast("long").alias("turn"),
                       (F.shiftleft(f, k * block).bitwiseOR(F.shiftrightunsigned(f, 64 - k * block)) if k else f).alias("key"))
              for k in range(max_bits + 1)]
    dealt = (distinct.select(F.inline(F.array(*turned)))
             .repartition(tasks, "turn", F.shiftrightunsigned("key", 64 - block)))
    return connected_components(dealt.mapInPandas(_trie_join(max_bits, block), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable.  Null and empty texts have fingerprint zero and link like any other.
    Repeated rows stay as they are; a null ``doc_id`` gets its group's smallest id, or null if no
    document of the group has one.
    """
    new_function = lambda: lambda text: (simhash(text, shingle_words),)
    prints = stored(for_each_text(docs, new_function, "fingerprint long"), "simhash")
    groups = fingerprint_groups(prints, max_bits).withColumnRenamed("node", "fingerprint")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(groups, "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, all columns, without those that are linked to one with a smaller ``doc_id``.

    Rows that share a ``doc_id`` are one document; rows without one are kept.
    """
    copies = simhash_groups(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)

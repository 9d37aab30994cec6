"""Scoring texts with a compressor's language model: mixed predictions of bits, adapted while reading.

Each word is coded bit by bit along a Huffman tree of the corpus's frequent words.  For every bit several
predictors, each looking at other words before it, give the log odds of a one: one by the words' frequency
alone, the others from tables of hashed contexts.  Gated weights, learned from the corpus, mix them; every few words
a text's own weights are adjusted by how well they did.  A rare word is the tree's last leaf, followed by the word's
share of all rare ones.  The sum over all bits is the text's probability.

The counts of words grow with the corpus and stay in Spark; those that tasks do not hold reach their texts by a join.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from querela.session import stored

END = "\n"  # the token that ends every text; no word holds white space
FREQUENT_WORDS = 1 << 17  # words whose counts every task holds; others are looked up by a join
WORDS_HELD = 500_000

LEAVES = 4096  # words with a leaf of their own, and one for all others
LOOKED_AT = ((1,), (2,), (3,), (1, 2))  # contexts: which words before the next one count
CELL_BITS = 20  # cells for hashed contexts and tree nodes, for each kind of context
SEGMENT = 1 << 15  # cells that are summed up at once
SCALE = 16.0  # log odds are stored in sixteenths
UNSEEN_CELL = -128  # no learned text has the context; frequency alone decides
GATES = 8  # weights depend on how many bits of the word are known
WEIGHT_SHARE = 16  # one in so many learned texts teaches weights, the others fill the tables
LEARNING_RATE = 0.02
STEP = 16  # words after which weights are adjusted
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 1 << 17

N_ODDS = len(LOOKED_AT) + 1
START_WEIGHTS = np.repeat([[1.0]] + [[0.0]] * len(LOOKED_AT), GATES, axis=1)  # frequency alone, where no text teaches better ones
MULTIPLIERS = np.random.default_rng(12).integers(1, 1 << 62, 8, dtype=np.uint64) | np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """A-Z count as a-z; words are split at ASCII white space."""
    return (text or "").encode().lower().split()


@dataclass
class BitCode:
    """A Huffman code: for each leaf the tree nodes on its way from the root, and the bits taken there."""
    length: np.ndarray
    first: np.ndarray
    node: np.ndarray
    one: np.ndarray
    odds: np.ndarray  # of a one at each node, by how often the leaves occur

    @classmethod
    def of(cls, counts: np.ndarray) -> BitCode:
        n = len(counts)
        weight = np.zeros(2 * n - 1)
        weight[:n] = counts + 0.5
        trees = [(w, k) for k, w in enumerate(weight[:n].tolist())]
        heapq.heapify(trees)
        parent, side, odds = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, np.int8), np.zeros(n)
        for node in range(n - 1):
            (zeros, a), (ones, b) = heapq.heappop(trees), heapq.heappop(trees)
            parent[a] = parent[b] = n + node
            side[b], odds[node] = 1, np.log(ones / zeros)
            heapq.heappush(trees, (zeros + ones, n + node))
        paths = []
        for leaf in range(n):
            path = []
            while parent[leaf] >= 0:
                path.append((parent[leaf] - n, side[leaf]))
                leaf = parent[leaf]
            paths.append(path[::-1])
        length = np.array([len(p) for p in paths])
        node, one = np.array([step for p in paths for step in p], np.int64).reshape(-1, 2).T
        return cls(length, np.cumsum(length) - length, node, one, odds)


@dataclass
class Part:
    """The bits of the next words of several texts, ordered by step and text."""
    text: np.ndarray
    step: np.ndarray
    node: np.ndarray
    one: np.ndarray
    gate: np.ndarray
    own: np.ndarray  # whether the word has a leaf of its own
    cells: list[np.ndarray]  # for each kind of context


def read_together(code: BitCode, texts: list[np.ndarray]) -> Iterator[Part]:
    """Read the texts (numbers of leaves) side by side from their starts on, a bounded number of words at once."""
    look_back = max(map(max, LOOKED_AT))
    texts = [np.concatenate([np.zeros(look_back, np.int64), t]) for t in texts]
    at, left = 0, np.arange(len(texts))
    while len(left):
        size = max(1, WORDS_AT_ONCE // len(left) // STEP) * STEP
        parts = [texts[k][at:at + size + look_back] for k in left]
        data, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths) - look_back
        new = np.flatnonzero(place >= 0)
        new = new[np.argsort(place[new] // STEP, kind="stable")]
        length = code.length[data[new]]
        ends = np.cumsum(length)
        depth = np.arange(ends[-1]) - np.repeat(ends - length, length)
        way = np.repeat(code.first[data[new]], length) + depth
        node = code.node[way]
        by_node = node.astype(np.uint64) * MULTIPLIERS[0]
        cells = []
        for kind, looked_at in enumerate(LOOKED_AT):
            context = np.full(len(new), kind, np.uint64)
            for back in looked_at:
                context = (context ^ data[new - back].astype(np.uint64)) * MULTIPLIERS[back]
                context ^= context >> np.uint64(32)
            cells.append(((np.repeat(context, length) ^ by_node) * MULTIPLIERS[7] >> np.uint64(64 - CELL_BITS)).astype(np.int64))
        yield Part(np.repeat(np.repeat(left, lengths)[new], length), np.repeat(place[new] // STEP, length), node, code.one[way], np.minimum(depth, GATES - 1),
                   np.repeat(data[new] < len(code.length) - 1, length), cells)
        at += size
        left = left[[len(texts[k]) > at + look_back for k in left]]


@dataclass
class BitModel:
    code: BitCode
    leaf: dict[bytes, int]
    tables: np.ndarray  # kinds of context x cells: log odds of a one
    weights: np.ndarray  # predictors x gates

    def leaves(self, own: list[bytes]) -> np.ndarray:
        other = len(self.code.length) - 1
        return np.array([self.leaf.get(w, other) for w in own] + [self.leaf.get(END.encode(), other)], np.int64)

    def odds(self, part: Part) -> np.ndarray:
        """Predictors x bits: log odds of a one; a context never seen says what frequency says."""
        found = np.empty((N_ODDS, len(part.node)), np.float32)
        found[0] = self.code.odds.take(part.node)
        for own, table, cells in zip(found[1:], self.tables, part.cells):
            cell = table.take(cells)
            np.multiply(cell, np.float32(1 / SCALE), out=own)
            np.copyto(own, found[0], where=cell == UNSEEN_CELL)
        return found

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of whole texts; each begins with the learned weights, so it depends on no other."""
        total, weights = np.zeros(len(texts)), np.tile(self.weights.astype(np.float32), len(texts))
        for part in read_together(self.code, texts):
            all_odds, signs, slot = self.odds(part), (1 - 2 * part.one).astype(np.float32), part.text * GATES + part.gate
            cuts = np.flatnonzero(np.diff(part.step, prepend=-1, append=-1))
            for k, end in zip(cuts, cuts[1:]):
                odds, sign, own = all_odds[:, k:end], signs[k:end], slot[k:end]
                against = (weights[:, own] * odds).sum(axis=0) * sign
                # Contexts can't tell rare words apart, so these never count as likelier than by frequency alone.
                np.maximum(against, odds[0] * sign, out=against, where=~part.own[k:end])
                wrong = np.exp(np.minimum(against, 30))
                total += np.bincount(part.text[k:end], np.log1p(wrong), minlength=len(texts))
                error = -sign * wrong / (1 + wrong) * part.own[k:end]  # rare words differ too much to teach anything
                rate = LEARNING_RATE / np.sqrt(np.maximum(np.bincount(own, minlength=weights.shape[1]), 1))
                weights += rate * np.stack([np.bincount(own, error * x, minlength=weights.shape[1]) for x in odds])
        return -total / np.log(10)

    def best_weights(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, list[float]]]:
        """For each part of the texts and gate: number of bits and the weights that predict them best."""
        for part in read_together(self.code, texts):
            all_odds, signs = self.odds(part), 2 * part.one - 1
            for gate in np.unique(part.gate):
                odds = (all_odds[:, part.gate == gate] * signs[part.gate == gate]).astype(np.float64)
                start = START_WEIGHTS[:, gate]
                weights = start
                for _ in range(8):  # Newton's method, held near the usual weights where bits are few
                    wrong = 1 / (1 + np.exp(np.clip(weights @ odds, -30, 30)))
                    slope = odds @ wrong - 10 * (weights - start)
                    bend = (odds * (wrong * (1 - wrong))) @ odds.T + 10 * np.eye(N_ODDS)
                    weights = weights + np.clip(np.linalg.solve(bend, slope), -0.5, 0.5)
                yield int(gate), odds.shape[1], weights.tolist()


def _teaches_weights() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(WEIGHT_SHARE)) == 0


def _batches(rows: pa.RecordBatch, column: int) -> Iterator[list[str | None]]:
    for start in range(0, rows.num_rows, TEXTS_AT_ONCE):
        yield rows.column(column).slice(start, TEXTS_AT_ONCE).to_pylist()


def learn_tables(texts: DataFrame, model: BitModel) -> np.ndarray:
    """Log odds of a one in every cell, from all bits of the texts that do not teach weights."""
    spark = texts.sparkSession
    shared, size = spark.sparkContext.broadcast(model), len(LOOKED_AT) << CELL_BITS

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = shared.value, np.zeros(2 * size, np.int32)
        for rows in parts:
            for some in _batches(rows, 0):
                for part in read_together(own.code, [own.leaves(words(t)) for t in some]):
                    for kind, cells in enumerate(part.cells):
                        begin, end = (kind << CELL_BITS) * 2, (kind + 1 << CELL_BITS) * 2
                        counts[begin:end] += np.bincount(cells * 2 + part.one, minlength=end - begin).astype(np.int32)
        for segment in range(size // SEGMENT):
            some = counts[segment * SEGMENT * 2:(segment + 1) * SEGMENT * 2]
            if some.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()), "counts": pa.array([some.tobytes()], pa.binary())})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        zeros, ones = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in rows["counts"]).reshape(-1, 2).T
        odds = np.clip(np.rint((np.log(ones + 0.4) - np.log(zeros + 0.4)) * SCALE), -127, 127)
        return pd.DataFrame({"segment": [key[0]], "odds": [np.where(zeros + ones, odds, UNSEEN_CELL).astype(np.int8).tobytes()]})

    counts = texts.where(~_teaches_weights()).select("text").mapInArrow(count, "segment long, counts binary")
    tables = np.full(size, UNSEEN_CELL, np.int8)
    for segment, odds in counts.groupBy("segment").applyInPandas(add, "segment long, odds binary").collect():  # of a fixed size
        tables[segment * SEGMENT:(segment + 1) * SEGMENT] = np.frombuffer(odds, np.int8)
    return tables.reshape(len(LOOKED_AT), -1)


def learn_weights(texts: DataFrame, model: BitModel) -> np.ndarray:
    """Starting weights, predictors x gates: the mean of what parts of texts find best, by their numbers of bits."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), TEXTS_AT_ONCE):
                some = [shared.value.leaves(words(t)) for t in part["text"][start:start + TEXTS_AT_ONCE]]
                yield pd.DataFrame(list(shared.value.best_weights(some)), columns=["gate", "n", "weights"])

    found = texts.where(_teaches_weights()).select("text").mapInPandas(learn, "gate int, n long, weights array<double>")
    means = [(F.sum(F.col("weights")[k] * F.col("n")) / F.sum("n")).alias(f"w{k}") for k in range(N_ODDS)]
    weights = START_WEIGHTS.copy()
    for gate, *own in found.groupBy("gate").agg(*means).collect():
        weights[:, gate] = own
    return weights


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, one end for each text included."""
    def release(held: Counter) -> pa.RecordBatch:
        columns = [pa.array([w.decode() for w in held], pa.string()), pa.array(held.values(), pa.int64())]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words(text.as_py()))
                held[END.encode()] += 1
                if len(held) >= WORDS_HELD:
                    yield release(held)
        yield release(held)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


UNSEEN = float(np.log10(0.5))


def score_texts(docs: DataFrame, learned_from: Column) -> DataFrame:
    """Score every whole text with models that learn from the documents where ``learned_from`` holds.

    Returns ``doc_id``; ``n_bytes`` of the words joined by spaces and an end; ``score``, the mixed model's log10
    probability of them, and ``bits_per_byte``; ``n_tokens`` (words and the end), ``n_known`` (those that
    occur in the learned texts), ``train_tokens`` and ``base_score``, the log10 probability by word frequency
    alone.  In both, all words never seen share the chance of half an occurrence each.  Null texts count as empty.  Each
    row is scored for itself, whatever its id.
    """
    texts = docs.where(learned_from)
    counts = stored(count_words(texts), "words")
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = [(r.word.encode(), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(max(FREQUENT_WORDS, LEAVES)).toLocalIterator()]
    frequent = {word: float(np.log10(n + 0.5)) for word, n in top}
    own_leaf = top[:LEAVES - 1]
    n_other = n_tokens - sum(n for _, n in own_leaf)
    code = BitCode.of(np.array([n for _, n in own_leaf] + [n_other]))
    model = BitModel(code, {word: k for k, (word, _) in enumerate(own_leaf)}, np.zeros((len(LOOKED_AT), 1 << CELL_BITS), np.int8), START_WEIGHTS)
    model.tables = learn_tables(texts, model)
    model.weights = learn_weights(texts, model)
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))
    scale = float(np.log10(n_tokens + 0.5 * (n_words + 1)))
    other_scale = float(np.log10(n_other + 0.5 * (n_words - len(own_leaf) + 1)))

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_bytes long, n_tokens long, n_known long, score double, base double, rest array<string>, times array<long>")])

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, frequent), arrow = shared.value, to_arrow_schema(schema)
        for batch in parts:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some, rows = batch.slice(start, TEXTS_AT_ONCE), []
                texts = [words(t) for t in some.column(1).to_pylist()]
                bits = model.log10_probabilities([model.leaves(own) for own in texts])
                for own, tree in zip(texts, bits.tolist()):
                    times = Counter([*own, END.encode()])
                    known = {w: frequent[w] for w in times if w in frequent}
                    rest = [w for w in times if w not in known]
                    base = sum(times[w] * v for w, v in known.items()) + UNSEEN * sum(times[w] for w in rest)
                    other = [w for w in times if w not in model.leaf]
                    tree += sum(times[w] * (known.get(w, UNSEEN) - other_scale) for w in other)
                    rows.append((sum(map(len, own)) + max(len(own), 1), len(own) + 1, sum(times[w] for w in known), tree, base,
                                 [w.decode() for w in rest], [times[w] for w in rest]))
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(v, f.type) for v, f in zip(zip(*rows), list(arrow)[1:]))], schema=arrow)

    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    # Counts of less frequent words reach their texts by a join; what they add is summed up again by text.
    more = (scored.select("row", F.inline(F.arrays_zip(F.col("rest").alias("word"), "times"))).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - UNSEEN)).alias("more")))
    total = F.col("score") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_bytes", total.alias("score"), (-total * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"))

"""Removing long repeated strings exactly, with suffix arrays over shards of candidate text.

Every string of the minimum length is filed under its anchor, the short byte sequence inside it with the
smallest hash.  Equal strings have equal anchors, so only text around anchors that occur more than once can
repeat.  That text is gathered in shards by anchor; each shard is searched with a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.session import stored

MIN_BYTES = 400
ANCHOR_BYTES = 32
STARTS_AT_ONCE = 1 << 19
SHARD_BYTES = 1 << 20  # text of one suffix array
POSITION = np.uint64((1 << 20) - 1)


def anchored_runs(data: np.ndarray, min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of string starts that share an anchor: hashes of the anchors, first starts and numbers of starts."""
    width = min(ANCHOR_BYTES, min_bytes)
    for first in range(0, len(data) - min_bytes + 1, STARTS_AT_ONCE):
        part = data[first:first + STARTS_AT_ONCE + min_bytes - 1].astype(np.uint64)
        hashes, reach = (part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
        while reach < width:  # hashes of twice as many bytes, or as many as are left
            step = min(reach, width - reach)
            hashes = (hashes[:-step] ^ hashes[:-step] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
            reach += step
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        least, reach, window = hashes & ~POSITION | np.arange(len(hashes), dtype=np.uint64), 1, min_bytes - width + 1
        while reach < window:
            step = min(reach, window - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        begins = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        yield (least[begins] & ~POSITION).view(np.int64), first + begins, np.diff(np.r_[begins, len(least)])


def _file_runs(min_bytes: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found, content, row = [np.zeros((3, 0), np.int64)], [], [np.zeros(0, np.int64)]
            for k, text in enumerate(part["text"]):
                text = text.encode()
                for runs in anchored_runs(np.frombuffer(text, np.uint8), min_bytes):
                    found.append(np.stack(runs))
                    content += [xxhash.xxh3_64_intdigest(text[a:a + n + min_bytes - 1]) for a, n in found[-1][1:].T.tolist()]
                    row.append(np.full(len(runs[0]), k))
            row, (anchor, start, n) = np.concatenate(row), np.hstack(found)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[row], "text_key": part["text_key"].to_numpy()[row], "anchor": anchor,
                                "content": np.array(content, np.uint64).view(np.int64), "start": start, "n": n})
    return run


def _words(data: np.ndarray) -> np.ndarray:
    """Eight bytes from each position on, as one number in the order of the bytes; zeros follow the end."""
    value = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        value = (value[:-step] << np.uint64(8 * step)) | value[step:]
    return value


def _order(*keys: tuple[np.ndarray, int]) -> np.ndarray:
    """Order by several keys of so many bits, largest first.  Where all fit in one number with the position, sorting
    such numbers is many times faster than sorting positions."""
    n = len(keys[0][0])
    place = max(1, n.bit_length())
    if sum(bits for _, bits in keys) + place > 64:
        return np.lexsort([key for key, _ in reversed(keys)])
    packed = np.zeros(n, np.uint64)
    for key, bits in keys:
        packed = packed << np.uint64(bits) | key.astype(np.uint64)
    packed = packed << np.uint64(place) | np.arange(n, dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << place) - 1)).astype(np.int64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are sorted by 2h, using the ranks of the
    suffixes h further on; those that are alone in their group are never touched again.
    """
    words, n = _words(data) >> np.uint64(24), len(data)  # five bytes
    order = _order((words, 40))
    new = np.r_[True, words[order][1:] != words[order][:-1]]
    starts = np.flatnonzero(new)
    rank = np.zeros(n + 1, np.int64)
    rank[order] = starts[np.cumsum(new) - 1] + 1  # a group's rank is its place; zero is the end of the text
    h = 5
    while h < depth:
        alone = new & np.r_[new[1:], True]
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        own = order[places]
        group, further = rank[own], rank[np.minimum(own + h, n)]
        by = _order((np.cumsum(np.r_[False, group[1:] != group[:-1]]), (len(own) // 2).bit_length()), (further, n.bit_length()))
        own, group, further = own[by], group[by], further[by]
        order[places] = own
        cut = np.r_[True, (group[1:] != group[:-1]) | (further[1:] != further[:-1])]
        new[places] = cut
        rank[own] = places[np.flatnonzero(cut)][np.cumsum(cut) - 1] + 1
        h *= 2
    return order


def _common(words: np.ndarray, a: np.ndarray, other: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` of one text and ``b`` of another, up to ``depth``."""
    length, active = np.full(len(a), depth), np.arange(len(a))
    for at in range(0, depth, 8):
        inside = (a[active] + at < len(words)) & (b[active] + at < len(other))
        differ = np.ones(len(active), np.uint64) << np.uint64(63)
        differ[inside] = words[a[active[inside]] + at] ^ other[b[active[inside]] + at]
        ends = differ != 0
        equal_bytes = (differ[ends].byteswap().view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        length[active[ends]] = at + equal_bytes
        active = active[~ends]
        if not len(active):
            break
    return np.minimum(np.minimum(length, depth), np.minimum(len(words) - a, len(other) - b))


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it, up to ``depth``.

    Kasai's observation: if a suffix and its predecessor share k bytes, the next suffix of the text shares at
    least k - 1 with its own.  Where its predecessor is just the next one too, the number is exactly k - 1, so
    only the heads of such runs are compared.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    position = np.arange(n)
    head = np.r_[True, before[1:] != before[:-1] + 1] | (before <= 0)
    head[1:] |= data[:-1] != data[before[1:] - 1]
    run = np.maximum.accumulate(np.where(head, position, 0))
    words = _words(data)
    heads = position[head & (before >= 0)]
    shared = np.zeros(n, np.int64)
    # Uncapped at the head, so that all of its run can be derived: compare as far as the run needs.
    length = np.bincount(run, minlength=n)[heads]
    shared[heads] = _common(words, heads, words, before[heads], depth + int(length.max(initial=0)))
    return np.clip(shared[run] - (position - run), 0, depth)[order]


class Shard:
    """Pieces of text with a suffix array, in which equal strings of ``min_bytes`` form classes."""

    def __init__(self, pieces: pd.DataFrame, min_bytes: int):
        self.depth, n = min_bytes, pieces["n"].to_numpy(np.int64)
        self.data = np.frombuffer(b"".join(pieces["bytes"]), np.uint8)
        self.words = _words(self.data)
        offsets = np.cumsum(n + min_bytes - 1) - (n + min_bytes - 1)
        self.piece = np.repeat(np.arange(len(n)), n)
        self.within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self.starts = offsets[self.piece] + self.within
        self.order = suffix_array(self.data, min_bytes)
        class_in_order = np.cumsum(common_prefixes(self.data, self.order, min_bytes) < min_bytes)
        class_of = np.empty_like(class_in_order)
        class_of[self.order] = class_in_order
        self.class_in_order, self.classes = class_in_order, class_of[self.starts]
        copies = np.bincount(self.classes, pieces["copies"].to_numpy()[self.piece], minlength=class_in_order[-1] + 1)
        self.there, self.repeated = copies > 0, copies > 1

    def merge(self, other: Shard) -> None:
        """Mark the strings that both shards hold: those of ``other`` are looked up here by binary search."""
        low, high = np.zeros(len(other.starts), np.int64), np.full(len(other.starts), len(self.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = self.order[middle], other.starts[open_]
            shared = _common(self.words, mine, other.words, theirs, self.depth)
            at = np.minimum(mine + shared, len(self.data) - 1)
            less = (shared < self.depth) & ((mine + shared >= len(self.data)) | (self.data[at] < other.data[np.minimum(theirs + shared, len(other.data) - 1)]))
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        place = np.minimum(low, len(self.order) - 1)
        found = _common(self.words, self.order[place], other.words, other.starts, self.depth) == self.depth
        found &= self.there[self.class_in_order[place]]
        self.repeated[self.class_in_order[place[found]]] = True
        other.repeated[other.classes[found]] = True

    def runs(self, pieces: pd.DataFrame) -> pd.DataFrame:
        """For each piece the runs of starts whose strings occur more than once."""
        hit = np.flatnonzero(self.repeated[self.classes])
        first = np.r_[True, (np.diff(hit) > 1) | (np.diff(self.piece[hit]) > 0)][:len(hit)]
        last = np.r_[first[1:], True][:len(hit)]
        own = pieces.iloc[self.piece[hit[first]]]
        return pd.DataFrame({"anchor": own["anchor"].to_numpy(), "content": own["content"].to_numpy(),
                             "first": self.within[hit[first]], "last": self.within[hit[last]]})


def _search(min_bytes: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        sides = [pieces[pieces["side"] == side] for side in sorted({low, high})]
        shards = [Shard(side, min_bytes) for side in sides if len(side)]
        if len(shards) == 2:
            shards[0].merge(shards[1])
        return pd.concat([shard.runs(side) for shard, side in zip(shards, [s for s in sides if len(s)])])
    return run


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``spans`` (start and end in bytes, may overlap) of the
    parts of texts covered by strings of ``min_bytes`` that also start elsewhere."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= min_bytes)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = stored(texts.mapInPandas(_file_runs(min_bytes), f"doc_id {id_type}, text_key long, anchor long, content long, start long, n long"), "runs")
    # Equal pieces are searched once, with their number; pieces whose anchor occurs once cannot repeat.
    distinct = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min("n").alias("n"), F.min(F.struct("text_key", "doc_id", "start")).alias("at"))
    size = F.sum(F.col("n") + min_bytes - 1).alias("size")
    anchors = distinct.groupBy("anchor").agg(F.sum("copies").alias("all"), size).where(F.col("all") > 1).drop("all")
    pieces = stored(distinct.join(anchors, "anchor"), "pieces")
    shards = int((pieces.agg(F.sum(F.col("n") + min_bytes - 1)).first()[0] or 0) / SHARD_BYTES) + 1

    source = texts.select(F.struct("text_key", "doc_id").alias("of"), F.col("text").cast("binary").alias("text"))
    cut = pieces.join(source, F.struct("at.text_key", "at.doc_id").eqNullSafe(F.col("of"))).select(
        "anchor", "content", "copies", "n", "size", F.substring("text", (F.col("at.start") + 1).cast("int"), (F.col("n") + min_bytes - 1).cast("int")).alias("bytes"))
    blocks = F.ceil(F.col("size") / SHARD_BYTES)
    side = F.pmod(F.xxhash64("content"), blocks)
    shard = F.when(blocks == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.col("anchor"))
    cut = cut.select("*", shard.alias("shard"), side.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    cut = cut.select("anchor", "content", "copies", "n", "bytes", "shard", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    found = cut.groupBy("shard", "low", "high").applyInPandas(_search(min_bytes), "anchor long, content long, first long, last long")
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + min_bytes).alias("end"))
    return runs.join(found, ["anchor", "content"]).groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (disjoint spans in bytes) and ``kept`` (the remaining bytes).

    Every byte goes that is covered by a string of ``min_bytes`` which also starts at another place, in the
    same document or another.  Strings are judged on the input, so no copy stays.  Null texts count as empty.
    Rows that repeat an id are documents of their own: equal texts are copies of each other.
    """
    spans = repeated_spans(docs, min_bytes).select(F.struct("text_key", "doc_id").alias("of"), "spans")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.struct(F.xxhash64("text").alias("text_key"), "doc_id").alias("key"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text, spans in part.itertuples(index=False):
                removed, kept, at = [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                    if removed and start <= at:
                        removed[-1]["end"] = at = max(at, end)
                    else:
                        kept.append(text[at:start])
                        removed.append({"start": start, "end": end})
                        at = end
                rows.append((doc_id, len(text), removed, b"".join([*kept, text[at:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"]).astype({"doc_id": part["doc_id"].dtype})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, texts["key"].eqNullSafe(spans["of"]), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")

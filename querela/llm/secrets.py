"""Finding credentials in text: labelled secrets, and weaker parts that only count together."""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.llm.texts import for_each_text

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "account", "blob", "endpoint")  # in report order
ROLE = {"access": "identifier", "account": "identifier", "assign": "secret", "hex": "secret", "blob": "secret",
        "endpoint": "endpoint"}
# A weak part is reported if each of these roles has a part nearby.
NEEDS = {"account": ("secret",), "blob": ("identifier",), "endpoint": ("identifier", "secret")}
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": r"""\b(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    "blob": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}",
    "endpoint": r"""\b[a-z][a-z0-9+:]{1,20}://[^\s"'<>]{4,}""",
}
PATTERN = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
MIN_VALUE = 6  # characters of a labelled secret's value
BLANK_LINES = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def find_secrets(text: str | None, reach: int = 200) -> list[Span]:
    """Spans in code points, ordered by start, then kind.

    Labelled secrets, access keys and long hex strings always count.  Account names, unlabelled key-like
    strings and endpoints are weak: one counts only if the parts that complete it lie within ``reach``
    characters and no blank line is between them.
    """
    if not text:
        return []
    found = {kind: [m.span() for m in PATTERN[kind].finditer(text)] for kind in ("access", "hex")}
    found["assign"] = [m.span() for m in PATTERN["assign"].finditer(text) if len(m[2]) >= MIN_VALUE]
    base = sorted(span for spans in found.values() for span in spans)
    for kind in ("account", "blob"):
        found[kind] = _apart_from([m.span() for m in PATTERN[kind].finditer(text)], base)
    if all(any(found[k] for k in found if ROLE[k] == role) for role in NEEDS["endpoint"]):
        found["endpoint"] = _apart_from([m.span() for m in PATTERN["endpoint"].finditer(text)], base)
    if any(found.get(kind) for kind in NEEDS):
        found |= _linked(text, found, reach)
    spans = [Span(*span, kind) for kind in found for span in found[kind]]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _apart_from(spans: list[tuple[int, int]], base: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of ``base``."""
    return [s for s, near in zip(spans, _any_between(base, *_columns(spans))) if not near]


def _columns(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.array(spans, np.int64).reshape(-1, 2).T


def _any_between(parts: list[tuple[int, int]], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval, whether it overlaps a part: a sorted interval join that keeps only existence."""
    starts, ends = _columns(sorted(parts))
    reached = np.r_[-1, np.maximum.accumulate(ends)]
    return reached[np.searchsorted(starts, high)] > low


def _linked(text: str, found: dict[str, list[tuple[int, int]]], reach: int) -> dict[str, list[tuple[int, int]]]:
    """The weak parts whose complements lie in the same scope."""
    breaks = np.array([0, *(m.end() for m in BLANK_LINES.finditer(text)), len(text) + 1])
    kept = {}
    for kind in NEEDS:
        starts, ends = _columns(found.get(kind, []))
        scope = np.searchsorted(breaks, starts, "right")
        low, high = np.maximum(starts - reach, breaks[scope - 1]), np.minimum(ends + reach, breaks[scope])
        near = np.ones(len(starts), bool)
        for role in NEEDS[kind]:
            near &= _any_between([s for k in found if ROLE[k] == role for s in found[k]], low, high)
        kept[kind] = [s for s, good in zip(found.get(kind, []), near) if good]
    return kept


def secret_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` (array of start, end, kind) of every document; see :func:`find_secrets`.

    Null and empty texts have no spans.  Rows are independent, so repeated ids and null ids stay as they are.
    """
    return for_each_text(docs, lambda: lambda text: ([s._asdict() for s in find_secrets(text, reach)],),
                         "spans array<struct<start: long, end: long, kind: string>>")


def secret_digest(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Per document the count of each base kind, a hash of the base spans and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas; the hash covers those of the base kinds.
    """
    spans = secret_spans(docs, reach)
    is_base = lambda s: s["kind"].isin(*BASE)
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda some: F.array_join(F.transform(some, written), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, BASE), F.sha2(joined(F.filter("spans", is_base)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def redact(text: str | None, mark: str, reach: int) -> str | None:
    """The text with every stretch covered by spans replaced by ``mark``; others stay as they are."""
    pieces, at = [], 0
    for start, end, _ in find_secrets(text, reach):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


def redact_secrets(docs: DataFrame, mark: str = "[secret]", reach: int = 200) -> DataFrame:
    """The documents with secrets in ``text`` replaced by ``mark``; ``n_chars``, where present, follows.

    Documents without secrets, null texts and all other columns are unchanged.
    """
    clean = F.pandas_udf(lambda texts: texts.map(lambda text: redact(text, mark, reach)), "string")
    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out

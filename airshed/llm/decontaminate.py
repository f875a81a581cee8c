"""Finding and removing benchmark passages in training documents.

A generalised suffix automaton of the benchmark's words reads each document
once and tells, at every word, how long a run of benchmark words ends there.
"""

from __future__ import annotations

import re
from itertools import repeat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
NORMAL = bytes(0x20 if b in SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def normal_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class BenchmarkAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A match is any run of ``window`` consecutive words of an item, or all words
    of an item that has fewer.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        import numpy as np

        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        self.items: dict[int, set[str]] = {}
        self.least = window
        coded = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in normal_words(text)]
            if words:
                coded.append((item, words))
                self.least = min(self.least, len(words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        for item, words in coded:
            state = 0
            for word in words:
                state = self.next[state][word]
                at = state
                while at > 0 and self.length[at] >= window and item not in self.items.setdefault(at, set()):
                    self.items[at].add(item)
                    at = self.link[at]
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), item))
        # Every short item that can end where a state's match ends.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.short.get(self.link[state]):
                self.short[state] = above + self.short.get(state, [])
        codes = [self._code(np.array(words, np.int64)) for _, words in coded]
        self.pairs = np.zeros(1 << 20, bool)
        for code in codes:
            self.pairs[code] = True

    def _extend(self, last: int, word: int) -> int:
        nxt, link, length = self.next, self.link, self.length

        def split(p: int, q: int) -> int:
            clone = len(nxt)
            nxt.append(dict(nxt[q]))
            link.append(link[q])
            length.append(length[p] + 1)
            link[q] = clone
            while p >= 0 and nxt[p].get(word) == q:
                nxt[p][word] = clone
                p = link[p]
            return clone

        if word in nxt[last]:
            q = nxt[last][word]
            return q if length[q] == length[last] + 1 else split(last, q)
        state = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and word not in nxt[p]:
            nxt[p][word] = state
            p = link[p]
        if p >= 0:
            q = nxt[p][word]
            link[state] = q if length[q] == length[p] + 1 else split(p, q)
        return state

    @staticmethod
    def _code(ids):
        """A slot in the table of benchmark word pairs for each two neighbours."""
        return (ids[:-1] * 1_000_003 + ids[1:]) * 0x9E3779B1 >> 12 & 0xFFFFF

    def _regions(self, ids) -> list[tuple[int, int]]:
        """Runs of words long enough for a match whose neighbours are all benchmark word pairs."""
        import numpy as np

        known = ids >= 0
        if self.least > 1:
            known = known[:-1] & known[1:] & self.pairs[self._code(ids)]
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        more = self.least > 1
        return [(a, b + more) for a, b in edges.tolist() if b + more - a >= self.least]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Matched runs of words, as separate (from, to), and the items they come from."""
        import numpy as np

        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()

        def add(a: int, b: int) -> None:
            while spans and spans[-1][1] >= a:
                a = min(a, spans.pop()[0])
            spans.append((a, b))

        if len(words) < self.least or not self.vocabulary:
            return spans, found
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        nxt, link, length = self.next, self.link, self.length
        for a, b in self._regions(ids):
            state = size = 0
            for i, word in enumerate(ids[a:b].tolist(), a + 1):
                while state and word not in nxt[state]:
                    state = link[state]
                    size = length[state]
                if word in nxt[state]:
                    state = nxt[state][word]
                    size += 1
                if size >= self.window:
                    add(i - size, i)
                    at = state
                    while length[link[at]] >= self.window:
                        at = link[at]
                    found |= self.items[at]
                for n, item in self.short.get(state, ()):
                    if n <= size:
                        add(i - n, i)
                        found.add(item)
        return spans, found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Benchmark passages in each document, one row per row of ``docs``.

    Returns ``text``, ``row`` (a struct of the other columns), ``n_words``,
    ``spans`` (runs of matched words, counted from 0, ``to`` not included) and
    ``items`` (ids of the matched items, each once).  Null or empty texts have no
    words and match nothing; an item without an id marks words but is not listed.

    An automaton covers items of about ``block_chars`` characters; a larger
    benchmark takes several, which read the documents one after another in the
    same tasks.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    out = docs.select(
        F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c != text_col]).alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<from: long, to: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        automaton = spark.sparkContext.broadcast(BenchmarkAutomaton([tuple(r) for r in rows], window))

        def scan(batches, automaton=automaton):
            import pyarrow as pa

            for batch in batches:
                n_words, spans, items = [], [], []
                old = zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist())
                for text, old_spans, old_items in old:
                    words = normal_words(text.as_py())
                    new, found = automaton.value.matches(words)
                    n_words.append(len(words))
                    both = _joined([(s["from"], s["to"]) for s in old_spans] + new)
                    spans.append([{"from": a, "to": b} for a, b in both])
                    items.append(sorted({*old_items, *found} - {None}))
                kinds = [batch.schema.field(c).type for c in ("n_words", "spans", "items")]
                arrays = [pa.array(x, kind) for x, kind in zip((n_words, spans, items), kinds)]
                yield pa.RecordBatch.from_arrays([batch["text"], batch["row"], *arrays], names=batch.schema.names)

        out = out.mapInArrow(scan, out.schema)
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of each span and what stands between them."""
    at = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for a, b in spans:
        kept.append(text[end : at[a][0]])
        end = at[b - 1][1]
    return "".join([*kept, text[end:]])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_words: int = 9,
    max_coverage: float = 0.5,
    text_col: str = "text",
    **columns: str,
) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Matched spans of over ``max_words`` words are cut out of the text; where
    matches cover over ``max_coverage`` of a document's words, the document is
    dropped.  Other documents stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            long = [(s["from"], s["to"]) for s in found if s["to"] - s["from"] > max_words]
            out.append(without_spans(text, long) if long else text)
        return pd.Series(out, dtype=object)

    found = match_benchmark(docs, benchmark, window, text_col, **columns)
    found = found.where(matched_words(F.col("spans")) <= max_coverage * F.col("n_words"))
    return found.select(*[cut("text", "spans").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def matched_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])

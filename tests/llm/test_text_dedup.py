"""Deduplication operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from airshed.llm import simhash
from airshed.llm.components import components
from airshed.llm.line_dedup import dropped_lines, kept_text, with_repeated_lines
from airshed.llm.simhash import near_duplicates, near_links
from airshed.llm.suffix_dedup import anchored_runs, repeated_windows, without_repeated_passages

SCHEMA = "doc_id long, text string, source string, doc string, anchor int"


def frame(spark, texts, schema=SCHEMA):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "web", "x", 1) for i, t in texts], schema)


def brute_passages(texts, length):
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out[doc] = (len(text), bytes(b for b, g in zip(text, gone) if not g))
    return out


def test_repeated_windows_match_counting():
    rng = random.Random(1)
    for _ in range(300):
        length = rng.choice([3, 8, 9, 20, 33])
        data = bytes(rng.choice(b"ab\xff"[: rng.randint(1, 3)]) for _ in range(rng.randint(length, 90)))
        starts = np.arange(len(data) - length + 1)
        count = Counter(data[i : i + length] for i in starts)
        assert repeated_windows(data, starts, length).tolist() == [count[data[i : i + length]] > 1 for i in starts]


def test_runs_cover_every_window_once():
    data = bytes(random.Random(2).choice(b"abc") for _ in range(500))
    first, count, anchor = anchored_runs(data, [(0, 200), (200, 210), (210, 500)], 30, 10)
    covered = [s + i for s, n in zip(first, count) for i in range(n)]
    assert covered == [*range(0, 171), *range(210, 471)]
    assert ((anchor >= first + count - 1) & (anchor + 10 <= first + 30)).all()


@pytest.mark.parametrize("limits", [{}, {"anchor_texts": 2}])
def test_passages_match_brute_force(spark, limits):
    rng = random.Random(3)
    texts = {i: "".join(rng.choice("abé") for _ in range(rng.randint(0, 60))) for i in range(200)}
    texts |= {200: "a" * 3000, 201: None, 202: "ab" * 600, 203: "", 204: texts[5]}
    found = without_repeated_passages(frame(spark, texts.items()), 17, **limits).collect()
    want = brute_passages({i: (t or "").encode() for i, t in texts.items()}, 17)
    assert {r["doc"]: (r["n_bytes"], bytes(r["kept"])) for r in found} == want


def test_lines_match_brute_force(spark):
    rng = random.Random(4)
    lines = ["short", "A line that is Long enough", " a LINE that is long enough\t", "É longer line with accents", "é longer line with accents", ""]
    texts = {i: "\n".join(rng.choice(lines + [f"a line of document {i} alone"]) for _ in range(rng.randint(0, 90))) for i in range(40)}
    texts |= {40: None, 41: "\n", 42: "A line that is long enough"}
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    stays = lambda doc, line: len(holders[key(line)]) < 3 or doc == max(holders[key(line)])
    want = {d: [x for x in (t or "").split("\n") if stays(d, x)] for d, t in texts.items()}
    docs = with_repeated_lines(frame(spark, texts.items(), SCHEMA.replace("doc string", "pos string")))
    found = docs.select("doc_id", dropped_lines(docs["dropped"]).alias("n"), kept_text(docs["text"], docs["dropped"]).alias("kept"))
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {d: "\n".join(x) for d, x in want.items()}
    assert {r["doc_id"]: r["n"] for r in found.collect()} == {d: len((t or "").split("\n")) - len(want[d]) for d, t in texts.items()}


def groups(prints, names, distance):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    least = {}
    for i, name in enumerate(names):
        least[find(i)] = min(least.get(find(i), name), name)
    return [least[find(i)] for i in range(len(prints))]


@pytest.mark.parametrize("cell_rows", [20_000, 20])
def test_near_links_connect_as_all_pairs_do(spark, cell_rows):
    rng, prints = random.Random(5), set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 4, 60])):
            for _ in range(rng.randint(0, 5)):
                x ^= 1 << rng.randrange(64)
            prints.add(x)
    prints = np.array(sorted(prints), np.uint64)
    names = prints.view(np.int64).tolist()
    found = components(near_links(spark.createDataFrame(pd.DataFrame({"fingerprint": names})), 4, cell_rows))
    root = {r["node"]: r["root"] for r in found.collect()}
    assert [root.get(x, x) for x in names] == groups(prints, names, 4)


def test_simhash_of_odd_documents(spark):
    texts = [(5, None), (3, ""), (9, " \n"), (4, "One two"), (8, "one\tTWO"), (7, "one two three four five"), (None, "x")]
    found = {r["doc"]: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert {d: r["component"] for d, r in found.items()} == {5: 3, 3: 3, 9: 3, 4: 4, 8: 4, 7: 7}
    assert found[5]["fingerprint"] == 0
    assert near_duplicates(frame(spark, [])).count() == 0


def test_count_distance_bounds_bit_distance():
    prints = np.array([random.Random(6).getrandbits(64) for _ in range(2000)], np.uint64)
    counts = simhash.segment_counts(prints)
    assert (simhash.count_distance(counts[1:], counts[:-1]) <= np.bitwise_count(prints[1:] ^ prints[:-1])).all()

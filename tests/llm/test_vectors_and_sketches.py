"""Hard negatives, whitening and shingle-based near-duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm.hard_negatives import exact_scores, hard_negatives, moduli
from airshed.llm.queries import shingle_groups, whitened_embeddings
from airshed.llm.setsketch import REGISTERS, likely_similarity, registers, shingles, similar_documents
from airshed.llm.whitening import whiten


def test_scores_from_residues_are_exact():
    rng = np.random.default_rng(1)
    for most, dimensions in ((1, 1), (150, 64), (20_000, 3_000), (2, 1_025)):
        a, b = (rng.integers(-most, most + 1, (n, dimensions)) for n in (7, 9))
        a[0], b[0], b[1] = most, most, -most
        assert (exact_scores(a, b) == a @ b.T).all()
        product = np.prod([float(p) for p in moduli(dimensions, most * most * dimensions)])
        assert product > 2 * most * most * dimensions
    with pytest.raises(ValueError):
        exact_scores(np.full((1, 2), 1 << 30), np.full((1, 2), 1 << 30))


def brute_negatives(rows, positives, negatives, low, high):
    found = set()
    for a, la, va in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(va, v)), i, label) for i, label, v in rows if i != a and len(v) == len(va))
        for minus, p, _ in [x for x in scored if x[2] == la][:positives]:
            near = [x for x in scored if x[2] != la and low * -minus <= 100 * -x[0] <= high * -minus]
            found |= {(a, p, n + 1, i, -minus, -score) for n, (score, i, _) in enumerate(near[:negatives])}
    return found


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 9, 6).tolist()) for i in range(300)]
    rows += [(i, 1, rows[7][2]) for i in range(300, 320)] + [(320, 1, [1, 2]), (330, 2, [3, 4]), (331, 2, [3, 4]), (332, 1, [2, 2])]
    odd = [(400, None, [1] * 6), (401, 1, None), (402, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), *rows[:3]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, vector array<int>, score int")
    want = brute_negatives(rows, 2, 4, 30, 90)
    for blocks in ({}, {"anchor_rows": 9, "block_rows": 70}):
        found = hard_negatives(df, F.col("vec_id") % 10 == 0, 2, 4, (30, 90), **blocks)
        assert {tuple(r) for r in found.collect()} == want
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-40, 40, (150, 5)) @ rng.integers(-3, 4, (5, 5)) + 1_000_000
    x[100:] = x[40]
    odd = [(500, None), (501, []), (502, [1, None, 3, 4, 5]), (503, [1, 2]), (None, x[0].tolist()), (3, x[3].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<long>, component int")
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for size in (4_096, 16):
        found = whiten(df, 3, rows_per_block=size).toPandas()
        assert len(found) == 152 * 3 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
        for k in (1, 2, 3):
            got = found[(found["component"] == k) & (found["id"].notna())].drop_duplicates("id").set_index("id").loc[range(150)]
            want = (x - total / n) @ axes[:, -k] / np.sqrt(values[-k])
            assert np.allclose(np.abs(got["whitened"]), np.abs(want), atol=1e-6)
            assert np.allclose(got["explained"], values[-k] / np.trace(covariance))
            assert got["deviation"].tolist() == ((n * x - total) ** 2).sum(1).tolist()
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.where("vec_id in (40, 120)")).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(4)
    pools = [rng.integers(0, 1 << 63, 300, np.uint64) for _ in range(50)]
    a, b = [p[:250] for p in pools], [p[50:] for p in pools]
    ra, rb = registers(a), registers(b)
    assert (registers(pools) == np.maximum(ra, rb)).all() and ra.shape == (50, REGISTERS)
    found = likely_similarity((ra > rb).sum(1), (ra < rb).sum(1), np.full(50, 250.0), np.full(50, 250.0))
    assert abs(found.mean() - 200 / 300) < 0.02 and found.std() < 0.06


def brute_groups(docs, percent):
    """Component of each id, comparing all pairs of shingle sets."""
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def copies(rng, words, n, edits):
    """Copies of a text, each with a few words of its own."""
    for _ in range(n):
        own = list(words)
        for _ in range(edits):
            own[rng.randrange(len(own))] = f"w{rng.randrange(10**6)}"
        yield " ".join(own)


def test_similar_documents_match_brute_force(spark, tmp_dir):
    # Texts made up for this test: groups of near copies around the limit of similarity, and odd rows.
    rng = random.Random(5)
    texts = []
    for size, edits in ((60, 2), (60, 3), (40, 5), (12, 1), (9, 1)):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(words), *copies(rng, words, 25, edits)]
    texts += [texts[0].upper(), None, "", " \n\t", "one", "ONE", "two words", "a b c d", "a b c d e", "É é x y", "long " * 70_000]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(*d, "x") for d in docs + docs[:4] + [(None, "a b c d")]], "doc_id long, text string, component string")
    want = brute_groups(docs, 80)
    for size in (2_000, 8):
        found = similar_documents(df, group_rows=size).collect()
        assert len(found) == len(docs) + 4 and {r["doc"]: (r["n_shingles"], r["component"]) for r in found} == want
    assert similar_documents(df.limit(0)).count() == 0
    df.limit(20).write.parquet(f"{tmp_dir}/documents.parquet")
    assert shingle_groups(spark, tmp_dir).where("kept != (doc_id = component_id)").count() == 0


def test_shingles_of_short_texts():
    assert [len(shingles(text, 4)) for text in (None, " ", "a", "a b c d", "a b c d e", "a a a a a a")] == [0, 0, 1, 1, 2, 1]


def test_embeddings_without_finite_components_are_left_out(spark, tmp_dir):
    rows = [(i, [i / 10, (i * i % 7) / 10]) for i in range(20)] + [(20, [float("nan"), 1.0]), (21, [None, 1.0]), (22, None), (23, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_dir}/embeddings.parquet")
    found = whitened_embeddings(spark, tmp_dir).toPandas()
    assert found.columns[0] == "vec_id" and sorted(set(found["vec_id"])) == list(range(20)) and len(found) == 40

"""Exact top-k search over dense integer vectors, by MaxScore.

Dimensions are the terms and a vector's non-zero components its postings.  For
each query the terms are ordered by the most they can add to a score.  Those
which together cannot lift a vector to the query's k-th best score so far are
non-essential: only the postings of the others are traversed, and the
non-essential terms are probed, one after another, for vectors that can still
compete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id long, vec_id long, score long"


def top_k(queries, query_ids, vectors, ids, k: int, seed_rows: int = 256):
    """(row of queries, row of vectors, score) of each query's k best vectors.

    ``queries`` and ``vectors`` are integer matrices; ``ids`` must ascend.
    Ties go to the smaller id; a query's own id is no candidate.  The result
    may hold more than k vectors of a query, never fewer than its k best.
    """
    import numpy as np

    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    # Products of floats are exact below 2**53 and much faster.
    kind = np.float64 if most < 1 << 53 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)

    # The k-th best of the first rows is a score that a vector must reach.
    first = np.where(ids[:seed_rows] != query_ids[:, None], q @ v[:seed_rows].T, np.iinfo(np.int64).min // 2)
    bar = np.full(len(q), -np.inf)
    if first.shape[1] >= k:
        bar = np.partition(first, -k, axis=1)[:, -k].astype(np.float64)
    bounds = np.maximum(q * v.max(0), q * v.min(0))
    bounds = np.maximum(bounds, 0)  # a vector without a posting adds nothing
    order = np.argsort(bounds, axis=1)
    reach = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
    essential = np.ones(q.shape, bool)
    np.put_along_axis(essential, order, reach >= bar[:, None], 1)
    rest = np.where(essential, 0, bounds).sum(1)

    score = np.where(essential, q, 0) @ v.T
    at, to = np.nonzero((score + rest[:, None] >= bar[:, None]) & (ids != query_ids[:, None]))
    score, left = score[at, to], rest[at]
    for n in range(q.shape[1] - 1, -1, -1):
        term = order[at, n]
        probed = ~essential[at, term]
        if not probed.any():
            continue
        score = score + np.where(probed, q[at, term] * v[to, term], 0)
        left = left - np.where(probed, bounds[at, term], 0)
        able = score + left >= bar[at]
        at, to, score, left = at[able], to[able], score[able], left[able]
    best = np.lexsort((to, -score, at))
    at, to, score = at[best], to[best], score[best]
    start = np.searchsorted(at, at)
    top = np.arange(len(at)) - start < k
    return at[top], to[top], score[top].astype(np.int64)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    query_rows: int = 2_048,
    block_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` highest inner products of each query among all other vectors.

    ``vectors`` holds integer arrays; rows where ``is_query`` holds are also
    queries.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores rank by smaller id, and a query with fewer candidates gets
    fewer rows.  Null arrays take no part, arrays of different lengths do not
    meet, and of rows that repeat an id one counts.

    Queries and vectors are cut into blocks by a hash of the id; each block of
    queries meets each block of vectors in one group, and the blocks' best are
    merged.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("vector is not null")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, blocks = max(1, -(-n_queries // query_rows)), max(1, -(-n // block_rows))

    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select(block(query_blocks).alias("q"), every(blocks).alias("v"), "id", "vector", "asks")
    held = rows.select(every(query_blocks).alias("q"), block(blocks).alias("v"), "id", "vector", F.lit(False).alias("asks"))

    def best(group):
        import numpy as np
        import pandas as pd

        asks = group["asks"].to_numpy(bool)
        ids = group["id"].to_numpy(np.int64)
        matrix = np.stack(group["vector"].to_numpy())
        q_ids, order = np.unique(ids[asks], return_index=True)
        q = matrix[asks][order]
        v_ids, order = np.unique(ids[~asks], return_index=True)
        v, found = matrix[~asks][order], []
        for at in range(0, len(q) if len(v) else 0, 256):
            a, b, score = top_k(q[at : at + 256], q_ids[at : at + 256], v, v_ids, k)
            found.append(pd.DataFrame({"query_id": q_ids[at : at + 256][a], "vec_id": v_ids[b], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = asked.union(held).groupBy("q", "v", F.size("vector")).applyInPandas(best, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

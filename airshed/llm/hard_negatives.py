"""Hard-negative mining over integer vectors, with exact scores from float32 products.

Scores are inner products computed in a residue number system: components are
reduced modulo a few small primes, so that every product matrix stays exact in
float32, and the Chinese remainder theorem gives the signed score back.  An
anchor's positives are its best rows of the same label; its negatives are the
best rows of other labels whose score lies in a window below the positive's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored

#: Whole numbers up to this are exact in float32.
EXACT = 1 << 24
#: Dimensions multiplied at a time; longer vectors add up several residues.
DIMENSIONS = 1_024
POSITIVES = "anchor_id long, positive_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def moduli(dimensions: int, bound: int) -> list[int]:
    """Odd primes whose product exceeds twice ``bound``, the largest that keep float32 products exact."""
    half = int((EXACT / max(1, min(dimensions, DIMENSIONS))) ** 0.5)
    chosen, product, p = [], 1, min(2 * half - 1, 4_093)
    while product <= 2 * bound:
        if all(p % x for x in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
        p -= 2
    return chosen


def balanced(x, p: int):
    """The residue of ``x`` modulo the odd ``p`` that is nearest to zero."""
    return (x + p // 2) % p - p // 2


def exact_scores(a, b):
    """Inner products of the rows of two int64 matrices, as int64."""
    import numpy as np

    bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if bound >= 1 << 52:
        raise ValueError("scores may exceed 2**52")
    score, radix = np.zeros((len(a), len(b)), np.int64), 1
    for p in moduli(a.shape[1], bound):
        x, y = balanced(a, p).astype(np.float32), balanced(b, p).astype(np.float32)
        residue = -score
        for at in range(0, a.shape[1], DIMENSIONS):
            residue += (x[:, at : at + DIMENSIONS] @ y[:, at : at + DIMENSIONS].T).astype(np.int64)
        score += radix * balanced(residue % p * pow(radix, -1, p), p)
        radix *= p
    return score


def best_columns(score, allowed, k: int):
    """(row, column) of the ``k`` highest allowed scores in each row, ties to smaller columns."""
    import numpy as np

    least = np.iinfo(np.int64).min
    score = np.where(allowed, score, least)
    if score.shape[1] > k:
        allowed = allowed & (score >= np.partition(score, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[top], column[top]


def _in_blocks(anchors: DataFrame, rows: DataFrame, anchor_rows: int, block_rows: int):
    """Groups in which every block of anchors meets every block of rows once."""
    n_anchors, n = anchors.count(), rows.count()
    anchor_blocks, blocks = max(1, -(-n_anchors // anchor_rows)), max(1, -(-n // block_rows))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", F.lit(True).alias("asks"), block(anchor_blocks).alias("a"), every(blocks).alias("b"))
    held = rows.select("*", F.lit(False).alias("asks"), every(anchor_blocks).alias("a"), block(blocks).alias("b"))
    return asked.unionByName(held, allowMissingColumns=True).groupBy("a", "b", F.size("vector"))


def _scored(group, part: int = 256):
    """For some anchors of a group at a time: the anchors, all rows by id, scores, and which labels and ids agree."""
    import numpy as np

    anchors, rows = group[group["asks"]], group[~group["asks"]].sort_values("id")
    if len(anchors) and len(rows):
        vectors, ids, labels = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy(), rows["label"].to_numpy()
        for at in range(0, len(anchors), part):
            some = anchors.iloc[at : at + part]
            score = exact_scores(np.stack(some["vector"].to_numpy()), vectors)
            yield some, ids, score, some["label"].to_numpy()[:, None] == labels, some["id"].to_numpy()[:, None] == ids


def _joined(parts: list, schema: str):
    import pandas as pd

    names = [field.split()[0] for field in schema.split(", ")]
    return pd.concat(parts) if parts else pd.DataFrame({name: [] for name in names}, dtype="int64")


def _positives(k: int):
    def find(group):
        import pandas as pd

        found = []
        for anchors, ids, score, alike, own in _scored(group):
            row, column = best_columns(score, alike & ~own, k)
            pairs = {"anchor_id": anchors["id"].to_numpy()[row], "positive_id": ids[column], "score": score[row, column]}
            found.append(pd.DataFrame(pairs))
        return _joined(found, POSITIVES)

    return find


def _negatives(k: int, low: int, high: int):
    def find(group):
        import numpy as np
        import pandas as pd

        found = []
        for anchors, ids, score, alike, _ in _scored(group):
            anchor = np.repeat(np.arange(len(anchors)), anchors["positive_ids"].map(len))
            positive, bar = (np.concatenate(anchors[c].to_numpy()) for c in ("positive_ids", "positive_scores"))
            for at in range(0, len(anchor), 256):
                some, limit = anchor[at : at + 256], bar[at : at + 256, None]
                near = (low * limit <= 100 * score[some]) & (100 * score[some] <= high * limit)
                row, column = best_columns(score[some], near & ~alike[some], k)
                pairs = {
                    "anchor_id": anchors["id"].to_numpy()[some[row]],
                    "positive_id": positive[at + row],
                    "positive_score": bar[at + row],
                    "negative_id": ids[column],
                    "negative_score": score[some[row], column],
                }
                found.append(pd.DataFrame(pairs))
        return _joined(found, NEGATIVES)

    return find


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
    anchor_rows: int = 2_048,
    block_rows: int = 8_192,
) -> DataFrame:
    """The hardest usable negatives of each anchor for each of its positives.

    ``vectors`` holds integer arrays and labels; rows where ``is_anchor`` holds
    are anchors, and all rows are candidates.  An anchor's positives are its
    ``positives`` best other rows of its label.  For each of them, the negatives
    are the ``negatives`` best rows of other labels that score between the two
    percentages of ``window`` of the positive's score; both ends count.  Equal
    scores rank by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or a
    vector take no part, nor do vectors that hold a null; vectors of different
    lengths do not meet.  Of rows that repeat an id, the one with the smallest
    label and vector counts.  Anchors without positives or negatives, and empty
    tables, give no rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    whole = F.forall("vector", lambda x: x.isNotNull())
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = stored(one.select("id", "row.*"), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    found = _in_blocks(anchors, rows, anchor_rows, block_rows).applyInPandas(_positives(positives), POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    kept = top.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("top"))
    listed = kept.select("id", F.col("top.positive_id").alias("positive_ids"), F.col("top.score").alias("positive_scores"))
    asking = stored(anchors.join(listed, "id"), "anchors")

    found = _in_blocks(asking, rows, anchor_rows, block_rows).applyInPandas(_negatives(negatives, *window), NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters to a packing, so the search
runs over that histogram (one entry per length, however large the corpus is)
and its plan is applied to the pieces in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored, texts
from airshed.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids, one row each.

    A document's ids are those of its whole text and ``end_id``; a null text is
    an empty one.  Longer documents are cut so that only their first piece is
    shorter.  Rows without an id are left out.  ``start`` counts the document's ids before the piece, ``ids``
    holds little-endian unsigned 32-bit ids.  No documents give no rows.
    """
    end = end_id.to_bytes(4, "little")

    def cut(frames):
        import pandas as pd

        # Fewer words than by default, as other work shares the worker's memory.
        encode = encoder(tokenizer, 60_000).encode
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                rows, part = [], frame.iloc[at : at + 1_000]
                for doc, ids in zip(part["doc"], encode([t if isinstance(t, str) else None for t in part["text"]])):
                    ids += end
                    n = len(ids) // 4
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, to in enumerate(ends):
                        at_id = max(0, to - capacity) if piece else 0
                        data = ids[4 * at_id : 4 * to]
                        rows.append((doc, piece, at_id, to - at_id, data, zlib.crc32(data)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return texts(docs, id_col, text_col).mapInPandas(cut, PIECES)


Filling = tuple[tuple[int, int], ...]


def fillings(counts: dict[int, int], lengths: list[int], room: int, keep: int, effort: int) -> list[tuple[int, Filling]]:
    """The best ways to fill ``room``: up to ``keep`` of (waste, ((length, pieces), ...)).

    Depth-first, longest pieces first, so that the first way found is the
    best-fit one.  A way to which another piece could be added is dominated by
    the fuller one and never listed.  The search stops at a full filling once
    it has ``keep`` of them, or after ``effort`` steps.
    """
    found: list[tuple[int, Filling]] = []
    descending = [-x for x in lengths]
    steps = 0

    def fill(first: int, left: int, chosen: Filling) -> bool:
        nonlocal steps
        steps += 1
        first = max(first, bisect_left(descending, -left))
        for i in range(first, len(lengths)):
            x = lengths[i]
            for n in range(min(counts[x], left // x), 0, -1):
                if fill(i + 1, left - n * x, (*chosen, (x, n))) or steps > effort:
                    return True
        taken = dict(chosen)
        least = next((x for x in reversed(lengths) if counts[x] > taken.get(x, 0)), left + 1)
        if least > left:
            found.append((left, chosen))
        return not left and sum(not waste for waste, _ in found) >= keep

    fill(0, room, ())
    return sorted(found, key=lambda f: (f[0], sum(n for _, n in f[1])))[:keep]


def plan_sequences(
    histogram: dict[int, int], capacity: int, keep: int = 2, effort: int = 300, nodes: int = 1_000
) -> list[tuple[Filling, int]]:
    """Bin completion over a histogram of lengths: [(pieces of a sequence, how many such)].

    Each branch completes the longest piece left with one of its undominated
    fillings, for as many sequences as the pieces last or for one.  The first
    descent takes best-fit fillings and is the first incumbent; later branches
    are pruned as soon as their waste rules out fewer sequences.  The search
    ends when the count meets the lower bound, or after ``nodes`` branches
    beyond the first descent, with the best plan so far.
    """
    counts = {x: n for x, n in histogram.items() if n}
    if any(not 0 < x <= capacity for x in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    total = sum(x * n for x, n in counts.items())
    least = -(-total // capacity)
    best: list[tuple[Filling, int]] = []
    best_n = sum(counts.values()) + 1
    path: list[tuple[Filling, int]] = []
    used = wasted = visited = 0

    def choices() -> Iterator[tuple[int, Filling, int]]:
        lengths = sorted((x for x, n in counts.items() if n), reverse=True)
        top = lengths[0]
        counts[top] -= 1
        shorter = [x for x in lengths if x <= capacity - top]
        ways = fillings(counts, shorter, capacity - top, keep, effort)
        if ways[0][0] and not best:
            ways = fillings(counts, shorter, capacity - top, keep, 50 * effort)
        counts[top] += 1
        whole = []
        for waste, way in ways:
            parts = dict(way)
            parts[top] = parts.get(top, 0) + 1
            whole.append((waste, tuple(parts.items()), min(counts[x] // n for x, n in parts.items())))
        yield from whole
        yield from ((waste, way, 1) for waste, way, times in whole if times > 1)

    stack = [choices()] if counts else []
    while stack:
        step = next(stack[-1], None)
        if step is None or (best and visited > nodes):
            stack.pop()
            if path and len(path) > len(stack) - 1 and stack:
                way, times = path.pop()
                used -= times
                wasted -= times * (capacity - sum(x * n for x, n in way))
                for x, n in way:
                    counts[x] += n * times
            continue
        waste, way, times = step
        visited += bool(best)
        if wasted + waste * times > (best_n - 1) * capacity - total:
            continue
        for x, n in way:
            counts[x] -= n * times
        path.append((way, times))
        used += times
        wasted += waste * times
        if any(counts.values()):
            stack.append(choices())
            continue
        if used < best_n:
            best, best_n = list(path), used
        if used == least:
            break
        path.pop()
        used -= times
        wasted -= waste * times
        for x, n in way:
            counts[x] += n * times
    return best


def pack(pieces: DataFrame, capacity: int, rows_per_block: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces fill each sequence without gaps from offset 0.  ``pieces`` must hold a
    unique number ``row``, which the result leaves out, and be cheap to read
    repeatedly, such as a stored table.  Only the numbers and lengths are placed; the
    pieces themselves are joined with their places.  Pieces of a length are numbered
    in blocks, so that a length which most pieces share is spread over many tasks.  No
    pieces give no rows.
    """
    import numpy as np

    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = max(1, -(-max(histogram.values(), default=0) // rows_per_block))
    placed, first, seen = [], 0, dict.fromkeys(histogram, 0)
    for way, times in plan_sequences(histogram, capacity):
        offset = 0
        for x, n in way:
            placed.append((x, seen[x], first, n, offset))
            seen[x] += n * times
            offset += n * x
        first += times
    placed.sort()
    # Of each run of same-length pieces: length and first number as one key, first sequence, pieces in a sequence, offset.
    plan = np.array([(x << 44 | number, *rest) for x, number, *rest in placed], np.int64).reshape(-1, 4)

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    narrow = pieces.select("row", F.col("length").cast("long").alias("length"), block)
    number = F.row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = narrow.groupBy("length", "block").count()
    bases = bases.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    numbered = narrow.withColumn("number", number).join(bases, ["length", "block"])

    def place(frames):
        import gc

        import pandas as pd

        # The worker may still hold the words that it remembered while encoding.
        encoder.cache_clear()
        gc.collect()
        for frame in frames:
            length, number = frame["length"].to_numpy(), frame["number"].to_numpy()
            key, sequence, n, offset = plan[np.searchsorted(plan[:, 0], length << 44 | number, "right") - 1].T
            nth = number - (key & ((1 << 44) - 1))
            yield pd.DataFrame({"row": frame["row"], "sequence_id": sequence + nth // n, "offset": offset + nth % n * length})

    numbered = numbered.select("row", "length", (F.col("number") + F.col("base")).alias("number"))
    places = stored(numbered.mapInPandas(place, "row long, sequence_id long, offset long"), "places")
    return pieces.join(places, "row").drop("row")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents into token pieces and place them in sequences."""
    pieces = cut_documents(docs, tokenizer, capacity, end_id).withColumn("row", F.monotonically_increasing_id())
    return pack(stored(pieces, "pieces"), capacity)

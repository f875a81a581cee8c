"""Removing every passage of a given length that the corpus holds twice.

A suffix array of the whole corpus would be many times its size, so only places
that can matter are sorted.  Each window of ``length`` bytes picks an anchor, a
shorter run of its own bytes chosen by their content, so equal windows have
equal anchors.  Windows next to each other mostly share one, and such a run of
windows is a single row.  Runs whose anchor occurs once hold no repeat; runs
with equal text are repeats of each other.  The texts that remain have one
anchor but different surroundings.  A repeat covers at least half of the bytes
that a window adds to its anchor on one side of it, so only texts that share
that much on either side with another one are sorted, per anchor, by
bucket-pointer refinement.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored, texts

CHUNK = 1 << 20  # bytes handled at a time; less than 2**24


def repeated_windows(data: bytes, starts, length: int):
    """Which of ``starts`` have the same ``length`` bytes after them as another one.

    Suffixes are put into buckets by their first bytes; a suffix's bucket
    pointer is where its bucket begins in the sorted order.  Every bucket of
    several suffixes is then refined by sorting on the pointers of the suffixes
    one bucket depth further on, which the round before has refined.  A round
    doubles the depth; the last one stops at exactly ``length`` bytes.
    """
    import numpy as np

    n = len(data)
    depth = min(8, length)
    heads = np.ndarray(n, ">u8", data + bytes(8), strides=(1,)).astype(np.uint64) >> np.uint64(64 - 8 * depth)
    order = np.argsort(heads)
    begins = np.flatnonzero(np.concatenate([[True], np.diff(heads[order]) != 0])) if n else order
    sizes = np.diff(begins, append=n)
    pointer = np.empty(n, np.int64)
    pointer[order] = np.repeat(begins, sizes)
    open_ = order[np.repeat(sizes > 1, sizes)]
    while depth < length and len(open_):
        step = min(depth, length - depth)
        old = pointer[open_]
        key = old << 32 | pointer[np.minimum(open_ + step, n - 1)]
        by = np.argsort(key)
        open_, old, key = open_[by], old[by], key[by]
        at = np.arange(len(by))
        first = lambda changes: np.maximum.accumulate(np.where(np.concatenate([[True], changes]), at, 0))
        bucket, part = first(np.diff(old) != 0), first(np.diff(key) != 0)
        pointer[open_] = old + part - bucket
        open_ = open_[np.bincount(part, minlength=len(by))[part] > 1]
        depth += step
    _, index, count = np.unique(pointer[starts], return_inverse=True, return_counts=True)
    return count[index] > 1


@lru_cache(maxsize=4)
def _kept_bytes(width: int) -> int:
    return (1 << 8 * width) - 1


def anchored_runs(data: bytes, limits, length: int, anchor: int):
    """Runs of windows with a common anchor: arrays (first start, starts, anchor).

    ``limits`` holds (begin, end) of the texts in ``data``; windows stay within
    one.  A window's anchor is the place of its least value of a hash over a few
    bytes, the leftmost of equals, among those followed by ``anchor`` bytes.
    """
    import numpy as np

    span = length - anchor + 1
    n = len(data)
    starts = [np.arange(a, b - length + 1) for a, b in limits if b - a >= length]
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, none
    heads = np.ndarray(n, "<u8", data + bytes(8), strides=(1,)) & np.uint64(_kept_bytes(min(8, anchor)))
    heads = heads * np.uint64(0x9E3779B97F4A7C15)
    heads ^= heads >> np.uint64(32)
    heads *= np.uint64(0xD6E8FEB86659FD93)
    key = heads & np.uint64(0xFFFFFFFFFF000000) | np.arange(n, dtype=np.uint64)
    # Sliding minimum: each window spans the end of one block and the beginning of the next.
    key = np.concatenate([key, np.full(-n % span + span, ~np.uint64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(key, axis=1).ravel()
    behind = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.concatenate(starts)
    anchors = (np.minimum(behind[starts], ahead[starts + span - 1]) & np.uint64(0xFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return starts[new], np.diff(new, append=len(starts)), anchors[new]


def _find_runs(length: int, anchor: int):
    side = -(-(length - anchor) // 2)

    def find(frames):
        import numpy as np
        import pandas as pd
        from xxhash import xxh3_64_intdigest, xxh32_intdigest

        def side_hash(data, a, b, whole):
            return xxh32_intdigest(data[a:b]) if whole else -1

        def runs(parts):
            data = b"".join(p[2] for p in parts)
            ends = np.cumsum([len(p[2]) for p in parts])
            begins = ends - [len(p[2]) for p in parts]
            first, count, at = anchored_runs(data, zip(begins.tolist(), ends.tolist()), length, anchor)
            text = np.searchsorted(ends, first, "right")
            places = list(zip(first.tolist(), (first + count + length - 1).tolist(), at.tolist()))
            return pd.DataFrame(
                {
                    "doc": np.array([p[0] for p in parts], np.int64)[text],
                    "start": first - begins[text] + np.array([p[1] for p in parts], np.int64)[text],
                    "windows": count,
                    "anchor": np.array([xxh3_64_intdigest(data[a : a + anchor]) for _, _, a in places], np.uint64).view(np.int64),
                    "span": np.array([xxh3_64_intdigest(data[s:e], a - s) for s, e, a in places], np.uint64).view(np.int64),
                    "before": np.array([side_hash(data, a - side, a, a - side >= s) for s, _, a in places], np.int64),
                    "after": np.array([side_hash(data, a + anchor, a + anchor + side, a + anchor + side <= e) for _, e, a in places], np.int64),
                }
            )

        for frame in frames:
            parts, size = [], 0
            for doc, text in zip(frame["doc"], frame["text"]):
                data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                for at in range(0, max(0, len(data) - length + 1), CHUNK):
                    parts.append((doc, at, data[at : at + CHUNK + length - 1]))
                    size += len(parts[-1][2])
                    if size > CHUNK:
                        yield runs(parts)
                        parts, size = [], 0
            if parts:
                yield runs(parts)

    return find


def _cut_texts(length: int):
    """Texts of the wanted runs of each document."""

    def cut(frames):
        import pandas as pd

        for frame in frames:
            rows = []
            for doc, text, wanted in zip(frame["doc"], frame["text"], frame["wanted"]):
                data = text.encode("utf-8", "surrogatepass")
                for run in wanted:
                    a, n = run["start"], run["windows"]
                    rows.append((run["anchor"], doc, a, data[a : a + n + length - 1]))
            yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "data"])

    return cut


def _sort_texts(length: int, max_bytes: int):
    """Streams run texts sorted by anchor and gives the runs of repeated windows."""

    def repeats(rows):
        import numpy as np
        import pandas as pd

        sizes = rows["data"].map(len).to_numpy(np.int64)
        ends = np.cumsum(sizes)
        windows = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        again = repeated_windows(b"".join(rows["data"]), (ends - sizes)[row] + nth, length)
        row, nth = row[again], nth[again]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(nth, prepend=-2) != 1))
        start = rows["start"].to_numpy()[row[new]] + nth[new]
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[row[new]], "start": start, "windows": np.diff(new, append=len(row))})

    def sort(frames):
        import numpy as np
        import pandas as pd

        rest, size = [], 0
        for frame in frames:
            for at in range(0, len(frame), 2_000):
                part = frame.iloc[at : at + 2_000]
                rest.append(part)
                size += part["data"].map(len).sum()
                if size > max_bytes:
                    rows = pd.concat(rest, ignore_index=True)
                    key = rows["anchor"].to_numpy()
                    last = int(np.searchsorted(key, key[-1]))  # the last anchor may go on
                    if last:
                        yield repeats(rows[:last].reset_index(drop=True))
                        rows = rows[last:]
                    rest, size = [rows], rows["data"].map(len).sum()
        if rest:
            yield repeats(pd.concat(rest, ignore_index=True))

    return sort


def _hash_windows(length: int):
    def each(frames):
        import numpy as np
        import pandas as pd
        from xxhash import xxh3_128_digest

        for frame in frames:
            for doc, start, data in zip(frame["doc"], frame["start"], frame["data"]):
                n = len(data) - length + 1
                digests = [xxh3_128_digest(data[i : i + length]) for i in range(n)]
                yield pd.DataFrame({"doc": doc, "start": start + np.arange(n), "digest": digests})

    return each


def repeated_passages(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", anchor_texts: int = 20_000
) -> DataFrame:
    """``doc``, ``start``, ``windows``: runs of bytes at which a repeated string of ``length`` bytes starts.

    A string counts as repeated if it starts anywhere else too, in the same
    document or another; overlapping ones count.  Texts are read as UTF-8.  A run
    may be listed twice.  Anchors with over ``anchor_texts`` different
    surroundings are settled by hashes of their windows, which spread over all
    tasks, instead of by sorting them together.
    """
    named = texts(docs, id_col, text_col)
    anchor = max(1, length // 3)
    schema = "doc long, start long, windows long, anchor long, span long, before long, after long"
    runs = stored(named.mapInPandas(_find_runs(length, anchor), schema), "runs")

    spans = runs.groupBy("anchor", "span").agg(
        F.count("*").alias("places"),
        F.min("doc").alias("doc"),
        F.min_by("start", "doc").alias("start"),
        F.min("windows").alias("windows"),
        F.min("before").alias("before"),
        F.min("after").alias("after"),
    )
    spans = stored(spans, "spans")
    equal = runs.join(spans.where("places > 1").select("anchor", "span"), ["anchor", "span"])
    several = spans.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    near = stored(spans.join(several, "anchor"), "near")
    open_ = near
    for side in ("before", "after"):
        shared = near.where(F.col(side) >= 0).groupBy("anchor", side).agg(F.count("*").alias(f"{side}_texts"))
        open_ = open_.join(shared.where(f"{side}_texts > 1"), ["anchor", side], "left")
    open_ = open_.where("before_texts > 1 or after_texts > 1").select("doc", "anchor", "start", "windows", "texts")

    wanted = F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")

    def run_texts(rows: DataFrame) -> DataFrame:
        chosen = named.join(rows.groupBy("doc").agg(wanted), "doc")
        return chosen.mapInPandas(_cut_texts(length), "anchor long, doc long, start long, data binary")

    sorted_texts = run_texts(open_.where(F.col("texts") <= anchor_texts)).repartition("anchor").sortWithinPartitions("anchor")
    place = "doc long, start long, windows long"
    found = equal.select("doc", "start", "windows").union(sorted_texts.mapInPandas(_sort_texts(length, CHUNK), place))
    large = open_.where(F.col("texts") > anchor_texts)
    if not large.isEmpty():
        windows = stored(run_texts(large).mapInPandas(_hash_windows(length), "doc long, start long, digest binary"), "windows")
        again = windows.groupBy("digest").count().where("count > 1").select("digest")
        found = found.union(windows.join(again, "digest").select("doc", "start", F.lit(1).cast("long")))
    return found


def without_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Every row with an id as ``doc``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the removed runs of bytes as (start, stop), separate and in
    order; ``kept`` holds the bytes that stay, which may cut a character.  Null
    is an empty text.  Ids should be unique; a repeated row is a copy, and loses
    what any row of its id loses.
    """

    def cut(frames):
        for frame in frames:
            n_bytes, removed, kept = [], [], []
            for text, runs in zip(frame["text"], frame["runs"]):
                data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                gone: list[list[int]] = []
                for run in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in (runs if runs is not None else ())):
                    if gone and run[0] <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], run[1])
                    else:
                        gone.append(list(run))
                edges = [0, *(x for run in gone for x in run), len(data)]
                n_bytes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield frame[["doc"]].assign(n_bytes=n_bytes, removed=removed, kept=kept)

    found = repeated_passages(docs, length, id_col, text_col, **limits)
    runs = found.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    named = texts(docs, id_col, text_col)
    schema = "doc long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return named.join(runs, "doc", "left").mapInPandas(cut, schema)

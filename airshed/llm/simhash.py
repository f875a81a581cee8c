"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found without comparing all
pairs.  Each fingerprint is mapped to the bit counts of its 2-bit segments:
the Manhattan distance of two such vectors never exceeds the number of
differing bits.  Vectors are laid on a grid whose cells fix the counts of some
bands of segments, chosen so that any two vectors within the distance share a
cell; in a cell, the distance of counts rules out most pairs and the exact bit
distance decides on the rest.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import components
from airshed.llm.tables import stored, texts

ODD_BITS = 0x5555555555555555
#: Bands whose counts a grid cell fixes.
FIXED = 3


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 without words.

    Words are what white space separates, A-Z lower-cased.  A text of fewer
    words is one shingle.  A bit is set if over half of the shingles' XXH64
    hashes (seed 42) have it.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        to = min(n, at + (1 << 16))
        spans = zip(starts[at:to].tolist(), ends[at + min(shingle, len(words)) - 1 :].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``fingerprint`` (its 64 bits as a long) of every row with an id."""
    import numpy as np

    def run(frames):
        for frame in frames:
            texts = (t if isinstance(t, str) else None for t in frame.pop("text"))
            yield frame.assign(fingerprint=np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return texts(docs, id_col, text_col).mapInPandas(run, "doc long, fingerprint long")


def segment_counts(prints):
    """Bit counts of the 32 two-bit segments of each fingerprint, two bits a count."""
    import numpy as np

    odd = np.uint64(ODD_BITS)
    return (prints & odd) + (prints >> np.uint64(1) & odd)


def count_distance(x, y):
    """Manhattan distance of two packed vectors of segment counts."""
    import numpy as np

    # With counts as unary codes (0: 00, 1: 01, 2: 11), differing bits are differences of counts.
    odd, one = np.uint64(ODD_BITS), np.uint64(1)
    unary = lambda v: v | (v >> one & odd)
    return np.bitwise_count(unary(x) ^ unary(y))


def grid_cells(prints, distance: int):
    """(cells, rows): the grid cells of each fingerprint, as long keys.

    Counts are cut into ``distance + FIXED`` bands.  Two vectors within the
    distance differ in at most ``distance`` bands, so they agree in at least
    ``FIXED`` and share the cell of those.
    """
    import numpy as np

    counts = segment_counts(prints)
    bands = np.array_split(np.arange(32), distance + FIXED)
    masks = [sum(3 << 2 * int(i) for i in band) for band in bands]
    cells = []
    for k, chosen in enumerate(combinations(masks, FIXED)):
        mixed = ((counts & np.uint64(sum(chosen))) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
        cells.append((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9))
    return np.stack(cells, 1).view(np.int64)


def spanning_links(cell, prints, distance: int):
    """Links (i, j) that connect the rows of each cell just as all its close pairs would.

    ``cell`` must be sorted.  Rows are compared with the next, the second next
    and so on in their cell; as soon as many close pairs are known, they are
    reduced to one link from each row to the first of its component.
    """
    import numpy as np

    n = len(cell)
    root = np.arange(n)
    counts = segment_counts(prints)
    left, right, held = [], [], 0

    def merge() -> None:
        nonlocal root, left, right, held
        if held:
            a, b = np.concatenate(left), np.concatenate(right)
            while True:
                x, y = root[a], root[b]
                apart = x != y
                if not apart.any():
                    break
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while (root != root[root]).any():
                    root = root[root]
        left, right, held = [], [], 0

    at, step = np.arange(n), 0
    while True:
        step += 1
        at = at[at + step < n]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[count_distance(counts[at], counts[at + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held > 1_000_000:
            merge()
    merge()
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _cells(distance: int):
    def lay(frames):
        import numpy as np
        import pandas as pd

        for frame in frames:
            p = frame["fingerprint"].to_numpy(np.int64)
            cells = grid_cells(p.view(np.uint64), distance)
            yield pd.DataFrame({"cell": cells.ravel(), "fingerprint": np.repeat(p, cells.shape[1])})

    return lay


def _links(distance: int, cell_rows: int):
    """Streams rows sorted by cell.  Gives links (block -1), but for a larger
    cell its own rows (cell, fingerprint, number of their block of rows)."""

    def link(frames):
        import numpy as np
        import pandas as pd

        def linked(rows):
            prints = rows["fingerprint"].to_numpy(np.int64)
            i, j = spanning_links(rows["cell"].to_numpy(), prints.view(np.uint64), distance)
            return pd.DataFrame({"a": prints[i], "b": prints[j], "block": -1})

        def put_off(rows):
            return pd.DataFrame({"a": rows["cell"], "b": rows["fingerprint"], "block": block})

        rest, large, block = pd.DataFrame({"cell": [], "fingerprint": []}, dtype=np.int64), None, 0
        for frame in frames:
            rest = pd.concat([rest, frame], ignore_index=True)
            if rest.empty:
                continue
            cell = rest["cell"].to_numpy()
            if large is not None and cell[-1] != large:
                n = np.searchsorted(cell, large, "right")
                yield put_off(rest[:n])
                rest, cell, large, block = rest[n:], cell[n:], None, 0
            n = np.searchsorted(cell, cell[-1])
            yield linked(rest[:n])
            rest = rest[n:]
            if len(rest) > cell_rows:
                yield put_off(rest)
                rest, large, block = rest[:0], cell[-1], block + 1
        yield linked(rest) if large is None else put_off(rest)

    return link


def near_links(prints: DataFrame, distance: int, cell_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has one column, ``fingerprint``, without repeats.  Cells of over
    ``cell_rows`` fingerprints are cut into blocks, and every two blocks of a
    cell are compared in a group of their own.
    """
    schema = "a long, b long, block int"
    by_cell = lambda df: df.repartition("cell").sortWithinPartitions("cell")
    spread = prints.mapInPandas(_cells(distance), "cell long, fingerprint long")
    found = stored(by_cell(spread).mapInPandas(_links(distance, cell_rows), schema), "links")
    links = found.where("block < 0").select("a", "b")
    large = found.where("block >= 0").select(F.col("a").alias("cell"), F.col("b").alias("fingerprint"), "block")
    if large.isEmpty():
        return links
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    pairs = large.join(large.groupBy("cell").agg(F.max("block").alias("last")), "cell").select("*", other)
    pair = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    pairs = by_cell(pairs.select(pair.alias("cell"), "fingerprint"))
    return links.union(pairs.mapInPandas(_links(distance, 1 << 62), schema).select("a", "b"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc``, ``fingerprint`` and ``component`` of every row with an id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component`` is the smallest id reachable over links, its own included.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Equal fingerprints are one node, however many documents share them.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("least")), "nodes")
    roots = components(near_links(nodes.select("fingerprint"), distance))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(least, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("doc", "fingerprint", "component")

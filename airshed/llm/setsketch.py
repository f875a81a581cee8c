"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set of shingles is summed up in registers: each holds the least of
the set's exponentially distributed hashes, truncated to a power of a base close
to 1.  Registers of a union are the larger ones of its parts, and the share of
equal registers grows with the similarity of two sets.  Documents that agree in
some band of registers are candidates; the likelihood of their registers, given
the sizes of the sets, rules most of them out, and the full sets decide.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import components
from airshed.llm.tables import stored, texts

#: Registers of a sketch, base and rate of their scale, and largest value.
REGISTERS, BASE, RATE, LARGEST = 256, 1.001, 20.0, (1 << 16) - 1
#: Chance that a pair at the limit of similarity shares no band, were bands independent.  As
#: they share registers, it is some millionths; more similar pairs are missed far more rarely.
MISSED = 1e-8
#: Standard errors by which an estimate may fall short of the limit.
MARGIN = 5


def shingles(text: str | None, length: int):
    """Sorted distinct XXH64 hashes of a text's word shingles.

    Words are what white space separates, A-Z lower-cased.  Fewer words than
    ``length`` are one shingle; a text without words has none.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[length:], at] if len(words) >= length else starts[:0] + [at] * bool(words)
    return np.unique(np.array([xxh64_intdigest(joined[a : b - 1]) for a, b in zip(starts, ends)], np.uint64))


def registers(sets: list):
    """SetSketch registers of several non-empty sets of 64-bit hashes, one row each."""
    import numpy as np

    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(1).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in factors], 1)
    exponential = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, LARGEST).astype("<u2")


def likely_similarity(higher, lower, n_a, n_b):
    """Maximum-likelihood Jaccard similarity of pairs of sets with known sizes.

    ``higher`` and ``lower`` count the registers in which the first set's are
    above and below the second's.
    """
    import numpy as np

    grid = np.linspace(0, 1, 201)
    a, b = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    # Chance that a register of one set is above the other's, by the share of elements that only the first has.
    chance = lambda only: -np.log1p(-np.clip(only, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    above, below = chance(a - b * grid), chance(b - a * grid)
    equal = np.log(np.maximum(1 - above - below, 1e-9)) * (REGISTERS - higher - lower)[:, None]
    likelihood = np.log(above) * higher[:, None] + np.log(below) * lower[:, None] + equal
    possible = grid <= np.minimum(a / b, b / a) + 1e-9
    return grid[np.where(possible, likelihood, -np.inf).argmax(1)]


def may_be_similar(a, b, n_a, n_b, similarity: float):
    """Which pairs of register rows may belong to sets of at least ``similarity``, and the estimates of those."""
    import numpy as np

    least = similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / REGISTERS)
    able = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-6
    # Equal registers alone rule out most pairs; a little lower, as chance equals of the scale come on top.
    able &= (a == b).sum(1) >= (least - 0.05) * REGISTERS
    able = np.flatnonzero(able)
    a, b = a[able], b[able]
    found = likely_similarity((a > b).sum(1), (a < b).sum(1), n_a[able], n_b[able])
    return able[found >= least], found[found >= least]


@cache
def bands(width: int, similarity: float):
    """Registers of each band (rows), and factors that mix their values.

    There are enough bands for all but a share of ``MISSED`` of the pairs at the
    limit of similarity to agree in one.
    """
    import numpy as np

    rng = np.random.default_rng(2)
    n = math.ceil(math.log(MISSED) / math.log1p(-(similarity**width)))
    chosen = np.stack([rng.permutation(REGISTERS)[:width] for _ in range(n)])
    return chosen, rng.integers(0, 1 << 63, (n, width), np.uint64) * np.uint64(2) + np.uint64(1)


def band_width(n_sets: int) -> int:
    """Registers in a band: one more for each tenfold number of sets, so that unlike sets meet no more often."""
    return max(7, round(math.log10(max(n_sets, 1))) + 2)


def _sketch(length: int):
    def run(frames):
        import numpy as np
        import pandas as pd
        from xxhash import xxh128_digest

        def sketched(docs, sets):
            rows = iter(registers([s for s in sets if len(s)])) if any(map(len, sets)) else iter(())
            return pd.DataFrame(
                {
                    "doc": docs,
                    "n": [len(s) for s in sets],
                    "digest": [xxh128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "registers": [next(rows).tobytes() if len(s) else None for s in sets],
                }
            )

        for frame in frames:
            docs, sets, held = [], [], 0
            for doc, text in zip(frame["doc"], frame["text"]):
                docs.append(doc)
                sets.append(shingles(text if isinstance(text, str) else None, length))
                held += len(sets[-1])
                if held > 50_000:
                    yield sketched(docs, sets)
                    docs, sets, held = [], [], 0
            if docs:
                yield sketched(docs, sets)

    return run


def _band_keys(width: int, similarity: float):
    def run(frames):
        import numpy as np
        import pandas as pd

        chosen, factors = bands(width, similarity)
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                part = frame.iloc[at : at + 1_000]
                values = np.frombuffer(b"".join(part["registers"]), "<u2").reshape(-1, REGISTERS).astype(np.uint64)
                keys = np.stack([(values[:, c] * f).sum(1) * np.uint64(2 * k + 1) for k, (c, f) in enumerate(zip(chosen, factors))], 1)
                yield pd.DataFrame({"band": keys.ravel().view(np.int64), "node": np.repeat(part["node"].to_numpy(), len(chosen))})

    return run


def _full_sets(length: int):
    def run(frames):
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                yield part[["node"]].assign(set=[shingles(text, length).tobytes() for text in part["text"]])

    return run


def _likely(similarity: float):
    """Pairs that may be similar, of rows that hold the registers and sizes of both sets."""

    def run(frames):
        import numpy as np

        matrix = lambda column: np.frombuffer(b"".join(column), "<u2").reshape(-1, REGISTERS)
        for frame in frames:
            if len(frame):
                sizes = frame["n_a"].to_numpy(), frame["n_b"].to_numpy()
                able, _ = may_be_similar(matrix(frame["registers_a"]), matrix(frame["registers_b"]), *sizes, similarity)
                yield frame[["a", "b"]].iloc[able]

    return run


def _whole_groups(frames):
    """Frames cut so that each holds whole groups of the rows, which come sorted by ``group``."""
    import pandas as pd

    held = []
    for frame in frames:
        if len(frame):
            last = frame["group"].searchsorted(frame["group"].iloc[-1])
            if held and (last or held[0]["group"].iloc[0] != frame["group"].iloc[0]):
                yield pd.concat([*held, frame[:last]], ignore_index=True)
                held = []
            elif last:
                yield frame[:last]
            held.append(frame[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _weak_links(similarity: float):
    """Few links that join all rows of a group which may be similar but lie in different components.

    Compares each row with the next, the second next and so on of its group.
    """

    def run(frames):
        import numpy as np
        import pandas as pd

        for rows in _whole_groups(frames):
            group, node, n = (rows[c].to_numpy() for c in ("group", "node", "n"))
            _, root = np.unique(np.stack([group, rows["root"]]), axis=1, return_inverse=True)
            sketch, at, step = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(-1, REGISTERS), np.arange(len(rows)), 0
            while len(at):
                step += 1
                at = at[at + step < len(rows)]
                at = at[group[at] == group[at + step]]
                apart = at[root[at] != root[at + step]]
                for i in range(0, len(apart), 10_000):
                    one = apart[i : i + 10_000]
                    able, _ = may_be_similar(sketch[one], sketch[one + step], n[one], n[one + step], similarity)
                    one = one[able]
                    links = [(a, b) for a, b in zip(one, one + step) if _merge(root, a, b)]
                    if links:
                        yield pd.DataFrame(node[np.array(links)], columns=["a", "b"])

    return run


def _merge(root, a: int, b: int) -> bool:
    """Join the components of two rows; whether they were apart."""
    old, new = root[b], root[a]
    if old != new:
        root[root == old] = new
    return old != new


def _confirmed_links(percent: int):
    """Links between rows of a group that lie in different components, confirmed on the full sets.

    A group holds one block of a family of documents, or two whose rows are
    compared with each other.  A row's likeliest partner is tried first, and none
    of a component that it is linked with by then.
    """

    def run(frames):
        import numpy as np
        import pandas as pd

        for rows in _whole_groups(frames):
            for _, part in rows.groupby("group", sort=False):
                root, block, node, n, sets = (part[c].to_numpy() for c in ("root", "block", "node", "n", "set"))
                root, across = root.copy(), block.min() != block.max()
                sketch, links = np.frombuffer(b"".join(part["registers"]), "<u2").reshape(-1, REGISTERS), []
                for i in range(len(part) - 1):
                    others = np.flatnonzero((root != root[i]) & ((block != block[i]) == across))
                    others = others[others > i]
                    if len(others):
                        own = np.full(len(others), i)
                        able, likely = may_be_similar(sketch[own], sketch[others], n[own], n[others], percent / 100)
                        for j in others[able[np.argsort(-likely, kind="stable")]]:
                            if root[i] != root[j] and alike(sets[i], sets[j], percent):
                                _merge(root, i, j)
                                links.append((node[i], node[j]))
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    return run


def alike(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sorted sets of 64-bit hashes have ``percent`` of their union in common."""
    import numpy as np

    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _similar(percent: int):
    def run(frames):
        for frame in frames:
            yield frame.loc[[alike(a, b, percent) for a, b in zip(frame["set_a"], frame["set_b"])], ["a", "b"]]

    return run


def _with_roots(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    own = roots.select("node", F.col("root").alias(name))
    return rows.join(own, "node", "left").withColumn(name, F.coalesce(name, "node"))


def _in_groups(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Add ``block`` and ``group``: each key's rows are cut into ``blocks``, and every two blocks meet in a group."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cut = rows.withColumn("blocks", blocks.cast("int")).withColumn("block", block)
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("group", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def links(sets: DataFrame, full: DataFrame, shared: DataFrame, percent: int, group_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that join similar sets directly or through others.

    First every member of a band is compared with the band's least.  Where that
    leaves a band in several components, those that may still be similar form
    families, and all pairs between the components of a family are decided.
    """
    pair, similarity = "a long, b long", percent / 100
    stars = shared.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    side = lambda df, name: df.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in df.columns])
    both = lambda pairs, df: pairs.join(side(df, "b"), "b").join(side(df, "a"), "a")
    sketches = sets.select("node", "n", "registers")
    likely = both(stars, sketches).mapInPandas(_likely(similarity), pair)
    found = stored(both(likely, full).mapInPandas(_similar(percent), pair), "links")
    roots = components(found)

    rooted = _with_roots(shared.where("size > 2").drop("size"), roots, "root")
    members = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")
    parted = rooted.groupBy("band").agg(F.min("root").alias("first"), F.max("root").alias("last"), F.count("*").alias("size"), members)
    # Bands with the same members are compared once.
    parted = parted.where("first != last").groupBy("members", "size").agg(F.min("band").alias("band"))
    rows = _in_groups(rooted.join(parted.select("band", "size"), "band"), "band", F.ceil(F.col("size") / group_rows))
    weak = _by_group(rows.select("group", "node", "root").join(sketches, "node")).mapInPandas(_weak_links(similarity), pair)
    weak = stored(weak.distinct(), "candidates")
    if weak.isEmpty():
        return found

    families = components(found.union(weak))
    rows = _with_roots(_with_roots(sketches, families, "family"), roots, "root")
    # A block holds 2,000 short documents or fewer long ones.
    size = F.ceil(F.sum(F.col("n") + 1_000) / (1_000 * group_rows)).alias("size")
    parted = rows.groupBy("family").agg(F.min("root").alias("first"), F.max("root").alias("last"), size).where("first != last")
    rows = _in_groups(rows.join(parted.select("family", "size"), "family"), "family", F.col("size"))
    rows = rows.select("group", "block", "node", "root", "n", "registers").join(full, "node")
    return found.union(_by_group(rows).mapInPandas(_confirmed_links(percent), pair))


def similar_documents(
    docs: DataFrame, shingle: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", group_rows: int = 2_000
) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component`` of every row with an id.

    Documents are linked if their sets of distinct word shingles have at least
    ``percent`` of their union in common; ``component`` is the smallest id that links
    reach, its own included.  Null texts and texts without words have no shingles and
    no links.  Rows that share an id are one document as far as links go, and each
    keeps its row.  Equal sets are one node, however many documents share them.
    ``docs`` is read twice.
    """
    from_text = texts(docs, id_col, text_col)
    sketches = from_text.mapInPandas(_sketch(shingle), "doc long, n long, digest binary, registers binary")
    sketches = stored(sketches, "sketches")
    distinct = sketches.where("n > 0").groupBy("digest")
    sets = distinct.agg(F.min("doc").alias("node"), F.first("n").alias("n"), F.first("registers").alias("registers"))
    sets = stored(sets, "sets")

    width = band_width(sets.count())
    keys = stored(sets.select("node", "registers").mapInPandas(_band_keys(width, percent / 100), "band long, node long"), "bands")
    shared = keys.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(shared, "band"), "shared")
    wanted = shared.select("node").distinct()
    full = from_text.join(wanted, F.col("doc") == F.col("node"), "inner").select("node", "text")
    full = stored(full.mapInPandas(_full_sets(shingle), "node long, set binary"), "shingles")

    roots = components(links(sets, full, shared, percent, group_rows))
    rooted = _with_roots(sets.select("digest", "node"), roots, "root")
    least = rooted.groupBy("root").agg(F.min("node").alias("component"))
    named = rooted.join(least, "root").select("digest", "component")
    found = sketches.drop("registers").join(named, "digest", "left")
    return found.select("doc", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component"))

"""A corpus as flat binary files of token ids, with 64-bit document offsets.

Layout under a folder:

* ``tokens/part-*``: the ids of all documents in ascending id order, each
  document followed by the end id, as little-endian unsigned integers of 16 or
  32 bits without any header.  The files, in name order, are one sequence.
* ``documents``: a Parquet table of ``doc_id``, ``start`` (ids before the
  document, 64 bits) and ``n_tokens`` (its end id included).

The files can be memory-mapped and sliced at any offset.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.tables import stored, texts
from airshed.llm.tokens import encoder

FILE_IDS = 16_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_bytes: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to ``folder``, which must not exist.

    Null texts are empty: their document is the end id alone.  ``id_bytes`` is 2
    for vocabularies of up to 65,536 ids, else 4.  Rows without an id are left out; rows that repeat an id are
    documents of their own, next to each other.  Spark's writer commits each
    file as a whole, so a lost executor leaves no partial ones.
    """

    def encode(frames):
        import numpy as np
        import pandas as pd

        to_ids = encoder(tokenizer)
        if to_ids.vocab_size > 1 << 8 * id_bytes:
            raise ValueError(f"{to_ids.vocab_size} ids do not fit {id_bytes} bytes")
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                part = frame.iloc[at : at + 1_000]
                found = to_ids.encode([t if isinstance(t, str) else None for t in part["text"]])
                found = [np.frombuffer(x, "<u4").astype(f"<u{id_bytes}").tobytes() for x in found]
                yield pd.DataFrame({"doc_id": part["doc"], "n_tokens": [len(x) // id_bytes + 1 for x in found], "ids": found})

    encoded = stored(texts(docs, id_col, text_col).mapInPandas(encode, "doc_id long, n_tokens long, ids binary"), "encoded")
    files = (encoded.agg(F.sum("n_tokens")).first()[0] or 0) // FILE_IDS + 1

    # The text writer puts a row's bytes as they are and the separator after them: here, the end id.
    end = end_id.to_bytes(id_bytes, "little").decode("latin-1")
    ordered = encoded.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids")
    ordered.select(F.col("ids").cast("string")).write.options(lineSep=end, encoding="ISO-8859-1").text(f"{folder}/tokens")
    _write_offsets(encoded, folder, files)


def _write_offsets(encoded: DataFrame, folder: str, files: int) -> None:
    """Each document's start: its place in its partition plus the sum of the partitions before."""

    def number(frames):
        from pyspark import TaskContext

        before = 0
        for frame in frames:
            ends = frame["n_tokens"].cumsum() + before
            yield frame[["doc_id", "n_tokens"]].assign(part=TaskContext.get().partitionId(), start=ends - frame["n_tokens"])
            before = int(ends.iloc[-1]) if len(ends) else before

    ordered = encoded.select("doc_id", "n_tokens").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "n_tokens")
    placed = ordered.mapInPandas(number, "doc_id long, n_tokens long, part int, start long")
    placed = stored(placed, "offsets")
    base, bases = 0, []
    for part, n in sorted(tuple(r) for r in placed.groupBy("part").agg(F.sum("n_tokens")).collect()):
        bases.append((part, base))
        base += n
    bases = placed.sparkSession.createDataFrame(bases, "part int, base long")
    starts = placed.join(bases, "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens")
    starts.write.parquet(f"{folder}/documents")


@lru_cache(maxsize=8)
def _open(path: str):
    """A function (offset, bytes) over a file: a memory map where the path is mounted, else ranged reads."""
    if path.startswith(("file:", "/")):
        import numpy as np

        data = np.memmap("/" + path.removeprefix("file:").lstrip("/"), np.uint8, "r")
        return lambda at, n: data[at : at + n].tobytes()
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(path)
    file = store.open_input_file(name)
    return lambda at, n: file.read_at(n, at)


def read_token_files(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (their bytes as stored) of each document."""
    listed = spark.read.format("binaryFile").load(f"{folder}/tokens").select("path", "length").collect()
    files = sorted((r["path"], r["length"]) for r in listed if r["length"])

    def read(frames):
        import numpy as np

        ends = np.cumsum([n for _, n in files])
        for frame in frames:
            ids = []
            for at, n in zip(frame["start"] * id_bytes, frame["n_tokens"] * id_bytes):
                file = int(np.searchsorted(ends, at, "right"))
                path, size = files[file]
                ids.append(_open(path)(at - int(ends[file]) + size, n))
            yield frame.assign(ids=ids)

    return spark.read.parquet(f"{folder}/documents").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")

"""Removing lines that many documents share, with DataFrame functions only.

Lines are known by 128-bit hashes; the text itself is neither shuffled nor
sorted to find repeats.  The result per document is a compressed bitmap of the
lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    """Lines of a text; a null or empty one is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks around it, A-Z lower-cased and other letters as they are."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)), F.lit(BLANKS))


def repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text", shards: int = 32
) -> DataFrame:
    """``doc`` and ``dropped`` of each document that loses lines.

    Keys of at least ``min_chars`` characters that occur in ``min_docs``
    documents or more lose all their lines but those in the document with the
    largest id.  ``dropped`` maps a number w to 64 bits: bit i stands for line
    64 w + i, from 0.  Words without a set bit are left out.

    Hashes are first counted within ``shards`` groups of documents, so that no
    task gathers a very common line.  The counts are range-partitioned by hash
    and sorted by document and position; the first entry of each hash, seen as
    they stream by, is the occurrence that stays.
    """
    line = F.posexplode(lines(F.col(text_col))).alias("pos", "line")
    found = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), line)
    found = found.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    hashed = F.struct(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")).alias("hash")
    found = stored(found.select("doc", "pos", hashed), "lines")

    shard = F.pmod(F.xxhash64("doc"), F.lit(shards)).alias("shard")
    per_doc = found.groupBy("hash", "doc").agg(F.min("pos").alias("pos"))
    counts = per_doc.groupBy("hash", shard).agg(
        F.count("*").alias("docs"), F.max("doc").alias("doc"), F.max_by("pos", "doc").alias("pos")
    )
    ranged = counts.repartitionByRange("hash")
    stream = Window.partitionBy("hash").orderBy(F.desc("doc"), "pos")
    whole = Window.partitionBy("hash")
    first = ranged.select("hash", "doc", F.row_number().over(stream).alias("nth"), F.sum("docs").over(whole).alias("docs"))
    kept = first.where((F.col("nth") == 1) & (F.col("docs") >= min_docs)).select("hash", F.col("doc").alias("keeper"))

    bit = F.expr("shiftleft(1L, cast(pos % 64 as int))")
    dropped = found.join(kept, "hash").where("doc != keeper")
    words = dropped.groupBy("doc", F.expr("pos div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def kept_text(text: Column, dropped: Column) -> Column:
    """The text without the lines that a bitmap drops; as it is, null being empty, if the bitmap is null."""
    bits = lambda i: F.coalesce(dropped[F.floor(i / 64).cast("int")], F.lit(0).cast("long"))
    stays = lambda line, i: F.call_function("getbit", bits(i), i % 64) == 0
    kept = F.array_join(F.filter(lines(text), stays), "\n")
    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(kept)


def with_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with a column ``dropped``, the bitmap of :func:`repeated_lines` or null.

    Rows that repeat an id are judged as one document; rows without one lose nothing.
    """
    bitmaps = repeated_lines(docs, id_col=id_col, text_col=text_col, **limits)
    return docs.join(bitmaps, docs[id_col] == bitmaps["doc"], "left").drop(bitmaps["doc"])


def dropped_lines(dropped: Column) -> Column:
    """How many lines a bitmap drops."""
    count = F.aggregate(F.map_values(dropped), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return F.coalesce(count, F.lit(0)).cast("long")

"""The operators of this package, applied to the tables of a data folder.

Each function takes the session and the folder that holds ``documents``,
``embeddings``, ``benchmark``, ``labels`` and ``conversations`` as Parquet.  Tokenizer files come
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.decontaminate import match_benchmark, matched_words
from airshed.llm.line_dedup import dropped_lines, kept_text, lines, with_repeated_lines
from airshed.llm.packing import pack_documents
from airshed.llm.perspectives import rotate_perspectives
from airshed.llm.pseudonyms import pseudonymize
from airshed.llm.quality import document_features, score_quality
from airshed.llm.search import search
from airshed.llm.setsketch import similar_documents
from airshed.llm.simhash import near_duplicates
from airshed.llm.suffix_dedup import without_repeated_passages
from airshed.llm.tables import stored, table
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.whitening import whiten
from airshed.session import scratch_dir


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fixed_point(spark: SparkSession, root: str, steps: int) -> DataFrame:
    """``embeddings`` with ``vector``, whole steps of 1/``steps``; null where a component is null or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")))
    return table(spark, root, "embeddings").withColumn("vector", F.when(finite, whole))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th vector by inner product of components in steps of 1/256."""
    vectors = table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return search(vectors.where(finite).withColumn("vector", whole), F.col("vec_id") % 50 == 0)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The secret comes from the environment variable ``PSEUDONYM_KEY``; without it
    a new one is drawn, and pseudonyms link values within this run only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    found = pseudonymize(table(spark, root, "documents"), key)
    return found.select(F.col("doc").alias("doc_id"), "text", "n_replaced")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to passages of 400 bytes or more that the corpus repeats."""
    found = without_repeated_passages(table(spark, root, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    packed = pack_documents(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in runs of 10 words from a benchmark item."""
    found = match_benchmark(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = matched_words(F.col("spans"))
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as flat token files and checks out each document from them."""
    import zlib

    folder = scratch_dir(spark, "tokens")
    write_token_files(table(spark, root, "documents"), folder, tokenizer("word_bpe_49k.json"))

    def digest(frames):
        import numpy as np

        for frame in frames:
            wide = [np.frombuffer(x, "<u2").astype("<u4") for x in frame.pop("ids")]
            yield frame.assign(ids_crc32=[zlib.crc32(x) for x in wide])

    return read_token_files(spark, folder).mapInPandas(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(table(spark, root, "conversations"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4 words differ in at most 4 bits."""
    found = near_duplicates(table(spark, root, "documents"), shingle=4, distance=4)
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("doc").alias("doc_id"), bits.alias("fingerprint"), F.col("component").alias("component_id"))


def fold(doc: Column) -> Column:
    """One of 5 folds by checksum of the id; fold 0 is held out."""
    return F.crc32(doc.cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of every document, learned outside the held-out fold."""
    features = stored(document_features(table(spark, root, "documents")), "features")
    labels = table(spark, root, "labels").select(F.col("doc_id").alias("doc"), F.col("quality").alias("good"))
    scores = score_quality(features.withColumn("learn", fold(F.col("doc")) != 0), labels)
    return scores.select(
        F.col("doc").alias("doc_id"),
        (fold(F.col("doc")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to lines that at least 3 documents share."""
    found = with_repeated_lines(table(spark, root, "documents"), min_chars=20, min_docs=3)
    return found.select(
        "doc_id",
        F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        dropped_lines(F.col("dropped")).alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 leading components, with unit variance, in steps of 1/64."""
    vectors = fixed_point(spark, root, 64)
    # The shift keeps steps positive; centring takes it out again.
    shifted = vectors.withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    return whiten(shifted, components=16).withColumnRenamed("id", "vec_id")


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have at least 80 % of their distinct 4-word shingles in common."""
    found = similar_documents(table(spark, root, "documents"), shingle=4, percent=80)
    kept = (F.col("doc") == F.col("component")).alias("kept")
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept)

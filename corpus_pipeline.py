"""From a raw document table to packed training sequences.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.decontaminate import decontaminate
from airshed.llm.line_dedup import kept_text, with_repeated_lines
from airshed.llm.packing import pack_documents
from airshed.llm.quality import document_features, score_quality
from airshed.llm.queries import fold, tokenizer
from airshed.llm.simhash import near_duplicates
from airshed.llm.tables import stored, table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is in the column ``doc`` of ``kept``."""
    return docs.join(kept, docs["doc_id"] == kept["doc"], "left_semi")


def _with_text(docs: DataFrame, text) -> DataFrame:
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.withColumns({c: x for c, x in changed.items() if c in docs.columns})


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Gives rows without an id, and all but the first of those that share one, new ids above the largest."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    above = (rows.agg(F.max("doc_id")).first()[0] or 0) + 1
    first = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_first")).select("_first")
    own = F.when(F.col("_first").isNull(), F.col("_row") + above).otherwise(F.col("doc_id"))
    return rows.join(first, rows["_row"] == first["_first"], "left").withColumn("doc_id", own).select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.  Every row left has an id of its own."""
    docs = with_own_ids(docs)
    features = stored(document_features(docs), "features")
    labels = table(spark, root, "labels").select(F.col("doc_id").alias("doc"), F.col("quality").alias("good"))
    scores = score_quality(features.withColumn("learn", fold(F.col("doc")) != 0), labels)
    return _only(docs, scores.where("score >= 0.3"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves a line that many documents share in one of them."""
    found = with_repeated_lines(docs)
    return _with_text(found, kept_text(F.col("text"), F.col("dropped"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return _only(docs, near_duplicates(docs).where("doc = component"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    cleaned = decontaminate(docs, table(spark, root, "benchmark"))
    return _with_text(cleaned, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places all documents, as token ids, in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs

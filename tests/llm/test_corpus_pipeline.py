"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from airshed.llm.queries import tokenizer
from airshed.llm.tokens import TextEncoder


def test_packed_sequences_hold_the_token_ids(spark):
    docs = spark.createDataFrame([(1, "Some words to train on."), (2, "")], "doc_id long, text string")
    ids = {r["doc_id"]: bytes(r["ids"]) for r in corpus_pipeline.pack(spark, docs, "").collect()}
    encode = TextEncoder(tokenizer("byte_bpe_50k.json")).encode
    assert ids == {1: encode(["Some words to train on."])[0] + bytes(4), 2: bytes(4)}


def test_rows_without_an_id_stay_and_repeated_rows_go(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    texts = ["The river rose after a week of rain in the hills.", "Bread needs flour, water, salt and some patience."]
    texts.append("Trains to the coast leave every hour from platform nine.")
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[2]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = corpus_pipeline.keep_good_text(spark, docs, tmp_dir)
    assert good.where("doc_id is not null").select("doc_id").distinct().count() == len(rows)
    found = corpus_pipeline.drop_near_duplicates(spark, good, tmp_dir).collect()
    kept = {r["text"]: r["doc_id"] for r in found}
    assert len(found) == 4 and set(kept) == {*texts, None} and kept[texts[0]] == 7 and kept[None] == 3

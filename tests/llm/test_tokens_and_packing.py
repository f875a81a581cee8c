"""Token encoding, packing and token files: equality with whole-text encoding and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from airshed.llm import packing
from airshed.llm.packing import pack_documents, plan_sequences
from airshed.llm.queries import packed_sequences
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.tokens import TextEncoder

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = ["", None, " ", "a ", "a  b", "\n", "a\n\nb", "a \n b", "\n\n\na", "x   y", "don't", "É é Σς", "<|endoftext|> x", "a\x1cb", "a\n", ".,", "a. .a"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_by_word_ids_equal_whole_text_ids(name):
    rng = random.Random(1)
    encoder = TextEncoder(path(name), max_words=60)
    texts = ODD + ["".join(rng.choice("ab \n\n  \t'sé1. ,É") for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    whole = [array("I", encoder.tokenizer.encode(t or "", add_special_tokens=False).ids).tobytes() for t in texts]
    assert encoder.encode(texts) == whole


def fewest(items, room):
    """Least number of bins, by trying every assignment."""
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for j, used in enumerate(bins):
            if used + items[i] <= room:
                place(i + 1, [*bins[:j], used + items[i], *bins[j + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_plans_use_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 8))), reverse=True)
        plan = plan_sequences(Counter(items), 20)
        used = Counter()
        for way, times in plan:
            assert sum(x * n for x, n in way) <= 20
            for x, n in way:
                used[x] += n * times
        assert used == Counter(items)
        assert sum(times for _, times in plan) == fewest(items, 20)


def test_packed_sequences_hold_every_id_once(spark):
    texts = [(i, t) for i, t in enumerate(ODD + ["word " * n for n in (3, 30, 31, 32, 33, 100)])] + [(None, "lost")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, length int")
    rows = pack_documents(docs, path(BYTES), capacity=32).collect()
    encode = TextEncoder(path(BYTES)).encode
    sequences, found = defaultdict(list), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(found[r["doc_id"]]) == 4 * r["start"] and len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] += bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == {i: encode([t])[0] + bytes(4) for i, t in texts if i is not None}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 32
    assert pack_documents(docs.limit(0), path(BYTES)).count() == 0


def test_checksums_are_those_of_packed_ids(spark, tmp_dir, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(["one", "two words", None])), "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    packed, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, capacity: packed.append(pack(pieces, capacity)) or packed[0])
    found = {r["doc_id"]: r["ids_crc32"] for r in packed_sequences(spark, tmp_dir).collect()}
    assert found == {r["doc_id"]: zlib.crc32(r["ids"]) for r in packed[0].collect()} and len(found) == 3


def test_token_files_round_trip(spark, tmp_dir):
    texts = [(100 - i, t) for i, t in enumerate(ODD * 3)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, ids int").repartition(5)
    write_token_files(docs, f"{tmp_dir}/corpus", path(WORDS))
    encoder, start = TextEncoder(path(WORDS)), 0
    rows = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_dir}/corpus").collect()}
    for doc, text in sorted(texts):
        ids = [*array("I", encoder.encode([text])[0]), 1]
        assert (rows[doc]["start"], rows[doc]["n_tokens"]) == (start, len(ids))
        assert array("H", bytes(rows[doc]["ids"])).tolist() == ids
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_dir}/empty", path(WORDS))
    assert read_token_files(spark, f"{tmp_dir}/empty").count() == 0

"""Packed sequences hold every document whole, in as few sequences as a lower bound asks for."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackspark.llm import packing

WORDS = ["river", " stone", "ÉTÉ ", "<|endoftext|>", "\n\n", "  ", "42", "日本語", "'ll", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(WORDS) for _ in range(draw.choice([1, 5, 40, 300]))) for _ in range(120)]
    return [None, "", " ", "x" * 20_000, " " * 1_100_000 + "end", *made, made[0], made[0]]


def test_pieces_are_the_library_s_ids(spark, vocabulary, texts):
    # Extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(k, t, 1, "x", 2) for k, t in enumerate(texts)], "doc_id long, text string, piece int, ids string, length int")
    found = {}
    for row in sorted(packing.token_pieces(docs, vocabulary, 64).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        before = found.setdefault(row.doc_id, [])
        assert (row.start, row.length) == (len(before), len(ids)) and len(ids) <= 64 and (row.piece == 0 or len(ids) == 64)
        before += ids
    whole = Tokenizer.from_file(vocabulary)
    assert found == {k: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def fewest(lengths, capacity):
    """No packing needs fewer: documents over half a sequence never share one, nor do more tokens fit."""
    return max(sum(n > capacity / 2 for n in lengths), -(-sum(lengths) // capacity))


@pytest.mark.parametrize("low,high,slack", [(1, 700, 1.0), (1, 2048, 1.01), (400, 900, 1.08), (2048, 2048, 1.0), (1, 1, 1.0), (1100, 2000, 1.0)])
def test_search_places_each_piece_once(low, high, slack):
    draw = random.Random(low)
    lengths = [draw.randint(low, high) for _ in range(3000)]
    found = packing.search(lengths, 2048)
    assert sorted(k for inside in found for k in inside) == list(range(3000))
    assert max(sum(lengths[k] for k in inside) for inside in found) <= 2048
    assert len(found) <= slack * fewest(lengths, 2048)


def test_search_exchanges_documents():
    # Moves alone give 6 + 3, 5 + 4 and 2; exchanging the 3 for the 4 fills the first, and then 5 + 3 + 2 the second.
    found = packing.search([6, 5, 4, 3, 2], 10)
    assert sorted(sorted([6, 5, 4, 3, 2][k] for k in inside) for inside in found) == [[2, 3, 5], [4, 6]]


@pytest.mark.parametrize("rows", [3000, 0])
def test_groups_are_packed_together(spark, monkeypatch, tmp_path, rows):
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    monkeypatch.setattr(packing, "OPEN_PIECES", 50)
    monkeypatch.setattr(packing, "MERGED_GROUPS", 4)
    draw = random.Random(5)
    made = [(k // 2, draw.randint(1, 900), bytes(4)) for k in range(rows)]
    spark.createDataFrame(made, "doc_id long, length long, ids binary").write.parquet(str(tmp_path / "pieces"))
    packed = packing.pack(spark.read.parquet(str(tmp_path / "pieces")))
    found = packed.collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted(m[:2] for m in made)
    ends = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values(), default=0) <= 2048
    assert len(ends) <= fewest([m[1] for m in made], 2048) + 1


def test_sequences_join_the_pieces_ids(spark, vocabulary, texts, tmp_path):
    docs = spark.createDataFrame(list(enumerate(texts[5:])), "doc_id long, text string")
    packing.token_pieces(docs, vocabulary, 256).write.parquet(str(tmp_path / "pieces"))
    packed = packing.pack(spark.read.parquet(str(tmp_path / "pieces")), 256)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for row in packed.collect():
        assert zlib.crc32(whole[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]) == zlib.crc32(row.ids)
    assert sum(map(len, whole.values())) == 4 * packed.agg({"length": "sum"}).first()[0]

"""Token, chat and vector operators against libraries, round trips and brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.byte_pairs import encode_documents
from tallyhouse.llm.chat import escape, prefix_examples, read_turns, trained_text, unescape
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import WordTokens, pack_documents, tokenizer_file

# Made-up texts of deliberately odd characters.
LETTERS = "ab AB\n\t\r\x1c\x85　'sé́ßİΣς中0½_-!?<|>\\😀‍각"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    return [*made, None, "", "a<|endoftext|>b", "x" * 5000, "many words " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_byte_pairs_match_the_library(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in encode_documents(docs, path).select("document.doc_id", "ids", "decoded").collect():
        text = texts[row[0]] or ""
        assert row[1] == library.encode(text, add_special_tokens=False).ids
        assert row[2] == text


def test_packed_pieces_rebuild_every_document(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, length=256).collect()
    fill = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == fill.get(piece["sequence_id"], 0)
        fill[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert sorted(fill) == list(range(len(fill))) and all(fill[i] == 256 for i in range(len(fill) - 1))
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_new_words_reach_the_tokenizer_together(texts, monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    asked = []

    class Counting:
        def encode(self, text, **options):
            asked.append(text)
            return library.encode(text, **options)

    tokens = WordTokens(path)
    tokens._tokenizer = Counting()
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    # At the second turn the words are known; for the third they are forgotten.
    for calls in (True, False, True):
        found = tokens.encode([(text or "").encode() for text in texts])
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == expected
        assert bool(asked) == calls and len(asked) < len(texts) / 5
        asked.clear()
        if not calls:
            monkeypatch.setattr(packing, "REMEMBERED_WORDS", 10)


def test_escaping_is_reversible_and_hides_markers(docs):
    checked = docs.select("text", escape(F.col("text")).alias("safe")).where("text is not null")
    assert checked.where(F.col("safe").contains("<|") | (unescape(F.col("safe")) != F.col("text"))).count() == 0


def test_every_assistant_turn_is_trained_once(spark):
    # Made-up turns; one imitates the template.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n"), (1, 2, "user", None), (1, 3, "assistant", "b")]
    turns += [(1, 4, "user", "bye"), (2, 0, "user", "alone"), (3, None, None, "x"), (3, 1, "a\\n\nb<|", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = prefix_examples(frame).withColumn("turns", read_turns(F.col("text")))
    found = found.withColumn("reply", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")))
    rows = {(r["conv_id"], r["example"]): r for r in found.collect()}
    assert {key: r["reply"] for key, r in rows.items()} == {
        (1, 0): "<|im_end|>\n", (1, 1): "b", (1, 2): "", (2, 0): "", (3, 0): "",
    }
    assert [tuple(t) for t in rows[1, 2]["turns"]] == [(role, text or "") for _, _, role, text in turns[:5]]
    assert [tuple(t) for t in rows[3, 0]["turns"]] == [("", "x"), ("a\\n\nb<|", "y")]


def test_neighbours_reach_the_recall(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 24))
    vectors[100:160] = vectors[7]
    rows = [(i, row.tolist()) for i, row in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(best))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert sorted(r["vec_id"] for r in found if r["query_id"] == 150) == [7, 100, 101, 102, 103]


def recall(found, vectors, queries):
    """Share of the five true nearest that ``found`` holds."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in queries:
        scores = units @ units[query]
        scores[query] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(-scores)[:5].tolist()))
    return hits / (5 * len(queries))


@pytest.mark.parametrize("number", ["float", "double"])
def test_near_equal_vectors_are_told_apart(spark, number):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=64) * (1 + 0.001 * draw.normal(size=(600, 64)))
    vectors = vectors.astype(np.float32).astype(np.float64)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], f"vec_id long, embedding array<{number}>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, ranges=1).collect()
    assert recall(found, vectors, range(0, 600, 20)) == 1


def test_near_copies_across_many_ranges_are_found(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24))
    vectors[:2000] = vectors[0] * (1 + 0.0001 * draw.normal(size=(2000, 24)))
    draw.shuffle(vectors)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 30 == 0).collect()
    assert recall(found, vectors, range(0, 3000, 30)) >= 0.95


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1)]
    assert nearest_neighbours(frame.where("vec_id > 9"), F.lit(True)).count() == 0

"""Similar documents, ranked search, token alignment and neighbour ties against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.byte_pairs import byte_letters
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.prefix_join import group_heads, similar_documents
from tallyhouse.llm.ranked_search import ranked_search
from tallyhouse.llm.secrets import labelled_tokens, random_strings, randomness, scan_documents, train_models
from tallyhouse.llm.token_alignment import align_documents

WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# ``score`` and ``rank`` clash with names of results.
SCHEMA = "doc_id long, text string, score string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of one base, copies, a shared passage, and odd rows."""
    draw = random.Random(11)
    words = [f"{draw.choice(['Wort', 'mot', 'é', 'x-', 'don'])}{i}" for i in range(300)]
    base = [draw.choice(words) for _ in range(200)]
    passage = " ".join(base[:40])
    found = []
    for i in range(90):
        text = [draw.choice(words) for _ in range(draw.randint(1, 120))]
        if i % 3 == 0:
            text = [draw.choice(words) if draw.random() < i / 4000 else word for word in base]
        elif i % 3 == 1:
            text += passage.split()
        found.append((i, draw.choice([" ", "\n", "  ", "\t\r"]).join(text), "a", None))
    odd = [(90, None, None, None), (91, "", "b", "1"), (92, " \n ", None, None), (93, "one", "c", "2"), (94, "ONE", "c", "2")]
    odd += [(95, "x▁y <|endoftext|> <s>", "c", "2"), (96, "日本語 🎉🎉 don't\x85 é\xa0 ü ", "c", "2"), (97, "w1 " * 30_000, "d", "3")]
    return found + odd + [found[0], found[0], (98, found[1][1], "e", "4")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("size, percent", [(3, 90), (1, 70)])
def test_similar_documents_match_brute_force(docs, rows, size, percent):
    sets = []
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if first and second and 100 * len(first & second) >= percent * len(first | second):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(lambda: 10**9)
    for place, row in enumerate(rows):
        least[group[place]] = min(least[group[place]], row[0])
    expected = Counter((row[0], len(found), least[g]) for row, found, g in zip(rows, sets, group))
    result = similar_documents(docs, size, percent).select("document.doc_id", "n_shingles", "component_id", "keeper").collect()
    assert Counter((r[0], r[1], r[2]) for r in result) == expected
    assert sum(r["keeper"] for r in result) == len(set(group))
    assert max(Counter(group).values()) > 5


def test_sets_alone_in_their_group_are_not_moved_to_find_its_head(spark, tmp_path):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.range(30_000).selectExpr("id as node", "array(id) as prefix").write.parquet(str(tmp_path / "sets"))
    groups = "if(id < 10, 3L, 1L) as members"
    spark.range(29_980).selectExpr("id as `group`", groups).write.parquet(str(tmp_path / "groups"))
    spark.conf.set(threshold, "64k")
    try:
        heads = group_heads(*[spark.read.parquet(str(tmp_path / name)) for name in ("sets", "groups")])
        single = heads.where("members = 1")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in single
        assert Counter(r["members"] for r in heads.collect()) == {1: 29_970, 3: 10}
    finally:
        spark.conf.set(threshold, before)


def test_ranked_search_matches_brute_force(spark, docs, rows):
    queries = [(1, rows[1][1]), (2, "mot1 MOT2 mot2 Wort3 é"), (3, "nothing"), (4, None), (5, "one"), (5, "one"), (6, "w1")]
    lower = lambda text: [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]
    counts = [(row[0], Counter(lower(row[1]))) for row in rows]
    counts = [(doc_id, found) for doc_id, found in counts if found]
    total = sum(found.total() for _, found in counts)
    held = Counter(term for _, found in counts for term in found)
    expected = []
    for item, text in sorted(set(queries), key=str):
        scores = []
        for doc_id, found in counts:
            norm = 10 + 90 * found.total() * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * norm))
                for term in set(lower(text)) & found.keys()
            )
            scores += [(-score, doc_id)] * (score > 0)
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    result = ranked_search(docs, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert len(expected) > 10


def test_token_alignment_matches_brute_force(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    values = {letter: byte for byte, letter in enumerate(byte_letters())}
    grouped = []
    for _, text, *_ in rows:
        groups, open_a, open_b, a_end, b_end = [], [], [], 0, 0
        encoded = first.encode(" " + text, add_special_tokens=False) if text else None
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        sizes_b = [1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for _, p in pieces]
        rest = list(zip([i for i, _ in pieces], sizes_b))
        if text and sum(sizes_b) == len((" " + text).encode()):
            for token, name in zip(encoded.ids, encoded.tokens):
                open_a.append(token)
                a_end += len([values[letter] for letter in name])
                while b_end < a_end:
                    piece, size = rest.pop(0)
                    open_b.append(piece)
                    b_end += size
                if a_end == b_end:
                    groups.append((open_a, open_b))
                    open_a, open_b = [], []
        grouped.append(groups)
    links = [[(a, b) for left, right in groups for a in left for b in right] for groups in grouped]
    held = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    expected = Counter()
    for row, groups, found in zip(rows, grouped, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        figures = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found)
        best = sum(held[pair] == most[pair[0]] for pair in found), sum(held[pair] for pair in found)
        expected[(row[0], *figures, *best, hashlib.sha256(text.encode()).hexdigest() if groups else "")] += 1
    result = align_documents(docs, *paths)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "digest"]
    assert Counter(map(tuple, result.select(columns).collect())) == expected


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert similar_documents(none).count() == 0
    assert ranked_search(none, queries).count() == 0
    assert ranked_search(docs, queries.limit(0)).count() == 0
    assert align_documents(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_neighbours_of_equal_cosine_come_in_order_of_id(spark):
    # Sixty vectors at right angles to each other and at one angle to the query.
    vectors = [(0, [1.0] * 60)] + [(i, [2.0 if axis == (i * 7) % 60 else 0.0 for axis in range(60)]) for i in range(1, 61)]
    found = nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"]) for r in found.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_unseen_random_strings_are_told_from_unseen_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    samples = labelled_tokens(docs)
    held_out = F.pmod(F.xxhash64("token"), F.lit(2)) == 0
    models = train_models(samples.where(~held_out))
    keys = random_strings(spark).where(held_out).select("token", "is_random")
    words = samples.where(held_out & ~F.col("is_random") & (F.char_length("token") >= 20)).distinct()
    judged = keys.unionAll(words).select("is_random", (randomness(F.col("token"), models) >= 10).alias("found"))
    counts = Counter(map(tuple, judged.collect()))
    assert counts[True, True] > 0.95 * (counts[True, True] + counts[True, False])
    assert counts[True, True] > 0.95 * (counts[True, True] + counts[False, True])


def test_a_token_of_a_million_characters_is_scanned_whole(spark):
    models = train_models(random_strings(spark))
    text = "key " + "Qz7x" * 250_000 + " AKIA" + "A" * 16
    found = scan_documents(spark.createDataFrame([(text,)], "text string"), models).first()["spans"]
    assert (found[-1]["start"], found[-1]["end"]) == (len(text) - 20, len(text))

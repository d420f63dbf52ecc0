"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from importlib.resources import files

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.common import marked
from tallyhouse.llm.host_quality import judge_documents, shrunk_host_rates
from tallyhouse.llm.licences import align, find_notices, known_wordings, scan_licences
from tallyhouse.llm.near_duplicates import Links, _comparer, _sketcher, document_groups, near_duplicates
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secrets import redact, scan_documents, train_models
from tallyhouse.llm.sharding import even_tree, grown_tree, shard_documents, shard_of, with_new_region

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, and odd rows. ``kept`` clashes with a result's name."""
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(draw.choice(words) for _ in range(40))
    base = [draw.choice(words) for _ in range(150)]
    found = []
    for i in range(60):
        text = [draw.choice(words) for _ in range(draw.randint(1, 200))]
        if i % 4 == 0:
            text[len(text) // 2 : len(text) // 2] = passage.split()
        if i % 5 == 0:
            text = [draw.choice(words) if draw.random() < 0.04 else word for word in base]
        found.append((i, draw.choice([" ", "\n", "\t "]).join(text), f"host{i % 3}", "x"))
    odd = [(60, None, None, None), (61, "", "host0", "x"), (62, " \n ", None, "x"), (None, passage, "host1", "x")]
    return found + odd + [(63, "the same " * 40, "host1", "x"), (64, found[0][1], "host0", "x"), found[1], found[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeats_match_brute_force(docs, rows):
    first = {}
    place = lambda doc_id, start: (-1 if doc_id is None else doc_id, start)
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text, *_ in rows]
    for doc_id, words in split:
        for start in range(len(words) - 11):
            key = tuple(words[start : start + 12])
            first[key] = min(first.get(key, (10**9, 0)), place(doc_id, start))
    expected = Counter()
    for doc_id, words in split:
        gone = {
            at
            for start in range(len(words) - 11)
            if first[tuple(words[start : start + 12])] < place(doc_id, start)
            for at in range(start, start + 12)
        }
        expected[doc_id, len(gone), " ".join(word for at, word in enumerate(words) if at not in gone)] += 1
    result = remove_repeats(docs, window=12).select("document.doc_id", "n_removed", "text").collect()
    assert Counter((r[0], r[1], " ".join(WORD.findall(r[2]))) for r in result) == expected
    assert sum(count for (_, removed, _), count in expected.items() if removed) > 10


def test_near_duplicates_match_brute_force(docs, rows):
    sets = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        sets.append((doc_id, {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))}))
    group = list(range(len(sets)))
    for a, (_, first) in enumerate(sets):
        for b, (_, second) in enumerate(sets[:a]):
            if first and second and 100 * len(first & second) >= 80 * len(first | second):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    members = {}
    for g, (doc_id, _) in zip(group, sets):
        members.setdefault(g, []).append(doc_id)
    least = {g: min((i for i in ids if i is not None), default=None) for g, ids in members.items()}
    result = near_duplicates(docs, shingle_words=2).select("document.doc_id", "component_id", "keeper").collect()
    assert Counter((r[0], r[1]) for r in result) == Counter((doc_id, least[g]) for g, (doc_id, _) in zip(group, sets))
    assert sum(r[2] for r in result) == len(members) < len(rows) - 5


def test_every_further_shard_takes_rows_only_into_itself(spark):
    places = [shard_of(F.col("id"), grown_tree(shards, founding=4)).alias(str(shards)) for shards in range(4, 12)]
    rows = spark.range(2000).select(places).collect()
    for shards in range(5, 12):
        moved = {row[str(shards)] for row in rows if row[str(shards)] != row[str(shards - 1)]}
        assert moved == {shards - 1}


def test_sharding_moves_rows_only_into_the_new_shard(docs, rows):
    tree = even_tree(5)
    placed = shard_documents(docs, tree).collect()
    assert len(placed) == len(rows)
    for shard in range(5):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    ids = docs.sparkSession.range(5000)
    moved = ids.select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), with_new_region(tree)).alias("b"))
    changed = moved.where("a <> b").groupBy("b").count().collect()
    assert [row["b"] for row in changed] == [5] and 600 < changed[0]["count"] < 1100


def test_host_rates_shrink_towards_all_hosts(spark):
    hosts = spark.createDataFrame([(1, 1), (1000, 10), (1000, 900), (500, 20)], "documents long, failures long")
    rates = {r["documents"]: r["failure_rate"] for r in shrunk_host_rates(hosts).where("failures <> 10").collect()}
    assert rates[1] < 1 and rates[1000] == pytest.approx(0.9, abs=0.01)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "too short" if i < 90 else good, "bad") for i in range(100)]
    rows += [(100 + i, "too short" if i < 3 else good, f"good{i % 4}") for i in range(100)] + [(300, good, None)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r[0] for r in judged.where("kept").select("document.doc_id").collect()}
    assert kept == {*range(103, 200), 300}


def test_models_tell_random_strings_from_identifiers(spark):
    draw = random.Random(2)
    parts = ["user", "name", "count", "index", "value", "parse", "table", "write", "local", "cache", "token", "size"]
    # Made up for the test: random strings stand for keys.
    token = lambda secret: (
        "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(28))
        if secret
        else "_".join(draw.choice(parts) for _ in range(6))
    )
    samples = [(token(i % 2 == 0), i % 2 == 0) for i in range(1500)]
    models = train_models(spark.createDataFrame([*samples, (None, True), ("x", None)], "token string, is_random boolean"))
    held_out = [(i, f"see {token(i % 2 == 0)} here") for i in range(400)]
    scanned = scan_documents(spark.createDataFrame(held_out, "doc_id long, text string"), models)
    found = {r[0]: r[1] for r in scanned.select("document.doc_id", F.size("spans")).collect()}
    assert sum((count == 1) == (i % 2 == 0) for i, count in found.items()) >= 0.97 * len(found)
    hidden = scanned.where("size(spans) > 0").select(redact(F.col("document.text"), F.col("spans"))).distinct().collect()
    assert [row[0] for row in hidden] == ["see [secret] here"]


def test_keys_beside_a_pattern_match_are_hidden(spark):
    draw = random.Random(4)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    # Made up for the test: random strings stand for keys, the link and its id belong to nobody.
    key = lambda size: "".join(draw.choice(letters) for _ in range(size))
    words = ["com/api/webhooks/", "user_name_of_the_table", "path/to/local/cache", "write-index-value"]
    samples = [(key(28), True) for _ in range(800)] + [(word, False) for word in words * 200]
    link, first, last = "https://discord.com/api/webhooks/", key(40), key(40)
    texts = [
        f"see {link}123456789012345678/{first} here",
        f"see {first}/123456789012345678/{last} here",
        f"see {link}123456789012345678/path/to/local/cache here",
    ]
    models = train_models(spark.createDataFrame(samples, "token string, is_random boolean"))
    scanned = scan_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), models)
    hidden = dict(scanned.select("document.doc_id", redact(F.col("document.text"), F.col("spans"))).collect())
    assert hidden[0].startswith(f"see {link}[secret]") and first not in hidden[0]
    assert first not in hidden[1] and last not in hidden[1]
    assert hidden[2] == f"see {link}[secret]/path/to/local/cache here"


def test_licence_notices(spark):
    texts = [
        "So. Released under the MIT License. More. Licensed under the  APACHE license version 2.0",
        "under the license of nobody",
        None,
        "",
    ]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    notices = {r[0]: [(n["licence"], n["start"]) for n in r[1]] for r in found.select("document.doc_id", "notices").collect()}
    assert notices == {0: [("MIT notice", 4), ("Apache-2.0", 42)], 1: [], 2: [], 3: []}
    assert align("a x b c c d".split(), "a b c d".split()) == [(0, 0), (2, 1), (4, 2), (5, 3)] or align(
        "a x b c c d".split(), "a b c d".split()
    ) == [(0, 0), (2, 1), (3, 2), (5, 3)]


def licences_in(text, wordings=known_wordings()):
    return [(name, round(share, 2)) for name, _, _, share in find_notices(re.findall("[a-z0-9]+", text.lower()), wordings, 0.8)]


@pytest.mark.parametrize(
    "text, licence",
    [
        ("Released under the BSD License", "BSD"),
        ("Released under the BSD 3-Clause License", "BSD-3-Clause"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Licensed under the Mozilla Public License, Version 2.0", "MPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: MIT-0", "MIT-0"),
        ("# SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA-4.0"),
        ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("It comes under the GNU General Public License v2.0.", "GPL-2.0"),
        ("It comes under the GNU Lesser General Public License v2.1.", "LGPL-2.1"),
        ("It comes under the GNU General Public License (GPL), version 3.", "GPL-3.0"),
        ("Released under the Foo License", None),
    ],
)
def test_near_misses_name_the_right_licence(text, licence):
    assert [name for name, _ in licences_in(text)] == ([licence] if licence else [])


def test_whole_licence_texts():
    folder = files("tallyhouse.llm") / "licence_texts"
    texts = {entry.name.removesuffix(".txt"): entry.read_text("utf-8") for entry in folder.iterdir()}
    for name, text in texts.items():
        assert licences_in(f"before {text} after") == [(name, 1.0)]
    several = " ".join(texts[name] for name in ("MIT", "BSD-2-Clause", "ISC"))
    assert [name for name, _ in licences_in(several)] == ["MIT", "BSD-2-Clause", "ISC"]
    both = "Licensed under the MIT License or the Apache License, Version 2.0"
    assert sorted(name for name, _ in licences_in(both)) == ["Apache-2.0", "MIT notice"]
    without_opening = texts["MIT"].split("without restriction", 1)[-1].split("including", 1)[-1]
    assert [name for name, _ in licences_in(without_opening)] == ["MIT"]
    opening = texts["MIT"].split("including")[0] + " without restriction"
    assert [(name, share < 0.3) for name, share in licences_in(opening)] == [("MIT", True)]


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == near_duplicates(empty).count() == judge_documents(empty).count() == 0
    assert shard_documents(empty, even_tree(3)).count() == scan_licences(empty).count() == 0


def test_sketches_and_comparisons_hold_few_texts_of_a_batch_at_once():
    texts = pa.array([" ".join(f"{i}x{j}" for j in range(500)) for i in range(1500)])
    for run in (lambda: _sketcher(5).func(texts), lambda: _comparer(5, 80).func(texts, texts)):
        tracemalloc.start()
        run()
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < texts.nbytes / 2


def test_only_texts_of_pairs_that_may_be_similar_are_compared(spark, monkeypatch):
    # Made-up texts: ten near copies of one text, and thirty texts of other words.
    words = [f"a{i}" for i in range(100)]
    texts = [" ".join([*words, *[f"{i}b{j}" for j in range(i)]]) for i in range(10)]
    texts += [" ".join([f"{i}c{j}" for j in range(100)]) for i in range(10, 40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    sets = rows.select("node", "text", _sketcher(2)("text").alias("set")).select("node", "text", "set.*")
    compared = []
    monkeypatch.setattr(
        "tallyhouse.llm.near_duplicates.texts_of",
        lambda texts, members: compared.extend(r[0] for r in members.distinct().collect()) or texts.select("node", "text"),
    )
    links = Links(sets, 2, 80)
    pairs = rows.select(F.lit(0).cast("long").alias("a"), F.col("node").alias("b"), F.lit(99).alias("size_a"), F.lit(99).alias("size_b"))
    links.confirm(pairs.where("b > 0"))
    assert sorted(compared) == list(range(10))
    assert {tuple(r) for r in links.classes.collect()} == {(node, 0) for node in range(10)}


def test_groups_of_documents_are_named_without_moving_texts(spark, tmp_path):
    rows = [(i, f"made up text {i // 2} for this test") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    named = document_groups(spark, str(tmp_path))
    assert "text:string" not in named._jdf.queryExecution().executedPlan().toString()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in named.collect()} == {(i, i // 2 * 2, i % 2 == 0) for i in range(20)}


def test_rows_are_marked_where_they_are(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "64k")
    try:
        # A plain list of these numbers takes several times the threshold.
        listed = spark.range(0, 1 << 34, 1 << 33).crossJoin(spark.range(0, 60_000, 2).toDF("at")).select((F.col("id") + F.col("at")).alias("row"))
        found = marked(spark.range(0, 60_000).toDF("row"), "row", listed, "mark")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where(F.col("mark") != (F.col("row") % 2 == 0)).isEmpty() and found.count() == 60_000
    finally:
        spark.conf.set(threshold, before)

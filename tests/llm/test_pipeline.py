"""The corpus pipeline as a whole and stage by stage, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tallyhouse.llm.common import scratch_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: a copy, a shared passage of 60 words, a made-up password, junk, and odd rows."""
    draw = random.Random(3)
    text = lambda count: " ".join(f"word{draw.randint(1, 9999)}" for _ in range(count))
    passage = text(60)
    rows = [(i, text(80), "en", f"host{i % 4}") for i in range(40)]
    rows += [(40, rows[0][1], "en", "host0"), rows[1], (41, f"{text(70)} {passage}", "en", None)]
    rows += [(42, f"{text(90)} {passage} {text(5)}", None, "host1"), (43, f"{text(50)} password=abcDEF123456xyz", "en", "host2")]
    rows += [(44, "spam " * 90, "en", "host3"), (45, None, None, None), (46, "", "en", "host1"), (None, text(60), "en", "host2")]
    rows = [(doc_id, text, lang, source, len(text or "")) for doc_id, text, lang, source in rows]
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_takes_what_the_last_one_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert after.columns == docs.columns
        docs = after
        kept[name] = {row["doc_id"]: row for row in docs.collect()}
    assert set(range(41)) < set(kept["quality_rules"]) and not {44, 45, 46} & set(kept["quality_rules"])
    assert 40 not in kept["near_duplicates"] and docs.count() == len(kept["near_duplicates"])
    assert set(kept["secrets"]) == set(range(40)) | {41, 42, 43, None}
    assert len(kept["repeated_passages"][42]["text"].split()) == 95
    assert "abcDEF123456xyz" not in kept["secrets"][43]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in kept["secrets"].values())


def test_a_run_packs_all_kept_documents_and_clears_its_scratch_tables(spark, folder):
    made = []
    with scratch_tables(made):
        packed = corpus_pipeline.run(spark, folder)
        assert {row["doc_id"] for row in packed.collect()} == set(range(40)) | {41, 42, 43, None}
    # What is left is the result, what the last stage stored for it, and the input of that stage.
    assert sum(os.path.exists(path) for path in made) <= 3


def test_an_empty_table_passes_every_stage(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_send_texts_to_python_in_small_batches(spark, folder):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for given, used in (("10000", "500"), ("0", "500"), ("100", "100")):
        spark.conf.set(setting, given)
        corpus_pipeline.keep_good_documents(spark, docs, folder)
        assert spark.conf.get(setting) == used
    spark.conf.unset(setting)

"""Turns raw documents into packed training sequences, one stored stage after another.

Documents pass quality rules, lose near copies, repeated passages and secrets,
and are packed into sequences of tokens. Each stage is written as Parquet and
read again as the next one's input, so a lost executor never repeats an earlier
stage.

A stage's scratch tables are removed when the next stage starts, so store a
stage's result before you call the next one, as ``run`` does.

All stages take documents with NULLs in any column, NULL or empty texts,
repeated rows and further columns, and an empty table; each says below what
becomes of them.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import drop_scratch, read_corpus, scratch_tables, send_small_batches, stored
from tallyhouse.llm.host_quality import judge_documents
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.packing import pack_documents, tokenizer_file
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secrets import labelled_tokens, redact, scan_documents, train_models

# A shorter run of words may well be a common phrase of two clean documents.
REPEATED_WORDS = 50

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Scratch tables of earlier stages.
_earlier: list[str] = []


def _after_the_last(stage: Stage) -> Stage:
    """Removes what earlier stages left in the scratch folder, but for the table that ``docs`` reads.

    Texts go to Python in small batches, in the stage itself and where its result is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_scratch(spark, _earlier, in_use=docs)
        send_small_batches(spark)
        with scratch_tables(_earlier):
            return stage(spark, docs, sf_dir)

    return run_stage


def _with_text(docs: DataFrame, document: str, text: str) -> list:
    """The columns of ``docs`` out of the struct ``document``, with a new text and its length."""
    changed = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    fields = docs.schema.fields
    return [
        F.when(F.col(text).eqNullSafe(F.coalesce(F.col(document)["text"], F.lit(""))), F.col(document)[field.name])
        .otherwise(changed[field.name].cast(field.dataType))
        .alias(field.name)
        if field.name in changed
        else F.col(document)[field.name].alias(field.name)
        for field in fields
    ]


@_after_the_last
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the rules on their own or stand on a bad host.

    Texts with too few words, NULL and empty ones included, go. Repeated rows are judged alike.
    """
    return judge_documents(docs).where("kept").select("document.*")


@_after_the_last
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its runs of five words.

    Of repeated rows one stays. Documents without words are in no group and stay.
    """
    return near_duplicates(docs).where("keeper").select("document.*")


@_after_the_last
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; documents stay.

    A NULL text stays NULL. Of repeated rows, the first keeps its text.
    """
    return remove_repeats(docs, window=REPEATED_WORDS).select(_with_text(docs, "document", "text"))


@_after_the_last
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials and random strings in the texts; a NULL text stays NULL."""
    scanned = scan_documents(docs, train_models(labelled_tokens(docs)))
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return scanned.withColumn("text", redact(text, F.col("spans"))).select(_with_text(docs, "document", "text"))


@_after_the_last
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 4096 tokens; a NULL or empty text is an end token alone."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_tables(_earlier):
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs

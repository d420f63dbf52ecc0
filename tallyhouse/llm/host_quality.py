"""Quality rules judged per host.

Each document is measured on its whole text. The share of a host's documents
that break a rule is shrunk towards the share over all hosts, by a beta prior
fitted to the hosts themselves: a host with two documents says little, one with
thousands speaks for itself. Documents of a host whose shrunk share is too high
go, whatever they look like alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.common import each_text, read_corpus, stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules, and the shrunk share of failures at which a host goes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.1
    max_host_failures: float = 0.5


def words_in_repeated_windows(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that occur at least twice.

    Spans of 1, 2, 4, ... words are numbered by what they say; a span's number
    comes from the numbers of its two halves, so equal numbers mean equal words.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    spans = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    width = 1
    counts = spans
    while width < window:
        pairs = spans[:-width] * len(words) + spans[width:]
        _, spans, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        width *= 2
    repeated = np.flatnonzero(counts[spans] > 1)
    edges = np.bincount(repeated, minlength=len(words) + 1)
    edges[window:] -= np.bincount(repeated, minlength=len(words) + 1)[: len(edges) - window]
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of one text.

    Words are runs without a space or the control characters 9 to 13, which is
    what ``bytes.split`` cuts at.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    characters = len(b"".join(words).decode("utf-8", "replace"))
    symbols = sum(map(text.count, SYMBOLS.encode()))
    return len(words), characters, symbols, len(lines) - len(set(lines)), words_in_repeated_windows(words)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _COUNTS]))
def _measured(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(text) for text in each_text(texts)], dtype=np.int64).reshape(-1, len(_COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(_COUNTS))


def base_failed(counts: Column, rules: HostRules) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < rules.min_words) | (
        counts["n_repeat_words"] * 100 > counts["n_words"] * rules.max_repeat_percent
    )


def _rule_failed(counts: Column, rules: HostRules) -> Column:
    return (
        base_failed(counts, rules)
        | (counts["n_symbols"] > counts["n_words"] * rules.max_symbols_per_word)
        | (counts["n_dup_lines"] > counts["n_words"] * rules.max_dup_lines_per_word)
    )


def shrunk_host_rates(hosts: DataFrame) -> DataFrame:
    """Adds ``failure_rate`` to hosts with ``documents`` and ``failures``: the shares, shrunk.

    The beta prior has the mean and spread of the hosts' own shares, less the
    spread that small hosts show by chance. Where nothing is left of the
    spread, hosts don't differ and all get the overall share. A single host
    keeps its own share.
    """
    share = F.col("failures") / F.col("documents")
    mean = F.avg(share)
    spread = F.var_samp(share) - mean * (1 - mean) * F.avg(1 / F.col("documents"))
    prior = hosts.agg(F.struct(mean.alias("mean"), spread.alias("spread")).alias("prior")).scalar()
    mean, spread = prior["mean"], prior["spread"]
    strength = F.greatest(mean * (1 - mean) / spread - 1, F.lit(0.0))
    rate = (
        F.when(spread.isNull(), share)
        .when(spread <= 0, mean)
        .otherwise((F.col("failures") + mean * strength) / (F.col("documents") + strength))
    )
    return hosts.withColumn("failure_rate", rate)


def judge_documents(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", rules: HostRules = HostRules()
) -> DataFrame:
    """Measures every document and joins its host's verdict to it.

    Returns ``document`` (the row as it came, so no names clash), ``counts``,
    ``base_failed`` and ``kept``. A NULL or empty text has no words and fails.
    Documents without a host share none, so only their own text counts.
    Repeated rows are judged one by one. An empty table gives no rows.

    Texts are measured twice, once for the hosts' shares and once for the
    result; that is cheaper than storing or shuffling them. Only the hosts with
    a bad verdict are joined back.
    """
    measured = docs.select(
        F.struct("*").alias("document"), F.col(host_col).alias("_host"), _measured(F.col(text_col)).alias("counts")
    )
    hosts = (
        measured.where(F.col("_host").isNotNull())
        .groupBy("_host")
        .agg(F.count("*").alias("documents"), F.count_if(_rule_failed(F.col("counts"), rules)).alias("failures"))
    )
    rejected = (
        shrunk_host_rates(stored(hosts, "hosts"))
        .where(F.col("failure_rate") > rules.max_host_failures)
        .select("_host", F.lit(True).alias("_rejected"))
    )
    failed = base_failed(F.col("counts"), rules)
    return measured.join(rejected, "_host", "left").select(
        "document",
        "counts",
        failed.alias("base_failed"),
        (~failed & F.col("_rejected").isNull()).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge_documents(read_corpus(spark, folder, "documents"))
    return judged.select("document.doc_id", "counts.*", "base_failed", "kept")

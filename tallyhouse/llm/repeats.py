"""Removes passages that occur earlier in the corpus, by a relative Lempel-Ziv parse.

Every document is parsed against the whole corpus as its reference. The
reference is indexed by blocks. Among the short word runs inside a window, the
one with the least fingerprint is the window's anchor; neighbouring windows
with one anchor form a block. Equal passages have equal anchors wherever they
stand, so they are cut into equal blocks.

A block that occurs earlier in the corpus is copied whole, and blocks that go
on in the same source join into one long factor. At the ends of factors an
anchor is known but its block is new, so the windows there are looked up one
by one. The result is exact: a word goes if and only if some window over it
starts earlier in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tallyhouse.llm.common import each_text, read_corpus, stored
from tallyhouse.llm.fingerprints import SequenceHashes, word_edges, word_hashes

ANCHOR_WORDS = 8


def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


def text_blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content, first window and number of windows of every block of a text, from its words' fingerprints."""
    count = len(words) - window + 1
    if count < 1:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = SequenceHashes(words)
    width = min(ANCHOR_WORDS, window)
    grams = np.arange(len(words) - width + 1)
    anchors = hashes.of(grams, grams + width)
    choice = np.lib.stride_tricks.sliding_window_view(anchors, window - width + 1).argmin(axis=1)
    places = choice + np.arange(count)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    windows = np.diff(first, append=count)
    content = hashes.of(first, first + windows + window - 1)
    return anchors[places[first]], content, first, windows


def _nested(counts: list[int], columns: dict[str, np.ndarray | pa.Array]) -> pa.Array:
    """One list of structs per text, from the texts' rows one after another."""
    arrays = [column if isinstance(column, pa.Array) else pa.array(column) for column in columns.values()]
    rows = pa.StructArray.from_arrays(arrays, list(columns))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), rows)


def _block_lister(window: int):
    @F.arrow_udf(ArrayType(_struct(anchor=LongType(), content=LongType(), start=IntegerType(), windows=IntegerType())))
    def blocks(texts: pa.Array) -> pa.Array:
        found = [text_blocks(word_hashes(text), window) for text in each_text(texts)]
        anchors, contents, starts, windows = map(np.concatenate, zip(*found))
        return _nested(
            [len(block[0]) for block in found],
            {
                "anchor": anchors.view(np.int64),
                "content": contents.view(np.int64),
                "start": starts.astype(np.int32),
                "windows": windows.astype(np.int32),
            },
        )

    return blocks


def _window_lister(window: int):
    @F.arrow_udf(ArrayType(_struct(anchor=LongType(), content=LongType(), start=IntegerType())))
    def windows(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        counts, anchors, contents, starts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for text, listed in zip(each_text(texts), blocks.to_pylist()):
            hashes = SequenceHashes(word_hashes(text))
            sizes = np.array([block["windows"] for block in listed])
            firsts = np.repeat([block["start"] for block in listed], sizes)
            inside = np.arange(len(firsts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            counts.append(len(firsts))
            starts.append(firsts + inside)
            anchors.append(np.repeat([block["anchor"] for block in listed], sizes))
            contents.append(hashes.of(starts[-1], starts[-1] + window))
        return _nested(
            counts,
            {
                "anchor": np.concatenate(anchors).astype(np.int64),
                "content": np.concatenate(contents).view(np.int64),
                "start": np.concatenate(starts).astype(np.int32),
            },
        )

    return windows


def join_factors(copies: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins one text's copied blocks into factors, each as long as its source goes on.

    Returns the factors' first words, their numbers of words, and which copy
    each factor starts with.
    """
    starts, windows, shifts = (copies.field(name).to_numpy() for name in ("start", "windows", "source_start"))
    # NULL ids are a source like any other.
    sources = copies.field("source").dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(starts, kind="stable")
    starts, sources, shifts = starts[order], sources[order], (shifts - starts)[order]
    ends = starts + windows[order] + window - 1
    goes_on = (starts[1:] <= ends[:-1]) & (sources[1:] == sources[:-1]) & (shifts[1:] == shifts[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    return starts[heads], np.maximum.reduceat(ends, heads) - starts[heads], order[heads]


def cut_factors(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[int, int, bytes]:
    """Number of words, words under a factor, and the text without those words."""
    places, _ = word_edges(text)
    words = len(places)
    edges = np.bincount(starts, minlength=words + 1) - np.bincount(starts + lengths, minlength=words + 1)
    gone = np.cumsum(edges) > 0
    # The last entry stands for the end of the text and is never gone.
    changes = np.flatnonzero(gone[1:] != gone[:-1]) + 1
    cuts = [*([0] if gone[0] else []), *changes.tolist()]
    places = np.append(places, len(text))[cuts].tolist()
    kept = b"".join(text[end:start] for end, start in zip([0, *places[1::2]], [*places[::2], len(text)]))
    return words, int(np.count_nonzero(gone)), kept


def _cutter(window: int, id_type):
    factor = _struct(start=IntegerType(), words=IntegerType(), source=id_type, source_start=IntegerType())
    result = _struct(n_words=LongType(), n_removed=LongType(), text=StringType(), factors=ArrayType(factor))

    @F.arrow_udf(result)
    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        flat, ends = copies.values, copies.offsets.to_numpy()
        rows, counts, chosen, starts, lengths = [], [], [], [], []
        for row, text in enumerate(each_text(texts)):
            first, last = ends[row], ends[row + 1]
            if first == last:
                rows.append((len(word_edges(text)[0]), 0, text))
                counts.append(0)
                continue
            start, length, head = join_factors(flat.slice(first, last - first), window)
            rows.append(cut_factors(text, start, length))
            counts.append(len(start))
            chosen.append(first + head)
            starts.append(start)
            lengths.append(length)
        heads = flat.take(pa.array(np.concatenate([np.zeros(0, np.int64), *chosen])))
        columns = {
            "start": np.concatenate([np.zeros(0, np.int32), *starts]).astype(np.int32),
            "words": np.concatenate([np.zeros(0, np.int32), *lengths]).astype(np.int32),
            "source": heads.field("source"),
            "source_start": heads.field("source_start"),
        }
        return pa.StructArray.from_arrays(
            [
                pa.array([row[0] for row in rows], pa.int64()),
                pa.array([row[1] for row in rows], pa.int64()),
                pa.array([row[2] for row in rows], pa.binary()).cast(pa.string()),
                _nested(counts, columns),
            ],
            ["n_words", "n_removed", "text", "factors"],
        )

    return cut


def _later(place: Column, first: Column) -> Column:
    return ~place.eqNullSafe(first)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every word inside a run of ``window`` words that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same
    document; NULL ids come first. Windows are judged on the texts as they
    came, not on what is left of them.

    Returns ``document`` (the row as it came), ``n_words``, ``n_removed``,
    ``text`` (without the words; unchanged if none goes) and ``factors``
    (first word, words, source document and first word there). NULL texts have
    no words and come back empty. Rows that repeat both id and text stand in
    the same place, so neither is earlier. An empty table gives no rows.

    Texts are shuffled twice, for the windows at factor ends and for the
    result. The rest moves one narrow row per block, about one for every seven
    words at the default window, and only for anchors seen at least twice
    after the first count.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("text"))
    blocks = rows.select("id", "key", F.explode(_block_lister(window)(F.col("text"))).alias("block")).select(
        "id", "key", "block.*"
    )
    # Small sides are stored before a join, so that Spark can split a frequent anchor on the other side.
    times = blocks.groupBy("anchor").agg(F.count("*").alias("times"))
    seen_again = stored(times.where("times > 1").select("anchor"), "anchors")
    index = stored(blocks.join(seen_again, "anchor", "left_semi"), "blocks")

    # The first place of every distinct block; all other places copy it whole.
    firsts = stored(index.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "key")).alias("first")), "firsts")
    copies = index.join(firsts, ["anchor", "content"]).where(
        _later(F.struct("id", "start"), F.struct("first.id", "first.start"))
    )
    copy = ["id", "key", "start", "windows", F.col("first.id").alias("source"), F.col("first.start").alias("source_start")]

    # Where an anchor has several blocks, their first places may still share single windows.
    several = firsts.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor")
    several = stored(several, "several")
    ends = (
        index.join(firsts.join(several, "anchor", "left_semi"), ["anchor", "content"])
        .where(F.struct("id", "start", "key").eqNullSafe(F.col("first")))
        .groupBy("id", "key")
        .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("blocks"))
    )
    texts = rows.select(F.col("id").alias("text_id"), F.col("key").alias("text_key"), "text")
    windows = stored(
        ends.join(texts, F.col("id").eqNullSafe(F.col("text_id")) & (F.col("key") == F.col("text_key")))
        .select("id", "key", F.explode(_window_lister(window)(F.col("text"), F.col("blocks"))).alias("window"))
        .select("id", "key", "window.*"),
        "windows",
    )
    earliest = stored(windows.groupBy("anchor", "content").agg(F.min(F.struct("id", "start")).alias("first")), "earliest")
    repeated = windows.join(earliest, ["anchor", "content"]).where(_later(F.struct("id", "start"), F.col("first")))
    found = (
        copies.select(*copy)
        .unionByName(repeated.withColumn("windows", F.lit(1)).select(*copy))
        .groupBy(F.col("id").alias("copy_id"), F.col("key").alias("copy_key"))
        .agg(F.collect_set(F.struct("start", "windows", "source", "source_start")).alias("copies"))
    )
    same = F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("key") == F.col("copy_key"))
    cut = _cutter(window, rows.schema["id"].dataType)(F.col("text"), F.coalesce("copies", F.array()))
    return rows.join(found, same, "left").select("document", cut.alias("cut")).select("document", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier text, and a digest of the others."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )

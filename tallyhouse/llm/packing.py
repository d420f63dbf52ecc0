"""Packs tokenised documents into sequences of one length by concatenating and cutting.

All documents form one long stream of tokens, cut every ``length`` tokens, so
only the last sequence has room left. A document's place in the stream comes
from two passes: each partition adds up its own tokens, then the partitions'
totals are added up.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.common import read_corpus, stored, text_parts

# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# New words that the tokenizer gets as one text, which costs it far less than a text each.
JOINED_WORDS = 50
ID_BYTES = 4


class WordTokens:
    """Token ids of whole texts, with the tokenizer asked once per distinct word.

    It suits tokenizers that drop white space and never join tokens across it,
    so the ids of a text are those of its words, one after another. Where it also
    ignores case, A-Z are lowered first, which leaves fewer words to ask for;
    texts with ``<|`` stay as they are, as they may name a special token. Ids
    are little-endian, four bytes each.

    Words are numbered as they come. The ids of all words lie in one array, and
    those of a text are taken from there in one go.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._any_case = self._ids("aB") == self._ids("Ab") == self._ids("ab")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self._word_ids = np.zeros(0, dtype="<u4")
        # Where the ids of each word end; the first entry is where those of word 0 start.
        self._ends = np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Adds the ids of new words, many of which are encoded as one text and told apart by their places."""
        ids, lengths = [self._word_ids], []
        for first in range(0, len(words), JOINED_WORDS):
            texts = [word.decode() for word in words[first : first + JOINED_WORDS]]
            found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ends = np.cumsum([len(text) + 1 for text in texts])
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            lengths.append(np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(texts)))
            ids.append(np.array(found.ids, dtype="<u4"))
        self._word_ids = np.concatenate(ids)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        words = [(text.lower() if self._any_case and b"<|" not in text else text).split() for text in texts]
        edges = np.cumsum([0, *map(len, words)])
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64, edges[-1])
        fresh = len(self._numbers) + 1 - len(self._ends)
        if fresh:
            self._learn(list(islice(reversed(self._numbers), fresh))[::-1])
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        # Each id's place among the ids of all words.
        before = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])
        ids, cuts = self._word_ids[places].tobytes(), (before[edges] * ID_BYTES).tolist()
        return [ids[start:end] for start, end in pairwise(cuts)]


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def _stream(path: str, end_id: int):
    """Encodes a partition in order, with the number of its tokens before each document."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(path)
        before = 0
        for batch in batches:
            ids = [found + end for part in text_parts(batch.column(1)) for found in tokens.encode(part)]
            counts = np.array([len(found) // ID_BYTES for found in ids], dtype=np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts), pa.array(starts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "tokens", "before"])

    return encode


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs every document's ids, followed by ``end_id``, into sequences of ``length``.

    Returns one row per piece: ``id_col``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian, four bytes each), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``crosses`` (the document
    goes on in the next sequence). Other columns are left out. A NULL or empty
    text has only the end id; repeated rows and NULL ids are packed like any
    other; a document longer than a sequence spans several; an empty table
    gives no rows.

    Ids are made once and stored with their place in the partition. The second
    pass adds the partitions' totals, one row each, and cuts without moving
    the ids.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(
        _stream(tokenizer_path, end_id), f"id {id_type}, ids binary, tokens bigint, before bigint"
    )
    stream = stored(encoded.withColumn("part", F.spark_partition_id()), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stream.groupBy("part").agg(F.sum("tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition of the input: safe to broadcast.
    placed = stream.join(F.broadcast(parts), "part").withColumn("at", F.col("base") + F.col("before"))

    sequences = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("tokens") - 1) / length))
    pieces = placed.withColumn("sequence_id", F.explode(sequences))
    begins = F.col("sequence_id") * length
    start = F.greatest(begins - F.col("at"), F.lit(0))
    end = F.least(begins + length - F.col("at"), F.col("tokens"))
    return pieces.select(
        F.col("id").alias(id_col),
        start.alias("start"),
        (end - start).alias("length"),
        F.substr("ids", (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")).alias("ids"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("at") + start - begins).alias("offset"),
        (end < F.col("tokens")).alias("crosses"),
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = read_corpus(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

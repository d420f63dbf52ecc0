"""Byte-pair encoding and decoding.

A text is split into words, and each distinct word is encoded once. The ranks
of a word's neighbouring pairs are the leaves of a segment tree of minima, so
the root is always the leftmost pair of the lowest rank. Merging it changes at
most three leaves and the path above each, until no pair is left to merge.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallyhouse.llm.common import read_corpus, text_parts
from tallyhouse.llm.packing import tokenizer_file

# Words a Python worker remembers before it starts afresh; the frequent ones are soon back.
REMEMBERED_WORDS = 300_000
# Words of more pairs than this are merged one at a time.
WIDEST_TOGETHER = 64
# Contractions, then runs of letters, numbers or other signs with one space before, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class BytePairs:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        values = {letter: byte for byte, letter in enumerate(letters)}
        self._byte_ids = [vocabulary[letter] for letter in letters]
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(content["model"]["merges"])
        }
        width = self._width = max(vocabulary.values()) + 2
        ranked = sorted((left * width + right, *found) for (left, right), found in self._merges.items())
        self._pair_keys, self._pair_ranks, _ = np.array(ranked, dtype=np.int64).reshape(-1, 3).T.copy()
        self._merged = np.array([found[1] for found in self._merges.values()], dtype=np.int64)
        self._bytes = {i: bytes(values[letter] for letter in token) for token, i in vocabulary.items()}
        self._special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._bytes.update({i: token.encode() for token, i in self._special.items()})
        names = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, by a segment tree over the ranks of its pairs."""
        ids = [self._byte_ids[byte] for byte in word]
        pairs = len(ids) - 1
        if pairs < 1:
            return ids
        merges = self._merges
        none = len(merges) * pairs
        width = 1 << (pairs - 1).bit_length()
        tree = [none] * (2 * width)
        # A leaf holds rank and place in one number, so the least one is the leftmost of the lowest rank.
        for at in range(pairs):
            found = merges.get((ids[at], ids[at + 1]))
            if found:
                tree[width + at] = found[0] * pairs + at
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        following = list(range(1, pairs + 2))
        previous = list(range(-1, pairs))

        def update(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    return
                tree[node] = least

        def rank(at: int) -> int:
            after = following[at]
            found = merges.get((ids[at], ids[after])) if after <= pairs else None
            return found[0] * pairs + at if found else none

        while tree[1] < none:
            at = tree[1] % pairs
            gone = following[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            following[at] = following[gone]
            if following[gone] <= pairs:
                previous[following[gone]] = at
                update(gone, none)
            update(at, rank(at))
            if previous[at] >= 0:
                update(previous[at], rank(previous[at]))
        result, at = [], 0
        while at <= pairs:
            result.append(ids[at])
            at = following[at]
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; those that never merge get one more than the last rank."""
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], len(self._merged))

    def merge_together(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of many words of 2 to ``width`` + 1 bytes, one tree per row, all merging at once."""
        count, none = len(words), len(self._merged) * width
        sizes = np.array([len(word) for word in words])
        filled = np.arange(width + 2) < sizes[:, None]
        ids = np.full((count, width + 2), self._width - 1, dtype=np.int64)
        ids[filled] = np.array(self._byte_ids)[np.frombuffer(b"".join(words), dtype=np.uint8)]
        following = np.minimum(np.arange(1, width + 3), width + 1) + np.zeros((count, 1), dtype=np.int64)
        previous = np.arange(-1, width + 1) + np.zeros((count, 1), dtype=np.int64)
        tree = np.full((count, 2 * width), none, dtype=np.int64)

        def leaves(left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.minimum(self._ranks(left, right) * width + places, none)

        tree[:, width:] = leaves(ids[:, :width], ids[:, 1 : width + 1], np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.arange(count)
        while True:
            rows = rows[tree[rows, 1] < none]
            if not len(rows):
                break
            rank, at = np.divmod(tree[rows, 1], width)
            gone = following[rows, at]
            after = following[rows, gone]
            ids[rows, at] = self._merged[rank]
            filled[rows, gone] = False
            following[rows, at] = after
            previous[rows, after] = at
            before = previous[rows, at]
            first = before < 0
            tree[rows, width + at] = leaves(ids[rows, at], ids[rows, after], at)
            tree[rows[~first], width + before[~first]] = leaves(
                ids[rows[~first], before[~first]], ids[rows[~first], at[~first]], before[~first]
            )
            # The last byte's place has no leaf of its own.
            dead = gone < width
            tree[rows[dead], width + gone[dead]] = none
            nodes = width + np.stack([at, np.where(first, at, before), np.where(dead, gone, at)])
            level = width
            while level > 1:
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
                level //= 2
        ends = np.cumsum(filled.sum(axis=1)) * 4
        found = ids[filled].astype("<i4").tobytes()
        return [found[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words: short ones side by side, long ones each with a tree of its own."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            letters = word.encode()
            width = 1 << max(len(letters) - 2, 0).bit_length()
            if len(letters) < 2 or width > WIDEST_TOGETHER:
                self._known[word] = np.array(self.merge(letters), dtype="<i4").tobytes()
            else:
                groups.setdefault(width, []).append((word, letters))
        for width, group in groups.items():
            found = self.merge_together([letters for _, letters in group], width)
            self._known.update(zip((word for word, _ in group), found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four little-endian bytes each. A special token's name becomes its id."""
        special = self._special_pattern
        parts = [special.split(text) if special else [text] for text in texts]
        words = [[WORDS.findall(part) if i % 2 == 0 else [part] for i, part in enumerate(row)] for row in parts]
        plain = set().union(*(found for row in words for found in row[::2]))
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn(list(plain.difference(self._known)))
        known = self._known.__getitem__
        return [
            b"".join(
                b"".join(map(known, found)) if i % 2 == 0 else self._special[found[0]].to_bytes(4, "little")
                for i, found in enumerate(row)
            )
            for row in words
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _round_trip(path: str):
    """A column function from text to its token ids and the text decoded from them.

    One function does both: Spark would run an encoder again for a decoder
    that reads its result.
    """

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
    def coded(texts: pa.Array) -> pa.Array:
        pairs = _byte_pairs(path)
        ids, decoded = [], []
        for part in text_parts(texts):
            for row in pairs.encode([text.decode() for text in part]):
                ids.append(np.frombuffer(row, dtype="<i4"))
                decoded.append(pairs.decode(ids[-1].tolist()))
        ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, values), pa.array(decoded, pa.string())], ["ids", "decoded"]
        )

    return coded


def encode_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Returns ``document`` (the row as it came), its token ``ids`` and the text ``decoded`` from them.

    Rows are encoded one by one: NULL and empty texts have no ids, repeated rows
    repeat, and an empty table gives no rows. Encoding a text of one single
    word takes time in proportion to its length times its logarithm.
    """
    coded = _round_trip(tokenizer_path)(F.col(text_col))
    return docs.select(F.struct("*").alias("document"), coded.alias("coded")).select("document", "coded.*")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Aligns the tokens that two tokenizers make of the same texts.

Which bytes a token covers is a row of a sparse matrix, and so is the group it
belongs to: groups end where tokens of both vocabularies end. The product of the
first vocabulary's rows with the second's, transposed, links every two tokens
that share a byte, or a group. Products go row by row: each row gathers the rows
that it names and adds up what falls on the same column.

No token of either vocabulary goes on across a space, so each distinct word is
aligned once. How common a link is in the corpus is known only at the end. Each
block of documents sends its links to be counted and gets their totals back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.byte_pairs import byte_letters
from tallyhouse.llm.common import read_corpus, stored, text_parts
from tallyhouse.llm.packing import tokenizer_file

# Distinct words in one block of documents.
BLOCK_WORDS = 250_000
# White space with the word after it. A word ends only before a space or a line break.
WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
# A pair of ids is one number: the first id, then this many bits for the second.
ID_BITS = 20


class Rows(NamedTuple):
    """A sparse matrix of ones: row ``n`` has them in ``columns[starts[n]:starts[n + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product with ``other``, in order."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        gathered = np.repeat(other.starts[self.columns] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(other.columns.max(initial=0)) + 1
        places, values = np.unique(rows * width + other.columns[gathered], return_counts=True)
        return *np.divmod(places, width), values


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def byte_incidence(sizes: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of these sizes, one after another."""
    return Rows(_starts(sizes), np.arange(sizes.sum()))


def transposed_incidence(sizes: np.ndarray) -> Rows:
    """Bytes by tokens."""
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


class Alignment(NamedTuple):
    """Tokens of two vocabularies over the same bytes."""

    groups_a: np.ndarray
    groups_b: np.ndarray
    group_ends: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Groups and links of two token sequences with these sizes in bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups_a, groups_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
    overlaps = byte_incidence(sizes_a).times(transposed_incidence(sizes_b))
    # Tokens of a group follow one another, so groups by tokens needs no sorting.
    members = Rows(np.searchsorted(groups_b, np.arange(len(group_ends) + 1)), np.arange(len(sizes_b)))
    links = Rows(np.arange(len(sizes_a) + 1), groups_a).times(members)
    return Alignment(groups_a, groups_b, group_ends, overlaps[:2], links[:2])


class TwoTokenizers:
    """Ids of words in a byte-level vocabulary and in one of word pieces."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self._a = Tokenizer.from_file(path_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.bytes_a = [bytes(values.get(letter, 0) for letter in name) for name in names]
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(b[1], 16)]) if (b := _BYTE.fullmatch(piece)) else piece.encode() for piece in pieces]
        across = [piece for piece in pieces if re.search(r"\S[ \n]|.\n", piece)]
        if across:
            raise ValueError(f"tokens that go on across white space can't be aligned by word: {across[:3]}")
        self._space = self._b.piece_to_id("▁")

    def _pieces(self, words: list[str]) -> list[list[int]]:
        # The library puts a space before each text: that of the word, or one to take away again.
        found = self._b.encode([word.removeprefix(" ") for word in words], num_threads=1)
        return [
            (ids or [self._space]) if word.startswith(" ") else ids[1:] for word, ids in zip(words, found)
        ]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of each word in both vocabularies, and whether they spell it; if not, it has none."""
        ids_a = [found.ids for found in self._a.encode_batch(words, add_special_tokens=False)]
        ids_b = self._pieces(words)
        spelt = np.ones(len(words), dtype=bool)
        for place, word in enumerate(words):
            letters = word.encode()
            if (
                b"".join(map(self.bytes_a.__getitem__, ids_a[place])) != letters
                or b"".join(map(self.bytes_b.__getitem__, ids_b[place])) != letters
            ):
                spelt[place], ids_a[place], ids_b[place] = False, [], []
        return ids_a, ids_b, spelt


@lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> TwoTokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TwoTokenizers(path_a, path_b)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter((i for row in lists for i in row), dtype=np.int64, count=sizes.sum()), sizes


def _per_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values from each start up to the next."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


class _Names:
    """Each id as text, with the sign that follows it."""

    def __init__(self, count: int, signs: str) -> None:
        self._names = np.array([[f"{i}{sign}" for sign in signs] for i in range(count)], dtype=object)

    def of(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._names[ids, last.astype(np.int64)]


class _Block:
    """The distinct words of a block of documents, aligned, and how many documents hold each linked pair."""

    def __init__(self, tokenizers: TwoTokenizers, names: tuple[_Names, _Names]) -> None:
        self._tokenizers = tokenizers
        self._names = names
        self.words: dict[str, int] = {}
        self._spelled: list[str] = []
        # Tokens of both kinds, groups, links, overlaps, and 1 for a word that its tokens don't spell.
        self._figures = np.zeros((0, 6), dtype=np.int64)
        self._pairs = np.zeros(0, dtype=np.int64)
        self._pair_starts = np.zeros(1, dtype=np.int64)
        self._counts = [np.zeros((2, 0), dtype=np.int64)]

    def _learn(self, words: list[str]) -> None:
        rows_a, rows_b, spelt = self._tokenizers.encode(words)
        (ids_a, sizes_a), (ids_b, sizes_b) = _flat(rows_a), _flat(rows_b)
        length_a = np.fromiter(map(len, map(self._tokenizers.bytes_a.__getitem__, ids_a)), np.int64, len(ids_a))
        length_b = np.fromiter(map(len, map(self._tokenizers.bytes_b.__getitem__, ids_b)), np.int64, len(ids_b))
        found = align(length_a, length_b)
        owner = np.repeat(np.arange(len(words)), sizes_a)
        last_a = np.diff(found.groups_a, append=-1) != 0
        last_b = np.diff(found.groups_b, append=-1) != 0
        count = lambda owners: np.bincount(owners, minlength=len(words))
        links = count(owner[found.links[0]])
        figures = [sizes_a, sizes_b, count(owner[last_a]), links, count(owner[found.overlaps[0]]), ~spelt]
        self._figures = np.concatenate([self._figures, np.stack(figures, axis=1).astype(np.int64)])
        self._pairs = np.concatenate([self._pairs, ids_a[found.links[0]] << ID_BITS | ids_b[found.links[1]]])
        self._pair_starts = np.concatenate([self._pair_starts, self._pair_starts[-1] + np.cumsum(links)])
        # A group's tokens of the first vocabulary come before those of the second.
        order = np.argsort(np.concatenate([2 * found.groups_a, 2 * found.groups_b + 1]), kind="stable")
        names = np.concatenate([self._names[0].of(ids_a, last_a), self._names[1].of(ids_b, last_b)])[order].tolist()
        starts = _starts(sizes_a + sizes_b).tolist()
        self._spelled.extend("".join(names[start:end]) for start, end in zip(starts, starts[1:]))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))

    def add(self, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        """Aligns some documents; returns their figures and words."""
        split = [WORDS.findall(" " + text.decode()) if text else [] for text in texts]
        self._learn(list(set().union(*split).difference(self.words)))
        known = self.words.__getitem__
        words = np.fromiter((known(word) for row in split for word in row), np.int64, sum(map(len, split)))
        starts = _starts(np.fromiter(map(len, split), np.int64, len(split)))
        figures = _per_row(self._figures[words], starts)
        good = figures[:, 5] == 0
        # Documents with a word that can't be spelt have no tokens.
        owner = np.repeat(np.arange(len(split)), np.diff(starts))
        words, owner = words[good[owner]], owner[good[owner]]
        figures *= good[:, None]
        digests = [
            hashlib.sha256("".join([self._spelled[known(word)] for word in row])[:-1].encode()).hexdigest() if row and fine else ""
            for row, fine in zip(split, good)
        ]
        places = np.sort(owner << 32 | words)
        owner, words = places >> 32, places & 0xFFFFFFFF
        self._count(owner, words)
        # Steps from word to word take less room than their numbers.
        first = np.diff(owner, prepend=-1) != 0
        steps = np.where(first, words, np.diff(words, prepend=0)).astype(np.int32)
        sizes = np.bincount(owner, minlength=len(split))
        columns = [pa.array(ids, pa.int64()), *[pa.array(figures[:, n]) for n in range(5)], pa.array(digests, pa.string())]
        columns.append(pa.ListArray.from_arrays(pa.array(_starts(sizes), pa.int32()), pa.array(steps)))
        return pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_overlaps", "digest", "words"])

    def _count(self, owner: np.ndarray, words: np.ndarray) -> None:
        new = (np.diff(owner, prepend=-1) != 0) | (np.diff(words, prepend=-1) != 0)
        owner, words = owner[new], words[new]
        sizes = np.diff(self._pair_starts)[words]
        ends = np.cumsum(sizes)
        at = np.repeat(self._pair_starts[words] - ends + sizes, sizes) + np.arange(sizes.sum())
        # Documents are numbered within the part, which has far fewer than 2**22.
        held = np.unique(self._pairs[at] << 22 | np.repeat(owner, sizes)) >> 22
        self._counts.append(np.stack(np.unique(held, return_counts=True)))
        if sum(part.shape[1] for part in self._counts) > 4_000_000:
            self._counts = [self._merged()]

    def _merged(self) -> np.ndarray:
        pairs, counts = np.concatenate(self._counts, axis=1)
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return np.stack([pairs[first], np.add.reduceat(counts, first)]) if len(pairs) else np.zeros((2, 0), np.int64)

    def finish(self) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        """All linked pairs, the number of documents that hold each, and the links of each word by place in that list."""
        pairs, counts = self._merged()
        known = pa.ListArray.from_arrays(
            pa.array(self._pair_starts, pa.int32()), pa.array(np.searchsorted(pairs, self._pairs).astype(np.int32))
        )
        return pairs, counts, pa.RecordBatch.from_arrays([known], ["links"])


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


_BLOCK_SCHEMA = "block bigint, kind string, packed binary, pairs array<bigint>, documents array<bigint>"


def _align_partition(path_a: str, path_b: str):
    """Aligns a partition in blocks: rows of packed documents, then one of word links and one of pair counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(path_a, path_b)
        names = _Names(len(tokenizers.bytes_a), ",|"), _Names(len(tokenizers.bytes_b), ",;")
        number = TaskContext.get().partitionId() << 32
        block = _Block(tokenizers, names)

        def row(kind: str, packed: bytes | None, pairs=None, counts=None) -> pa.RecordBatch:
            values = [[number], [kind], [packed], [pairs], [counts]]
            types = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(
                [pa.array(value, kind) for value, kind in zip(values, types)],
                ["block", "kind", "packed", "pairs", "documents"],
            )

        def closing() -> Iterator[pa.RecordBatch]:
            pairs, counts, links = block.finish()
            yield row("links", _packed(links))
            yield row("pairs", None, pairs, counts)

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in text_parts(batch.column(1)):
                yield row("documents", _packed(block.add(ids[at : at + len(texts)], texts)))
                at += len(texts)
                if len(block.words) >= BLOCK_WORDS:
                    yield from closing()
                    number, block = number + 1, _Block(tokenizers, names)
        yield from closing()

    return run


def _figures_of_block(packed: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds to a block's documents what their links amount to in the whole corpus."""
    kinds, parts = packed["kind"].to_pylist(), packed["packed"].to_pylist()
    unpack = lambda part: pa.ipc.open_stream(part).read_all().combine_chunks()
    links = unpack(parts[kinds.index("links")])["links"].combine_chunks()
    values = np.zeros((len(totals), 2), dtype=np.int64)
    places = totals["place"].to_numpy()
    values[places, 0], values[places, 1] = totals["best"].to_numpy(), totals["total"].to_numpy()
    per_word = _per_row(values[links.flatten().to_numpy()], links.offsets.to_numpy())
    found = []
    for kind, part in zip(kinds, parts):
        if kind == "documents":
            docs = unpack(part)
            words = docs["words"].combine_chunks()
            starts, steps = words.offsets.to_numpy(), np.cumsum(words.flatten().to_numpy(), dtype=np.int64)
            before = np.concatenate([[0], steps])[starts[:-1]]
            sums = _per_row(per_word[steps - np.repeat(before, np.diff(starts))], starts)
            docs = docs.drop_columns(["words"]).append_column("n_best", pa.array(sums[:, 0]))
            found.append(docs.append_column("count_sum", pa.array(sums[:, 1])))
    return pa.concat_tables(found) if found else pa.table({name: [] for name in _RESULT}).cast(_RESULT_TYPES)


_RESULT = ["id", "n_a", "n_b", "n_groups", "n_links", "n_overlaps", "digest", "n_best", "count_sum"]
_RESULT_TYPES = pa.schema([(name, pa.string() if name == "digest" else pa.int64()) for name in _RESULT])
_RESULT_SCHEMA = ", ".join(f"{name} {'string' if name == 'digest' else 'bigint'}" for name in _RESULT)


def align_documents(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Figures of how two tokenizers' tokens of each document line up.

    ``path_a`` is a byte-level tokenizer file, ``path_b`` a word-piece model that
    puts a space before texts; the first reads them with that space, too.
    Returns per document ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens that share a group), ``n_overlaps`` (pairs that
    share a byte), ``digest`` (SHA-256 of all groups), ``n_best`` (links to the
    partner that the first token has in the most documents, ties included) and
    ``count_sum`` (over all links, the number of documents that hold the pair
    linked). Other columns are left out. Ids must be whole numbers or NULL.

    NULL and empty texts, and texts that the tokens of one side don't spell,
    have zeros and an empty digest. Repeated rows repeat and count as documents
    of their own. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = stored(rows.mapInArrow(_align_partition(path_a, path_b), _BLOCK_SCHEMA), "aligned")
    pairs = blocks.where("kind = 'pairs'").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of"))
    pairs = pairs.select("block", "place", "of.*").withColumn("first", F.shiftright("pairs", ID_BITS))
    # Dealt by the first id, which serves both windows. A block has a pair once, however many documents hold it.
    dealt = pairs.repartition("first").withColumn("total", F.sum("documents").over(Window.partitionBy("first", "pairs")))
    most = F.max("total").over(Window.partitionBy("first"))
    totals = dealt.select("block", "place", "total", (F.col("total") == most).cast("long").alias("best"))
    packed = blocks.where("kind <> 'pairs'").select("block", "kind", "packed")
    return (
        packed.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(_figures_of_block, _RESULT_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer line up on every document."""
    docs = read_corpus(spark, folder, "documents")
    found = align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("digest").alias("groups_sha256"), "n_overlaps"
    )

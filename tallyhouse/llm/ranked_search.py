"""Ranked lexical search: the best documents of a corpus for each of many queries.

Documents are searched in blocks. In a block, each term has a posting list: the
documents that hold it and how much it adds to their scores. A sparse table over
a list gives the largest of any run of postings at once. Summed over the terms
of a query, these maxima bound the score of every document in an interval.

Intervals are taken best first. Each is split at the document to which one term
adds most; that document is scored and both remaining parts are bounded. Short
intervals are scored outright, and an interval whose bound is below the worst
result so far is never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import read_corpus, stored

# Queries searched in one pass over the corpus; their terms are sent to every task.
QUERIES_TOGETHER = 5_000
# Postings in one block of documents, and documents that are scored without splitting further.
BLOCK_POSTINGS = 2_000_000
SHORT_INTERVAL = 64
# Intervals opened at once; more of them are opened while a search goes on.
OPENED_TOGETHER = 8
# Texts are split into terms in parts of about so many bytes, to bound the memory.
PART_BYTES = 1 << 22
NO_ID = np.iinfo(np.int64).max

# Letters A-Z become a-z; signs and white space up to character 127 part terms.
_LOWER = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256)
)


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text."""
    counts: Counter[bytes] = Counter()
    plain = (text or b"").translate(_LOWER)
    at = 0
    while at < len(plain):
        # A part ends at a space, so no term is cut.
        end = plain.find(b" ", at + PART_BYTES) if len(plain) - at > PART_BYTES else -1
        end = end if end > 0 else len(plain)
        counts.update(plain[at:end].split())
        at = end
    return counts


def _count_terms(vocabulary):
    """The number of terms of each document, and how often it holds each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                counts = term_counts(text.as_py())
                known = counts.keys() & places.keys()
                lengths.append(counts.total())
                held.append([places[term] for term in known])
                times.append([counts[term] for term in known])
            columns = [batch.column(0), pa.array(lengths, pa.int64())]
            columns += [pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "times"])

    return count


class Postings:
    """Posting lists of a block of documents, one after another, with their sparse tables."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, documents: int) -> None:
        self.documents = documents
        places = terms.astype(np.int64) * documents + docs
        order = np.argsort(places)
        self._places = places[order]
        self._docs = docs[order]
        self._impacts = impacts[order]
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        # Level n holds, for each posting, the place of the largest of 2**n postings from there on.
        self._tables = [np.arange(len(terms), dtype=np.int32)]
        while 2 << (len(self._tables) - 1) <= longest:
            half = 1 << (len(self._tables) - 1)
            table = self._tables[-1]
            left, right = table[:-half], table[half:]
            self._tables.append(np.where(self._impacts[left] >= self._impacts[right], left, right))

    def runs(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term (rows) lie for each interval of documents (columns)."""
        base = terms[:, None] * self.documents
        return np.searchsorted(self._places, base + starts), np.searchsorted(self._places, base + ends)

    def largest(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact and document of the largest posting of each run; an empty run has impact 0."""
        impacts, docs = np.zeros(first.shape, dtype=np.int64), np.zeros(first.shape, dtype=np.int64)
        levels = np.frexp(last - first)[1] - 1
        for level in range(len(self._tables)):
            here = levels == level
            if here.any():
                left = self._tables[level][first[here]]
                right = self._tables[level][last[here] - (1 << level)]
                best = np.where(self._impacts[left] >= self._impacts[right], left, right)
                impacts[here], docs[here] = self._impacts[best], self._docs[best]
        return impacts, docs

    def scores(self, weights: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a posting in the runs, and their scores."""
        counts = (last - first).ravel()
        begins = np.repeat(first.ravel() - np.cumsum(counts) + counts, counts)
        at = begins + np.arange(counts.sum())
        docs, places = np.unique(self._docs[at], return_inverse=True)
        scores = np.zeros(len(docs), dtype=np.int64)
        np.add.at(scores, places, self._impacts[at] * np.repeat(np.repeat(weights, first.shape[1]), counts))
        return docs, scores


class Best:
    """The best ``k`` documents found so far; among equal scores the smaller id wins."""

    def __init__(self, k: int) -> None:
        self._k = k
        self.scores = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int64)

    @property
    def threshold(self) -> int:
        """A document needs this score at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.threshold
        scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
        order = np.lexsort((ids, -scores))[: self._k]
        self.scores, self.ids = scores[order], ids[order]


def search(postings: Postings, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds a block's best documents for one query to ``best``."""
    if not len(terms):
        return
    starts, ends = np.array([0]), np.array([postings.documents])
    bounds = np.array([np.iinfo(np.int64).max])
    together = OPENED_TOGETHER
    while True:
        # An equal bound may still hide an equal score with a smaller id.
        hopeful = bounds >= best.threshold
        starts, ends, bounds = starts[hopeful], ends[hopeful], bounds[hopeful]
        if not len(bounds):
            return
        order = np.argsort(-bounds, kind="stable")
        opened, kept = order[:together], order[together:]
        together *= 2
        first, last = postings.runs(terms, starts[opened], ends[opened])
        short = ends[opened] - starts[opened] <= SHORT_INTERVAL
        if short.any():
            docs, scores = postings.scores(weights, first[:, short], last[:, short])
            best.add(scores, ids[docs])
        # Longer intervals are split at the document to which one term adds most.
        lefts, rights = starts[opened][~short], ends[opened][~short]
        impacts, at = postings.largest(first[:, ~short], last[:, ~short])
        impacts *= weights[:, None]
        split = at[impacts.argmax(axis=0), np.arange(len(lefts))]
        some = impacts.max(axis=0, initial=0) > 0
        lefts, rights, split = lefts[some], rights[some], split[some]
        docs, scores = postings.scores(weights, *postings.runs(terms, split, split + 1))
        best.add(scores, ids[docs])
        lefts, rights = np.concatenate([lefts, split + 1]), np.concatenate([split, rights])
        lefts, rights = lefts[lefts < rights], rights[lefts < rights]
        impacts, _ = postings.largest(*postings.runs(terms, lefts, rights))
        starts = np.concatenate([starts[kept], lefts])
        ends = np.concatenate([ends[kept], rights])
        bounds = np.concatenate([bounds[kept], weights @ impacts])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins batches to blocks of a bounded number of postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_blocks(queries, documents: int, all_terms: int, k: int):
    """Searches the blocks of a partition for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, terms, weights = queries.value
        found = [Best(k) for _ in numbers]
        for block in _blocks(batches):
            block = block.combine_chunks()
            held, times = block["terms"].combine_chunks(), block["times"].combine_chunks()
            sizes = np.diff(held.offsets.to_numpy())
            ids = block["id"].fill_null(NO_ID).to_numpy()
            lengths = block["length"].to_numpy()
            held, times = held.flatten().to_numpy(), times.flatten().to_numpy()
            # Documents with the same leading term and length lie together, which keeps bounds close.
            leading = np.full(len(ids), -1)
            owners = np.repeat(np.arange(len(ids)), sizes)
            common = np.lexsort((times, owners))
            leading[owners[common]] = held[common]
            order = np.lexsort((lengths, leading))
            place = np.empty(len(ids), dtype=np.int64)
            place[order] = np.arange(len(ids))
            norms = 10 + 90 * lengths * documents // all_terms
            impacts = 1_000_000_000 * times // (1000 * times + 8 * norms[owners])
            postings = Postings(held, place[owners], impacts, len(ids))
            for best, own, weight in zip(found, terms, weights):
                search(postings, ids[order], own, weight, best)
        rows = np.repeat(numbers, [len(best.ids) for best in found])
        ids = np.concatenate([np.zeros(0, np.int64), *[best.ids for best in found]])
        scores = np.concatenate([np.zeros(0, np.int64), *[best.scores for best in found]])
        columns = [pa.array(rows, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return run


def _search_together(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Results of queries few enough to be sent to every task."""
    context = docs.sparkSession.sparkContext
    # Bounded by QUERIES_TOGETHER.
    rows = [(row["query"], sorted(term_counts((row["text"] or "").encode()))) for row in queries.collect()]
    vocabulary = {term: place for place, term in enumerate(sorted({term for _, terms in rows for term in terms}))}
    counted = docs.mapInArrow(
        _count_terms(context.broadcast(vocabulary)), "id bigint, length bigint, terms array<int>, times array<bigint>"
    )
    counted = stored(counted.where("length > 0"), "terms")
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row per query term at most.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = {
        row["term"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1))) for row in holding.collect()
    }
    known = [[place for place in map(vocabulary.get, terms) if place in weight] for _, terms in rows]
    sent = context.broadcast(
        (
            np.array([number for number, _ in rows], dtype=np.int64),
            [np.array(places, dtype=np.int64) for places in known],
            [np.array([weight[place] for place in places], dtype=np.int64) for places in known],
        )
    )
    return counted.mapInArrow(_search_blocks(sent, documents, all_terms, k), "query bigint, id bigint, score bigint")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    query_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Returns the ``k`` documents that score highest for each query: ``query_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of letters and digits, with every character above 127 counted
    as a letter, and A-Z as a-z. A term adds more to a score the fewer documents
    hold it, the more often the document does and the shorter that is. Only
    scores above 0 count. Equal scores are ranked by id, which must be a whole
    number; NULL comes last.

    Texts without terms, NULL included, are neither found nor counted. Repeated
    documents are found each by itself. Repeated rows of ``queries`` count once;
    a query id with several texts gets results for each of them. If either table
    is empty, so is the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    distinct = queries.select(F.col(query_col).alias("name"), F.col(text_col).alias("text")).distinct()
    numbered = stored(distinct.withColumn("query", F.monotonically_increasing_id()), "queries")
    passes = max(1, math.ceil(numbered.count() / QUERIES_TOGETHER))
    found = None
    for number in range(passes):
        own = numbered.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number)
        part = _search_together(docs, own, k)
        found = part if found is None else found.unionAll(part)
    # A partition of documents sends k rows per query at most.
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("query", "name"), "query").select(
        F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to see what a corpus has of a benchmark."""
    return ranked_search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))

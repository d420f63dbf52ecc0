"""Joins documents whose shingle sets are similar, by a grouped prefix join.

All shingles have one order, rare ones first. Two sets can only reach the
similarity if they share a shingle among the first few of each, their prefixes.
Sets of one size with the same prefix make one group, so a group enters the
join once however many sets it has. Groups that share a prefix shingle, and fit
by size and by its place in both, are paired. Only then are groups expanded,
and their members verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tallyhouse.llm.common import each_text, marked, read_corpus, send_small_batches, stored
from tallyhouse.llm.near_duplicates import (
    Links,
    distinct_sets,
    each_pair,
    outline,
    shingles,
    with_groups,
)

# Shingles are counted in this many counters, whatever the size of the corpus (4 MB in all).
COUNTER_BITS = 20
_SLICES = 256
# Sets in a list whose pairs are gone through one by one.
SHORT_LIST = 200
_PREFIXED = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("content", BinaryType()),
        StructField("outline", BinaryType()),
        StructField("prefix", ArrayType(LongType())),
        StructField("prefix_digest", BinaryType()),
    ]
)


def _counters(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_partition(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype="<u4")
        for batch in batches:
            for text in each_text(batch.column(0)):
                # Most texts are far shorter than the list of counters, so only theirs are touched.
                np.add.at(total, _counters(shingles(text, size)), 1)
        parts = [part.tobytes() for part in np.split(total, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    return count


def _add_up(key: tuple, parts: pa.Table) -> pa.Table:
    rows = np.frombuffer(b"".join(parts["counts"].to_pylist()), dtype="<u4").reshape(len(parts), -1)
    total = rows.sum(axis=0, dtype=np.uint64).astype("<u8").tobytes()
    return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.binary())], names=["slice", "counts"])


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle, in counters that shingles share.

    Every shingle of every text counts. A counter is at least as high as each of
    its shingles is frequent, so frequent shingles are known as such. The counts
    only put shingles in order; any order gives the same links.
    """
    parts = texts.mapInArrow(_count_partition(size), "slice int, counts binary")
    total = parts.groupBy("slice").applyInArrow(_add_up, "slice int, counts binary")
    found = {row["slice"]: row["counts"] for row in total.collect()}
    empty = np.zeros((1 << COUNTER_BITS) // _SLICES, dtype="<u8").tobytes()
    return np.frombuffer(b"".join(found.get(part, empty) for part in range(_SLICES)), dtype="<u8")


def prefix(elements: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that decide whether it can be linked, rare ones first."""
    length = len(elements) + percent * len(elements) // -100 + 1
    return elements[np.lexsort((elements, counts[_counters(elements)]))[:length]]


def _prefixer(size: int, percent: int, shared_counts):
    @F.arrow_udf(_PREFIXED)
    def prefixed(texts: pa.Array) -> pa.Array:
        counts = shared_counts.value
        sizes, contents, outlines, prefixes = [], [], [], []
        for text in each_text(texts):
            found = shingles(text, size)
            sizes.append(len(found))
            contents.append(xxhash.xxh3_128_digest(found.tobytes()))
            outlines.append(outline(found))
            prefixes.append(prefix(found, counts, percent) if len(found) else found)
        ends = pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32())
        values = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(contents, pa.binary()),
                pa.array(outlines, pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(values)),
                pa.array([xxhash.xxh3_128_digest(found.tobytes()) for found in prefixes], pa.binary()),
            ],
            _PREFIXED.names,
        )

    return prefixed


def _fits(percent: int, one: str, other: str) -> Column:
    """Whether two sets that first meet at these places can still share enough: nothing before is common."""
    needed = percent * (F.col(f"size_{one}") + F.col(f"size_{other}"))
    left = F.least(*[F.col(f"size_{side}") - F.col(f"place_{side}") for side in (one, other)])
    return (100 + percent) * left >= needed


def group_heads(sets: DataFrame, grouped: DataFrame) -> DataFrame:
    """The set that each group is named after, with the group's number of ``members``.

    Most sets are alone in their group; those stay where they are.
    """
    told = marked(sets, "node", grouped.where("members = 1").select("group"), "single")
    several = grouped.where("members > 1").select(F.col("group").alias("node"), "members")
    shared = told.where("not single").drop("single").join(several, "node")
    return told.where("single").drop("single").withColumn("members", F.lit(1).cast("long")).unionByName(shared)


def _link_sets(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Classes of the distinct shingle sets that have at least one link."""
    # A group is named after its smallest set.
    alike = ["size", "prefix_digest"]
    grouped = stored(sets.groupBy(alike).agg(F.min("node").alias("group"), F.count("*").alias("members")), "groups")
    heads = group_heads(sets, grouped)
    entries = heads.select(F.col("node").alias("group"), "size", "members", F.posexplode("prefix").alias("place", "element"))

    # In each list of groups with one prefix shingle, the group that has the fewest rarer ones leads.
    leaders = entries.groupBy("element").agg(
        F.sum("members").alias("sets"), F.min(F.struct("place", "group", "size")).alias("leader")
    )
    listed = stored(entries.join(stored(leaders.where("sets > 1"), "leaders"), "element"), "listed")
    # Only groups of several sets need their members listed; any other group is its own only member.
    several = grouped.where("members > 1").drop("members")
    inner = stored(sets.select("node", *alike).join(several, alike).select("group", "node", "size"), "members")
    links = Links(texts, size, percent)

    # Groups meet the leaders of their lists, and members the head of their group.
    led = listed.select(
        F.col("group").alias("a"),
        F.col("size").alias("size_a"),
        F.col("place").alias("place_a"),
        F.col("leader.group").alias("b"),
        F.col("leader.size").alias("size_b"),
        F.col("leader.place").alias("place_b"),
    )
    led = led.where((F.col("a") != F.col("b")) & _fits(percent, "a", "b")).select("a", "b", "size_a", "size_b")
    own = inner.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b"), "size", F.col("size").alias("size_b"))
    links.confirm(led.unionAll(own))

    # Lists that still hold several classes are expanded to all their sets.
    members = inner.select("group", "node").unionAll(grouped.where("members = 1").select("group", F.col("group").alias("node")))
    expanded = listed.select("element", "group", "size", "place", "sets").join(members, "group")
    expanded = stored(links.with_classes(expanded, "node", "class").drop("_class", "group"), "expanded")
    per_class = expanded.groupBy("element", "sets", "class").agg(F.count("*").alias("members"))
    mixed = per_class.groupBy("element", "sets").agg(
        F.count("*").alias("classes"), F.max(F.struct("members", "class")).alias("largest")
    )
    mixed = stored(mixed.where("classes > 1").select("element", F.col("largest.class").alias("pivot")), "mixed")
    around = stored(expanded.join(mixed, "element"), "around")

    # In a short list, sets of different classes are paired where they fit.
    short = around.where(F.col("sets") <= SHORT_LIST).select("element", "node", "size", "place", "class")
    links.confirm(each_pair(short, "element", _fits(percent, "a", "b")))

    # In a long one, that could be the square of its length, so sets are paired by what sets them apart.
    long = around.where(F.col("sets") > SHORT_LIST).select("pivot", "node", "size", "class").distinct()
    links.confirm_around(stored(long, "long"))
    return links.classes


def similar_documents(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Links documents whose sets of ``shingle_words``-word shingles are at least ``percent`` per cent similar.

    Returns ``document`` (the row as it came), ``n_shingles``, ``component_id``
    (the smallest id that links lead to, its own included) and ``keeper``, true
    for exactly one row of each component. No link is missed.

    Texts with fewer words are one shingle. Texts without words, NULL included,
    are linked with nothing. NULL ids never name a component that has another
    id. Rows that repeat an id stay rows of their own. An empty table gives no
    rows.
    """
    send_small_batches(docs.sparkSession)
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs.select(text_col), shingle_words))
    prefixed = docs.select(
        F.struct("*").alias("document"),
        F.monotonically_increasing_id().alias("row"),
        _prefixer(shingle_words, percent, counts)(F.col(text_col)).alias("set"),
    )
    prefixed = stored(prefixed.select("document", "row", "set.*"), "prefixes").select(
        "*", F.col("document")[id_col].alias("id"), F.col("document")[text_col].alias("text")
    )
    filled = prefixed.where("n_shingles > 0").withColumn("size", F.col("n_shingles"))
    nodes = distinct_sets(filled)
    sets = marked(filled, "row", nodes.select("node"), "is_node").where("is_node").withColumnRenamed("row", "node")
    narrow = stored(sets.select("node", "size", "prefix", "prefix_digest"), "sets")
    texts = filled.withColumnRenamed("row", "node")
    return with_groups(prefixed, nodes, _link_sets(narrow, texts, shingle_words, percent))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of texts that share nine tenths of their runs of three words."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return similar_documents(docs).select("document.doc_id", "n_shingles", "component_id")

"""Sharding of documents by a weighted hash tree of regions, racks and shards.

A document descends the tree one level at a time. At each level every child
draws an exponential number from the document's key and the child's own name,
divided by the child's weight, and the smallest draw wins. A child's draw
depends on nothing but itself, so a changed weight moves documents only into
or out of the subtree it belongs to.

A new shard that opens a region of its own therefore takes documents only into
itself. Inside an existing region the same holds as long as the weights above
the new shard stay as they were.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import read_corpus

# Numbering works on this many buckets per shard, so no task sorts a whole shard.
SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree: where shard ``number`` stands and its share of the data."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` equal shards, filling racks and regions in order."""
    per_region = per_rack * racks_per_region
    return [
        Shard(f"region-{n // per_region}", f"rack-{n % per_region // per_rack}", n) for n in range(shards)
    ]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own: documents move only into it."""
    number = max(leaf.number for leaf in tree) + 1
    return [*tree, Shard(f"region-of-{number}", "rack-0", number, weight)]


def grown_tree(shards: int, founding: int = 8) -> list[Shard]:
    """The tree of ``founding`` shards after it has grown, one region at a time, to ``shards``.

    The tree of one more shard is this tree with a new region, so documents
    only ever move into the newest shard.
    """
    if not 1 <= founding <= shards:
        raise ValueError("a tree starts with one shard or more and never shrinks")
    tree = even_tree(founding)
    while len(tree) < shards:
        tree = with_new_region(tree)
    return tree


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``, fixed by the key and the node's path."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(uniform) / F.lit(float(weight))


def _descend(key: Column, leaves: Sequence[Shard], levels: Sequence[str], path: str) -> Column:
    if not levels:
        return F.lit(leaves[0].number)
    children: dict[str, list[Shard]] = {}
    for leaf in leaves:
        children.setdefault(str(getattr(leaf, levels[0])), []).append(leaf)
    names = sorted(children)
    below = [_descend(key, children[name], levels[1:], f"{path}/{name}") for name in names]
    if len(names) == 1:
        return below[0]
    draws = [
        F.struct(_draw(key, f"{path}/{name}", sum(leaf.weight for leaf in children[name])), F.lit(i).alias("child"))
        for i, name in enumerate(names)
    ]
    winner = F.array_min(F.array(*draws))["child"]
    chosen = F.when(winner == 0, below[0])
    for i in range(1, len(names)):
        chosen = chosen.when(winner == i, below[i])
    return chosen


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number ``key`` belongs to. Equal keys, NULL included, share a shard."""
    if not tree:
        raise ValueError("the tree needs at least one shard")
    if any(leaf.weight <= 0 for leaf in tree):
        raise ValueError("every shard needs a weight above zero")
    return _descend(key, tree, ("region", "rack", "number"), "").cast("int")


def shard_documents(
    docs: DataFrame, tree: Sequence[Shard], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places every document and numbers the documents of each shard without gaps.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard``
    and ``slot`` (from 0 in each shard). Other columns are left out, so their
    names cannot clash. A NULL text has size 1 and the checksum of an empty
    text; rows with a NULL id share one shard; repeated rows get a slot each;
    an empty table gives no rows.

    Slots come from two passes over narrow rows: counts per shard and hash
    bucket give each bucket's first slot, and rows are numbered inside their
    bucket.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
    ).withColumn("_bucket", F.pmod(F.xxhash64(id_col, "size", "text_crc32"), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (
        placed.groupBy("shard", "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy("shard", "_bucket").orderBy(id_col, "size", "text_crc32")
    # At most SLOT_BUCKETS rows per shard, whatever the input: safe to broadcast.
    return (
        placed.withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(first_slots), ["shard", "_bucket"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8, founding: int = 8) -> DataFrame:
    """All documents in ``shards`` shards, and where each goes once there is one more.

    ``founding`` is the number of shards the documents were first dealt to. Keep
    it as ``shards`` grows.
    """
    return shard_documents(read_corpus(spark, folder, "documents"), grown_tree(shards, founding)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), grown_tree(shards + 1, founding)).alias("grown_shard"),
    )

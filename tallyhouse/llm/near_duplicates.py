"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A sketch has a fixed number of bins. In each round every shingle of a document
is thrown into one hashed bin, and a bin keeps the least value of the first
round that reached it. Rounds go on until all bins are full; bins that are
still empty then take the least value over all shingles. Equal bins of two
documents are as likely as their sets are similar, for small sets as well as
large ones.

Documents that agree on all bins of some band are candidates. Outlines of a few
bits per shingle rule out most candidates that aren't similar. The others are
confirmed on their full shingle sets, and confirmed links join into classes.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, BinaryType, LongType, StructField, StructType

from tallyhouse.llm.common import each_text, marked, read_corpus, send_small_batches, spread_join, stored
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.fingerprints import SequenceHashes, mix, word_hashes

_DIFFERENCE = StructType([StructField("count", LongType()), StructField("head", ArrayType(LongType()))])
_PROFILE = StructType(
    [StructField("elements", ArrayType(LongType())), StructField("counts", ArrayType(LongType()))]
)
# Texts around a pivot that show which differences from it are common.
SAMPLE = 32
# Sets in a bucket whose pairs are gone through one by one.
SHORT_BUCKET = 32
# 32 bands of 6 bins: a pair of similarity 0.8 is missed once in 17,000 cases.
BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS
_SKETCH = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("content", BinaryType()),
        StructField("outline", BinaryType()),
        StructField("bands", ArrayType(LongType())),
    ]
)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted fingerprints of the distinct runs of ``size`` words; A-Z count as a-z.

    A text with fewer words is one shingle, and one without words has none.
    """
    words = word_hashes(text.lower())
    if not len(words):
        return words
    size = min(size, len(words))
    starts = np.arange(len(words) - size + 1)
    return np.unique(SequenceHashes(words).of(starts, starts + size))


def outline(elements: np.ndarray) -> bytes:
    """One or two bits per element; a bit tells whether an odd number of elements falls on it."""
    bits = max(64, 1 << len(elements).bit_length())
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """In how many elements two sets differ at least, by their outlines.

    An element that both sets have changes the same bit of both, so each bit
    that differs takes another element that only one of them has.
    """
    short, long = sorted((one, other), key=len)
    if len(short) < len(long):
        long = np.bitwise_xor.reduce(np.frombuffer(long, np.uint8).reshape(-1, len(short))).tobytes()
    return (int.from_bytes(short) ^ int.from_bytes(long)).bit_count()


@F.arrow_udf(LongType())
def _least_difference(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(map(least_difference, left.to_pylist(), right.to_pylist()), pa.int64())


def _seeds(rounds: np.ndarray) -> np.ndarray:
    return (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The bins of a set that isn't empty, each holding round and hash of its least value."""
    full = np.iinfo(np.uint64).max
    result = np.full(bins, full, dtype=np.uint64)
    # Rounds are made a few at a time; a later round never lowers a bin that is full.
    step = int(np.ceil(bins * (np.log(bins) + 1) / len(elements)))
    for first in range(0, bins, step):
        rounds = np.arange(first, min(first + step, bins), dtype=np.uint64)[:, None]
        hashes = mix(elements[None, :] + _seeds(rounds))
        places = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        values = rounds << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        np.minimum.at(result, places.ravel().astype(np.int64), values.ravel())
        if result.max() < full:
            return result
    empty = np.flatnonzero(result == full)
    rounds = (bins + empty).astype(np.uint64)
    least = mix(elements[None, :] + _seeds(rounds[:, None])).min(axis=1)
    result[empty] = rounds << np.uint64(32) | least & np.uint64(0xFFFFFFFF)
    return result


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One fingerprint per band, different for equal bins in different bands."""
    places = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    return mix(mix(bins + places).reshape(BANDS, BAND_BINS).sum(axis=1))


def _sketcher(size: int):
    @F.arrow_udf(_SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        counts, contents, outlines, keys = [], [], [], []
        for text in each_text(texts):
            found = shingles(text, size)
            counts.append(len(found))
            contents.append(xxhash.xxh3_128_digest(found.tobytes()))
            outlines.append(outline(found))
            keys.append(band_keys(sketch(found)) if len(found) else found)
        ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(contents, pa.binary()),
                pa.array(outlines, pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64))),
            ],
            _SKETCH.names,
        )

    return sketched


def _comparer(size: int, percent: int):
    @F.arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        # Rows come sorted by one side, so a handful of recent sets is enough.
        recent: OrderedDict[bytes, np.ndarray] = OrderedDict()

        def elements(text: bytes) -> np.ndarray:
            found = recent.pop(text, None)
            if found is None:
                found = shingles(text, size)
                if len(recent) >= 8:
                    recent.popitem(last=False)
            recent[text] = found
            return found

        def linked(a: bytes, b: bytes) -> bool:
            first, second = elements(a), elements(b)
            common = len(np.intersect1d(first, second, assume_unique=True))
            return 100 * common >= percent * (len(first) + len(second) - common)

        return pa.array([linked(a, b) for a, b in zip(each_text(left), each_text(right))], pa.bool_())

    return similar


class Links:
    """Confirmed links between distinct shingle sets, and the classes they make so far.

    ``texts`` has the ``node``, ``text``, ``n_shingles`` and ``outline`` of every set.
    """

    def __init__(self, texts: DataFrame, size: int, percent: int) -> None:
        self._texts = texts
        self._similar = _comparer(size, percent)
        self._size = size
        self._percent = percent
        self.classes: DataFrame | None = None

    def with_classes(self, members: DataFrame, node: str, name: str) -> DataFrame:
        """Adds the class of ``node`` so far, itself if it has no links yet."""
        if self.classes is None:
            return members.withColumn(name, F.col(node))
        classes = self.classes.select(F.col("node").alias(node), F.col("component").alias("_class"))
        return members.join(classes, node, "left").withColumn(name, F.coalesce("_class", node)).drop("_class")

    def _outlined(self, pairs: DataFrame) -> DataFrame:
        """Those pairs that may be similar, as far as their outlines tell."""
        for side in ("a", "b"):
            known = F.struct("n_shingles", "outline").alias(f"set_{side}")
            pairs = pairs.join(self._texts.select(F.col("node").alias(side), known), side)
        differ = _least_difference(F.col("set_a.outline"), F.col("set_b.outline"))
        sizes = F.col("set_a.n_shingles") + F.col("set_b.n_shingles")
        return pairs.where((100 + self._percent) * differ <= (100 - self._percent) * sizes).select("a", "b")

    def confirm(self, pairs: DataFrame) -> None:
        """Checks candidate pairs ``a``, ``b`` with set sizes ``size_a``, ``size_b`` on their full sets.

        Texts are moved only for pairs that their outlines leave open.
        """
        # Sets of too different sizes can't reach the similarity.
        fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * self._percent
        pairs = stored(self._outlined(pairs.where(fits).select("a", "b").distinct()), "pairs")
        if self.classes is not None and pairs.isEmpty():
            return
        texts = texts_of(self._texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))
        left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        found = (
            pairs.join(left, "a").join(right, "b").where(self._similar(F.col("text_a"), F.col("text_b"))).select("a", "b")
        )
        found = stored(found, "confirmed")
        if self.classes is not None:
            if found.isEmpty():
                return
            # A set's link to its class stands for all earlier links.
            found = found.unionAll(self.classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.classes = stored(connected_components(found), "classes")

    def confirm_around(self, around: DataFrame) -> None:
        """Checks sets of large groups near a common ``pivot``, see :func:`pairs_by_difference`."""
        if not around.isEmpty():
            texts = texts_of(self._texts, around.select(F.explode(F.array("node", "pivot")).alias("node")))
            self.confirm(pairs_by_difference(around, texts, self._size, self._percent))


def each_pair(members: DataFrame, key: str, fits: Column | None = None) -> DataFrame:
    """All pairs of sets of different classes that share a ``key``, where ``fits`` holds."""

    def side(name: str) -> DataFrame:
        return members.select(key, *[F.col(c).alias(f"{c}_{name}") for c in members.columns if c != key])

    apart = (F.col("node_a") < F.col("node_b")) & (F.col("class_a") != F.col("class_b"))
    pairs = side("a").join(side("b"), key).where(apart if fits is None else apart & fits)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b")


def texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of ``members``, stored once; no other text is moved, see :func:`marked`."""
    wanted = marked(texts.select("node", "text"), "node", members.select("node"), "wanted")
    return stored(wanted.where("wanted").drop("wanted"), "texts")


def _link_sets(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Classes of the distinct shingle sets that have at least one link."""
    banded = sets.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    # One leader per bucket by number, and one by a hash that differs from bucket to bucket.
    member = F.struct("node", "size")
    leaders = (
        banded.groupBy("band")
        .agg(
            F.count("*").alias("members"),
            F.min(member).alias("first"),
            F.min(F.struct(F.xxhash64("node", "band").alias("draw"), member.alias("member"))).alias("drawn"),
        )
        .where("members > 1")
        .select("band", "first", F.col("drawn.member").alias("drawn"))
    )
    buckets = stored(banded.join(leaders, "band"), "buckets")
    links = Links(texts, size, percent)

    # First every set against the smallest leader of all its buckets.
    nearest = buckets.groupBy("node", "size").agg(F.min("first").alias("first")).where("node <> first.node")
    links.confirm(paired(nearest, "first"))

    # Then against the drawn leaders, where that could still join two classes.
    open_pairs = paired(buckets.where("node <> drawn.node"), "drawn").distinct()
    open_pairs = links.with_classes(links.with_classes(open_pairs, "a", "class_a"), "b", "class_b")
    links.confirm(open_pairs.where("class_a <> class_b"))

    # Last, buckets that still hold several classes: whatever could yet join two of them.
    members = stored(links.with_classes(buckets.select("band", "node", "size"), "node", "class"), "members")
    per_class = members.groupBy("band", "class").agg(F.count("*").alias("members"))
    mixed = (
        per_class.groupBy("band")
        .agg(
            F.count("*").alias("classes"),
            F.sum("members").alias("sets"),
            F.max(F.struct("members", "class")).alias("largest"),
        )
        .where("classes > 1")
        .select("band", "sets", F.col("largest.class").alias("pivot"))
    )
    around = stored(members.join(stored(mixed, "mixed"), "band"), "around")
    short = around.where(F.col("sets") <= SHORT_BUCKET).select("band", "node", "size", "class")
    links.confirm(each_pair(short, "band"))
    # In a large bucket, that could be the square of its size, so sets are paired by what sets them apart.
    large = around.where(F.col("sets") > SHORT_BUCKET).select("pivot", "node", "size", "class").distinct()
    links.confirm_around(stored(large, "large"))
    return links.classes


def _profiler(size: int):
    @F.arrow_udf(_PROFILE)
    def profile(samples: pa.Array) -> pa.Array:
        """Shingles that at least two texts of a sample share, and in how many they are."""
        elements, counts = [], []
        for texts in samples.to_pylist():
            found, times = np.unique(np.concatenate([shingles(text.encode(), size) for text in texts]), return_counts=True)
            elements.append(found[times > 1])
            counts.append(times[times > 1])
        ends = pa.array(np.cumsum([0, *map(len, elements)]), pa.int32())
        columns = [np.concatenate([np.zeros(0, np.uint64), *elements]).view(np.int64), np.concatenate([[0][:0], *counts]).astype(np.int64)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(column)) for column in columns], ["elements", "counts"]
        )

    return profile


def _differ(size: int, percent: int):
    def order(found: np.ndarray, elements: np.ndarray, counts: np.ndarray, missing: bool) -> np.ndarray:
        """How common each difference is in the sample."""
        if not len(elements):
            return np.full(len(found), SAMPLE if missing else 0)
        at = np.minimum(np.searchsorted(elements, found), len(elements) - 1)
        times = np.where(elements[at] == found, counts[at], 0)
        return SAMPLE - times if missing else times

    @F.arrow_udf(_DIFFERENCE)
    def differences(texts: pa.Array, pivots: pa.Array, profiles: pa.Array) -> pa.Array:
        elements, counts = profiles.field("elements"), profiles.field("counts")
        totals, heads = [], []
        previous, pivot = None, None
        for row, (text, pivot_text) in enumerate(zip(each_text(texts), each_text(pivots))):
            if pivot_text != previous:
                previous, pivot = pivot_text, shingles(pivot_text, size)
            known = elements[row].values.to_numpy().view(np.uint64), counts[row].values.to_numpy()
            own = shingles(text, size)
            added = np.setdiff1d(own, pivot, assume_unique=True)
            missing = np.setdiff1d(pivot, own, assume_unique=True)
            found = np.concatenate([added, missing])
            common = np.concatenate([order(added, *known, False), order(missing, *known, True)])
            totals.append(len(found))
            heads.append(found[np.lexsort((found, common))][: len(own) * (100 - percent) // percent + 1])
        ends = pa.array(np.cumsum([0, *map(len, heads)]), pa.int32())
        listed = np.concatenate([np.zeros(0, np.uint64), *heads]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(listed))], ["count", "head"]
        )

    return differences


def pairs_by_difference(around: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of sets near a common pivot that may be similar, though one of them isn't similar to the pivot.

    Large groups of near copies have many members just below the similarity.
    Comparing each with the whole group would take the square of its size. But
    two sets that differ from the pivot in d and e shingles, and from each other
    in at most t, have at least (d + e - t) / 2 of these differences in common.
    With all differences in one order, such a pair meets within the first
    d - (d + e - t) / 2 + 1 of one and the first e - (d + e - t) / 2 + 1 of the
    other. Any order will do; rare differences come first here, judged by a
    small sample around the pivot, and independent copies hardly share those.
    So few pairs are left, and none that is similar is lost. Each set is also
    paired with the pivot itself.
    """
    drawn = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("node"), "node"))
    sample = around.withColumn("_drawn", drawn).where(F.col("_drawn") <= SAMPLE).select("pivot", "node")
    profiles = sample.join(texts, "node").groupBy("pivot").agg(F.collect_list("text").alias("texts"))
    pivots = texts.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text"))
    pivots = stored(profiles.select("pivot", _profiler(size)(F.col("texts")).alias("profile")).join(pivots, "pivot"), "pivots")
    compared = spread_join(around.where("node <> pivot").join(texts, "node"), pivots, "pivot", by="node")
    differences = _differ(size, percent)(F.col("text"), F.col("pivot_text"), F.col("profile"))
    compared = stored(compared.select("pivot", "node", "size", "class", differences.alias("differences")), "differences")
    places = compared.select(
        "pivot", "node", "size", "class", F.col("differences.count").alias("count"), F.posexplode("differences.head").alias("place", "element")
    )
    # The set with fewer differences needs only this part of its list.
    first = (2 * percent * F.col("place") <= (100 - percent) * F.col("size")) & (
        (100 + percent) * F.col("place") <= 100 * F.col("count")
    )
    left = places.where(first).select("pivot", "element", *[F.col(c).alias(f"{c}_a") for c in ("node", "size", "class", "count", "place")])
    right = places.select("pivot", "element", *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "class", "count", "place")])
    allowed = (100 - percent) * (F.col("size_a") + F.col("size_b"))
    surplus = (100 + percent) * (F.col("count_a") - F.col("count_b"))
    meets = (
        (F.col("class_a") != F.col("class_b"))
        & (F.struct("count_a", "node_a") < F.struct("count_b", "node_b"))
        & (2 * (100 + percent) * F.col("place_a") <= allowed + surplus)
        & (2 * (100 + percent) * F.col("place_b") <= allowed - surplus)
    )
    pairs = left.join(right, ["pivot", "element"]).where(meets)
    found = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b")
    # Sets of other classes against the pivot; its size is at most their own and the differences.
    direct = compared.where(
        (F.col("class") != F.col("pivot"))
        & ((100 + percent) * F.col("differences.count") <= (100 - percent) * (2 * F.col("size") + F.col("differences.count")))
    )
    return found.unionAll(
        direct.select(F.col("node").alias("a"), F.col("pivot").alias("b"), "size", F.col("size").alias("size_b"))
    ).distinct()


def paired(members: DataFrame, leader: str) -> DataFrame:
    return members.select(
        F.col("node").alias("a"),
        F.col(f"{leader}.node").alias("b"),
        F.col("size").alias("size_a"),
        F.col(f"{leader}.size").alias("size_b"),
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose shingle sets are at least ``percent`` per cent similar.

    Returns ``document`` (the row as it came), ``n_shingles``, ``component_id``
    (the smallest id that links lead to, its own included) and ``keeper``, true
    for exactly one row of each group.

    Texts without words, NULL included, are linked with nothing. NULL ids never
    name a group that has another id. Rows that repeat an id stay rows of their
    own. An empty table gives no rows.

    Documents with equal shingle sets are one node, so thousands of copies cost
    one. Near copies are linked to leaders first; after that, pairs are compared
    only where they could still join two classes, and never all inside one.
    """
    send_small_batches(docs.sparkSession)
    sketched = docs.select(
        F.struct("*").alias("document"),
        F.monotonically_increasing_id().alias("row"),
        _sketcher(shingle_words)(F.col(text_col)).alias("set"),
    )
    sketched = stored(sketched.select("document", "row", "set.*"), "sketches").select(
        "*", F.col("document")[id_col].alias("id"), F.col("document")[text_col].alias("text")
    )
    filled = sketched.where("n_shingles > 0")
    nodes = distinct_sets(filled)
    sets = marked(filled, "row", nodes.select("node"), "is_node").where("is_node").withColumnRenamed("row", "node")
    texts = filled.withColumnRenamed("row", "node")
    return with_groups(sketched, nodes, _link_sets(sets, texts, shingle_words, percent))


def distinct_sets(filled: DataFrame) -> DataFrame:
    """One ``node`` (the smallest row number) for each distinct shingle set."""
    return stored(filled.groupBy("content").agg(F.min("row").alias("node")), "nodes")


def with_groups(sketched: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Names every document's group after its smallest id and picks the row that stands for it.

    Only documents in groups of two or more are joined with a verdict; all
    others stand for themselves and stay where they are.
    """
    named = nodes.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("class"))
    filled = sketched.where("n_shingles > 0").select("content", "row", "id")
    grouped = stored(spread_join(filled, named, "content", by="row"), "grouped")
    keeper = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("keeper")
    groups = stored(grouped.groupBy("class").agg(F.count("*").alias("rows"), keeper).where("rows > 1"), "groups")
    verdicts = spread_join(grouped, groups, "class", by="row").select(
        "row", F.col("keeper.id").alias("group_id"), (F.col("row") == F.col("keeper.row")).alias("chosen")
    )
    verdicts = stored(verdicts, "verdicts")
    told = marked(sketched.select("document", "row", "n_shingles", "id"), "row", verdicts.select("row"), "in_group")
    alone = told.where("not in_group").select(
        "document", "n_shingles", F.col("id").alias("component_id"), F.lit(True).alias("keeper")
    )
    return alone.unionAll(
        told.where("in_group")
        .join(verdicts, "row")
        .select("document", "n_shingles", F.col("group_id").alias("component_id"), F.col("chosen").alias("keeper"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies on pairs of words, and whether it stands for the group."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicates(docs, shingle_words=2).select("document.doc_id", "n_shingles", "component_id")
    # A step of its own, so that Spark sees that no text is needed above.
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

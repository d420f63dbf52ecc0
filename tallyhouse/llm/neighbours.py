"""Nearest neighbours by cosine, along several shifted Hilbert curves.

Each curve turns vectors by a random rotation, shifts them, and orders them
along a Hilbert curve through the first few axes, so vectors that lie close
tend to follow each other. Every curve is cut into ranges of equal size. A
query meets the vectors of its own range, of the two beside it and of all
others that its own grid cell reaches into, on every curve, compared on their original numbers; the best of all curves are kept.

The ranges are shares of the table, so recall doesn't fall as the table grows,
and the work per query grows with it. Vectors with real structure need fewer
and narrower ranges than random ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, LongType, StructField, StructType

from tallyhouse.llm.common import read_corpus, stored

AXES, AXIS_BITS = 8, 6
TIE_BITS = 15
SAMPLE_VECTORS = 4096
LEAST_RANGE = 64
# Vectors one task compares at a time.
CHUNK_ROWS = 100_000
QUERY_ROWS = 128
# Far above the rounding of a product of matrices, far below any difference that matters.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Curves:
    """Rotations, the middle, spread and shift of each curve's axes, and a factor that mixes ties."""

    axes: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    shift: np.ndarray
    mix: np.ndarray


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (one row each) along the Hilbert curve.

    Works from the coarsest bit down, undoing the reflections and swaps of the
    curve at each level, and takes the Gray code off at the end.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flips) >> bit) & 1
    return place


def fit_curves(sample: np.ndarray, curves: int, seed: int = 7) -> Curves:
    """Random rotations, scaled to the spread of a sample of unit vectors."""
    draw = np.random.default_rng(seed)
    width = sample.shape[1]
    used = min(AXES, width)
    axes = np.stack([np.linalg.qr(draw.normal(size=(width, width)))[0][:, :used] for _ in range(curves)])
    along = np.einsum("nd,cda->cna", sample, axes)
    shift = draw.uniform(0, 0.5, size=(curves, used))
    mix = draw.integers(0, 1 << 64, size=curves, dtype=np.uint64) | np.uint64(1)
    return Curves(axes, along.mean(axis=1), along.std(axis=1) + 1e-9, shift, mix)


def curve_places(units: np.ndarray, curves: Curves, ties: np.ndarray) -> np.ndarray:
    """One place per vector and curve.

    ``ties``, a hash of 64 bits, spreads vectors that share a cell, in another order on each curve.
    """
    places = []
    for axes, middle, spread, shift, mix in zip(curves.axes, curves.middle, curves.spread, curves.shift, curves.mix):
        level = 1 / (1 + np.exp(-1.7 * (units @ axes - middle) / spread))
        cells = ((level / 2 + shift) * (1 << AXIS_BITS)).astype(np.int64)
        order = (ties.astype(np.uint64) * mix >> np.uint64(64 - TIE_BITS)).astype(np.int64)
        places.append(hilbert_order(np.minimum(cells, (1 << AXIS_BITS) - 1), AXIS_BITS) << TIE_BITS | order)
    return np.stack(places, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)


def _placer(curves: Curves, number: str):
    kind = StructType([StructField("places", ArrayType(LongType())), StructField("numbers", BinaryType())])

    @F.arrow_udf(kind)
    def placed(vectors: pa.Array, ties: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        places = curve_places(units, curves, ties.to_numpy())
        ends = pa.array(np.arange(len(rows) + 1) * places.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(places.ravel())), pa.array([row.tobytes() for row in rows.astype(number)])],
            ["places", "numbers"],
        )

    return placed


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``left`` with the same row of ``right``, in double precision."""
    return np.einsum("nd,nd->n", left, right) / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1))


def _best_in_chunk(keep: int, number: str):
    """The ``keep`` vectors nearest to each query, with ties in order of id.

    A product of matrices finds them up to rounding; all that could be among
    them are then scored one by one on the original numbers.
    """

    def best(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["numbers"].to_pylist()), dtype=number).reshape(len(table), -1).astype(np.float64)
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        asks = table["asks"].to_numpy()
        ids = pc.rank(table["first_id"].combine_chunks(), tiebreaker="min").to_numpy()[~asks].astype(np.int64)
        others = rows[~asks]
        count = min(keep, len(others))
        asked, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float64)]
        for first in range(0, int(asks.sum()) if count else 0, QUERY_ROWS):
            queries = np.flatnonzero(asks)[first : first + QUERY_ROWS]
            near = units[queries] @ units[~asks].T
            least = np.partition(near, len(others) - count, axis=1)[:, len(others) - count]
            for query, row, bound in zip(queries, near, least - ROUNDING):
                close = np.flatnonzero(row >= bound)
                exact = _cosines(np.broadcast_to(rows[query], (len(close), rows.shape[1])), others[close])
                top = np.lexsort((ids[close], -exact))[:count]
                asked.append(np.full(len(top), query))
                found.append(close[top])
                scores.append(exact[top])
        listed = table.select(["node", "first_id"])
        near = listed.filter(pa.array(~asks)).take(pa.array(np.concatenate(found)))
        query = listed["node"].take(pa.array(np.concatenate(asked)))
        return near.add_column(0, "query", query).append_column("score", pa.array(np.concatenate(scores)))

    return best


@F.arrow_udf(DoubleType())
def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    """Cosine of two vectors in double precision."""
    return pa.array(_cosines(_matrix(left), _matrix(right)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    curves: int = 6,
    ranges: int = 12,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors nearest by cosine to every row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, with ties
    in order of id. Vectors that are NULL, all zero, or hold NULL, NaN or
    infinite numbers take no part, nor do rows without an id; all others must
    have one length. With fewer than ``k`` others, all are returned. An empty
    table gives no rows. Other columns are left out.

    Equal vectors are searched for once. Each group carries its ``k`` + 1
    smallest ids, which is all that any query can need of it.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    ids = rows.select("id", "vector").withColumn("_first", first).where(F.col("_first") <= k + 1)
    ids = ids.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    asked = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    nodes = stored(ids.join(asked, "vector").withColumn("node", F.monotonically_increasing_id()), "nodes")

    sample = nodes.orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        )
    units = _matrix(sample)
    fitted = fit_curves(units / np.linalg.norm(units, axis=1, keepdims=True), curves)
    number = "<f4" if isinstance(nodes.schema["vector"].dataType.elementType, FloatType) else "<f8"
    placed = stored(nodes.select("node", "asks", F.get("ids", F.lit(0)).alias("first_id"), _placer(fitted, number)(F.col("vector"), F.xxhash64("vector")).alias("placed")), "placed")
    placed = placed.select("node", "asks", "first_id", "placed.*")

    # A small table has fewer ranges, so that each holds enough neighbours.
    count = placed.count()
    ranges = max(1, min(ranges, count // LEAST_RANGE))
    chunks = -(-count // (ranges * CHUNK_ROWS))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = placed.agg(*[F.percentile_approx(F.get("places", F.lit(c)), shares) for c in range(curves)]).first()
    bounds = F.array(*[F.array(*map(F.lit, cut[: ranges - 1])).cast("array<bigint>") for cut in cuts])

    def range_of(place: Column) -> Column:
        return F.size(F.filter(F.get(bounds, F.col("curve")), lambda cut: cut < place))

    spread = placed.select("node", "asks", "first_id", "numbers", F.posexplode("places").alias("curve", "place"))
    spread = spread.withColumn("range", range_of(F.col("place")))
    others = spread.select(
        "node", F.lit(False).alias("asks"), "first_id", "numbers", "curve", "range", F.pmod(F.xxhash64("node"), F.lit(chunks)).alias("chunk")
    )
    # A cell that holds many near copies can span more ranges than the three around the query.
    ties = F.lit((1 << TIE_BITS) - 1)
    last = F.col("place").bitwiseOR(ties)
    lowest = F.greatest(F.least(F.col("range") - 1, range_of(last - ties)), F.lit(0))
    highest = F.least(F.greatest(F.col("range") + 1, range_of(last)), F.lit(ranges - 1))
    asking = (
        spread.where("asks")
        .withColumn("range", F.explode(F.sequence(lowest, highest)))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    )
    # The query's own vector and k + 1 others, in order of score and smallest id, hold all its answers.
    keep = k + 2
    id_type = placed.schema["first_id"].dataType.simpleString()
    found = (
        others.unionByName(asking.drop("place"))
        .groupBy("curve", "range", "chunk")
        .applyInArrow(_best_in_chunk(keep, number), f"query long, node long, first_id {id_type}, score double")
        .groupBy("query", "node", "first_id")
        .agg(F.max("score").alias("score"))
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))
    found = found.withColumn("_best", best).where(F.col("_best") <= keep).select("query", "node")
    near = nodes.select("node", F.col("vector").alias("near"), "ids")
    own = nodes.select(F.col("node").alias("query"), "vector")
    scored = found.join(near, "node").join(own, "query").select("vector", "ids", cosine(F.col("vector"), F.col("near")).alias("score"))
    # A query leaves out one id, its own, so the first k + 1 serve all queries with this vector.
    order = F.row_number().over(Window.partitionBy("vector").orderBy(F.desc("score"), "id"))
    answers = scored.select("vector", "score", F.explode("ids").alias("id")).withColumn("_order", order).where(F.col("_order") <= k + 1)
    answers = stored(answers.groupBy("vector").agg(F.collect_list(F.struct("score", "id")).alias("answers")), "answers")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        rows.where("asks")
        .join(answers, "vector")
        .select(F.col("id").alias("query_id"), F.explode("answers").alias("answer"))
        .select("query_id", F.col("answer.id").alias("vec_id"), F.col("answer.score").alias("score"))
        .where("query_id <> vec_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

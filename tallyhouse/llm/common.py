"""Helpers the training-data operators share: scratch tables and batches of text."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import shared_dir
from tallyhouse.sources.tables import table_path


# Scratch tables that this process wrote and has not removed yet.
_scratch: list[str] = []
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts that a Python task is sent at once.
BATCH_ROWS = 500


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` (documents, conversations, embeddings) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def send_small_batches(spark: SparkSession) -> None:
    """From now on, Python tasks of this session are sent ``BATCH_ROWS`` rows at once, or fewer where that is set.

    A batch is held outside the heap and again in Python. Spark's 10,000 rows
    fit numbers; as many texts take hundreds of MB on each executor.
    """
    if not 0 < int(spark.conf.get(_BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh table in the shared folder and returns a reader of it.

    This cuts lineage: a lost executor costs no recomputation beyond the
    table's own files, and a result used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tallyhouse-llm/{label}-{uuid.uuid4().hex}"
    _scratch.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(made: list[str]) -> Iterator[None]:
    """Adds to ``made`` the scratch tables that are written inside the block."""
    before = set(_scratch)
    yield
    made.extend(path for path in _scratch if path not in before)


def drop_scratch(spark: SparkSession, tables: list[str], in_use: DataFrame) -> None:
    """Removes those scratch ``tables`` that this process wrote and that ``in_use`` doesn't read."""
    gone = [path for path in dict.fromkeys(tables) if path in _scratch]
    # The last folder of a scratch path is unique, however a store spells the rest of it.
    read = {part for file in (in_use.inputFiles() if gone else []) for part in file.split("/")}
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    for path in gone:
        if path.rsplit("/", 1)[-1] not in read:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(settings).delete(place, True)
            _scratch.remove(path)


def spread_join(many: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner", ways: int = 8) -> DataFrame:
    """Joins on a ``key`` that may hold much of ``many``: its rows are dealt by ``by`` over ``ways`` tasks.

    Each row of ``few``, which has a key at most once, is sent to all of them.
    """
    dealt = many.withColumn("_way", F.pmod(F.xxhash64(by), F.lit(ways)))
    copies = few.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [key, "_way"], how).drop("_way")


def marked(rows: DataFrame, key: str, listed: DataFrame, mark: str) -> DataFrame:
    """Adds ``mark``: whether the row number ``key`` is in the only column of ``listed``.

    The list is stored first, one bit for each number and 64 numbers to a row.
    So it stays short enough to be sent to the wide ``rows``, which then aren't
    moved, where a plain list of many millions would not.
    """
    number = F.col(listed.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))
    blocks = stored(listed.groupBy(F.shiftright(number, 6).alias("_block")).agg(F.bit_or(bit).alias("_bits")), "marks")
    found = F.getbit("_bits", F.col(key).bitwiseAND(63).cast("int")) == 1
    joined = rows.withColumn("_block", F.shiftright(key, 6)).join(blocks, "_block", "left")
    return joined.withColumn(mark, F.coalesce(found, F.lit(False))).drop("_block", "_bits")


def utf8_rows(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL becomes empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def each_text(texts: pa.Array, rows: int = 256) -> Iterator[bytes]:
    """The UTF-8 bytes of one text after the other, so that a batch is never held a second time."""
    for first in range(0, len(texts), rows):
        yield from utf8_rows(texts[first : first + rows])


def text_parts(texts: pa.Array, size: int = 2_000_000) -> Iterator[list[bytes]]:
    """The texts in lists of about ``size`` bytes, to bound what is held of each at once."""
    part, held = [], 0
    for text in each_text(texts):
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    yield part

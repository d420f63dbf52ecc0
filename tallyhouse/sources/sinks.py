"""Writing warehouse tables so that readers only ever see complete versions.

A table set lives under a root folder::

    root/versions/<version>/<table>/   Parquet files of one table
    root/_published/                   publish log: one row per completed version

A job writes every table of a new version, checks it, and only then appends
one row to the publish log. Readers take the newest version in the log, so
they see the previous complete version until the append commits, and never
a half-written one. A job that stops part-way leaves an unlisted version
behind; the next run simply writes a newer one. Nothing is deleted.

Only DataFrame writes and reads are used, so the same code runs against HDFS,
object stores or a local disk.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at_ms", T.LongType()),
    ]
)


class NothingPublished(RuntimeError):
    """No complete version exists under the root yet."""


def new_version() -> str:
    """A fresh version name; later versions sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def write_table(df: DataFrame, path: str, stored_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing whatever an interrupted attempt left there.

    ``stored_by`` names columns whose values get folders of their own. Rows of
    one folder are brought together first, large ones in several files.
    """
    if stored_by:
        df = df.hint("rebalance", *stored_by)
    df.write.mode("overwrite").partitionBy(*stored_by).parquet(path)


def publish(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    """Marks ``version`` complete by appending it to the publish log."""
    row = [(version, list(tables), time.time_ns() // 1_000_000)]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def latest_version(spark: SparkSession, root: str) -> str:
    """Newest published version under ``root``."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_published")
        newest = log.agg(F.max("version")).first()[0]
    except Exception as exc:  # the log folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NothingPublished(f"no published version under {root}") from exc
        raise
    if newest is None:
        raise NothingPublished(f"no published version under {root}")
    return newest


def read_version(spark: SparkSession, root: str, version: str, tables: list[str]) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(version_path(root, version, t)) for t in tables}


def write_and_publish(
    spark: SparkSession,
    root: str,
    frames: Mapping[str, DataFrame],
    check=None,
    stored_by: Sequence[str] = (),
) -> tuple[str, dict[str, DataFrame]]:
    """Writes all ``frames`` as one new version, runs ``check`` on the written tables, then publishes.

    ``check`` receives the written tables and raises to refuse publication.
    Returns the version and its tables, read back from storage.
    """
    version = new_version()
    for name, df in frames.items():
        write_table(df, version_path(root, version, name), stored_by)
    written = read_version(spark, root, version, list(frames))
    if check is not None:
        check(written)
    publish(spark, root, version, list(frames))
    return version, written


def table_row_counts(spark: SparkSession, frames: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """One row per table: its name and row count, as a lazily evaluated union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_column), "row_count") for n, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

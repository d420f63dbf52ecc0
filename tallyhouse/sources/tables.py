"""Reading landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: one Parquet file or directory per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``folder``; filters and projections push into the scan.

    Tables with a declared raw schema are read with it, which skips schema
    inference over file footers and fixes the types the cleaning expects.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))

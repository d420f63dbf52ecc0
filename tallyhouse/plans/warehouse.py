"""Loading, publishing and reporting on the warehouse.

* :func:`load_table` cleans one raw table and publishes it as a new version
  of that single table.
* :func:`build_star_schema` cleans all six, writes them as one unpublished
  version, checks keys and column lengths on what was written, and only then
  publishes the version. A failure at any step leaves the previous complete
  version as the one readers see.
* :func:`run_business_reports` runs the nine reports over the newest
  published schema and writes each report's rows as its own table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas as S
from tallyhouse.plans import reports as reports_sql
from tallyhouse.plans.quality import require_valid
from tallyhouse.plans.reports import BUSINESS_REPORTS
from tallyhouse.plans.star import Star
from tallyhouse.session import apply_job_settings, warehouse_dir
from tallyhouse.sources.sinks import (
    NothingPublished,
    latest_version,
    new_version,
    read_version,
    table_row_counts,
    write_and_publish,
    write_table,
)


# Version of the warehouse layout and cleaning rules. Bump it when either
# changes, so that tables published by older code are never read as current.
WAREHOUSE_FORMAT = 1


def warehouse_root(spark: SparkSession, source_dir: str, warehouse: str | None) -> str:
    return f"{(warehouse or warehouse_dir(spark, source_dir)).rstrip('/')}/v{WAREHOUSE_FORMAT}"


class SchemaMismatch(RuntimeError):
    """A cleaned table does not have its declared warehouse columns and types."""


def require_declared_schema(name: str, df: DataFrame) -> DataFrame:
    """Checks, before anything runs, that ``df`` has exactly the declared columns and types of ``name``."""
    declared = [(f.name, f.dataType) for f in S.STAR_SCHEMAS[name].fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if declared != actual:
        raise SchemaMismatch(f"{name}: expected {declared}, got {actual}")
    return df


def load_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    warehouse: str | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Cleans the raw table behind ``table`` and publishes it; returns the written table.

    ``raw`` is the input as any reader of :mod:`tallyhouse.sources` gives it
    (PDF pages, REST objects, CSV, JSON, a database table). Without it, the
    table is read as Parquet from ``source_dir``.
    Unreadable values in kept rows fail the write, so nothing is published.
    """
    apply_job_settings(spark)
    root = f"{warehouse_root(spark, source_dir, warehouse)}/tables/{table}"
    star = Star.from_raw(spark, source_dir, None if raw is None else {S.SOURCE_OF[table]: raw})
    cleaned = require_declared_schema(table, star.table(table))
    _, written = write_and_publish(spark, root, {table: cleaned})
    return written[table]


def star_root(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> str:
    return f"{warehouse_root(spark, source_dir, warehouse)}/star"


def build_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    raw: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Builds and publishes the whole star schema at once; returns each table's row count.

    ``raw`` holds inputs that come from other readers, by raw table name; the
    rest is read as Parquet from ``source_dir``.
    """
    apply_job_settings(spark)
    tables = {name: require_declared_schema(name, df) for name, df in Star.from_raw(spark, source_dir, raw).tables().items()}
    _, written = write_and_publish(spark, star_root(spark, source_dir, warehouse), tables, check=require_valid)
    return table_row_counts(spark, written, "table_name")


def published_star(spark: SparkSession, root: str) -> tuple[str, Star]:
    """The newest complete version of the star schema under ``root``."""
    version = latest_version(spark, root)
    return version, Star.from_frames(read_version(spark, root, version, list(S.STAR_TABLES)), unique_keys=True)


def register_published_views(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> str:
    """Registers the newest published star schema as temporary views named after its tables.

    SQL users can then query ``dim_products``, ``orders_table`` and the rest
    with ``spark.sql``. Returns the version the views point at.
    """
    version, star = published_star(spark, star_root(spark, source_dir, warehouse))
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    return version


def run_business_reports(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Runs the nine reports over the last published schema and stores each result.

    When no schema has been published yet, it is built first. Returns one
    row per report with the number of rows it produced.
    """
    apply_job_settings(spark)
    root = star_root(spark, source_dir, warehouse)
    try:
        version, star = published_star(spark, root)
    except NothingPublished:
        build_star_schema(spark, source_dir, warehouse).collect()
        version, star = published_star(spark, root)
    folder = f"{warehouse_root(spark, source_dir, warehouse)}/reports/{version}/{new_version()}"

    def write(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Several reports add up the same sales, which are priced and moved once for all of them.
    star = star.storing_summaries(lambda name, rows: write(f"_summaries/{name}", rows))
    written = {name: write(name, report(star)) for name, report in BUSINESS_REPORTS.items()}
    return table_row_counts(spark, written, "report_name")


# The report job's answer restated in DuckDB SQL: each report's row count.
RUN_BUSINESS_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, (SELECT COUNT(*) FROM ({sql})) AS row_count"
    for name, sql in (
        ("stores_by_country", reports_sql.STORES_BY_COUNTRY_SQL),
        ("top_localities", reports_sql.TOP_LOCALITIES_SQL),
        ("top_sales_months", reports_sql.TOP_SALES_MONTHS_SQL),
        ("sales_by_channel", reports_sql.SALES_BY_CHANNEL_SQL),
        ("sales_share_by_store_type", reports_sql.SALES_SHARE_BY_STORE_TYPE_SQL),
        ("top_sales_year_months", reports_sql.TOP_SALES_YEAR_MONTHS_SQL),
        ("staff_by_country", reports_sql.STAFF_BY_COUNTRY_SQL),
        ("country_sales_by_store_type", reports_sql.COUNTRY_SALES_BY_STORE_TYPE_SQL),
        ("time_between_sales", reports_sql.TIME_BETWEEN_SALES_SQL),
    )
)

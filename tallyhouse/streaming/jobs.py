"""Structured Streaming jobs that keep the warehouse current as rows land.

All four jobs read landed Parquet files as a file stream with a declared
schema, run the same row-local cleaning as the batch loads, and keep their
progress in a checkpoint below the session's shared folder. Each run uses the
``availableNow`` trigger: it processes everything that has landed since the
last run and stops; a stopped or failed run resumes from its checkpoint
without losing or repeating rows. Every job takes ``files_per_trigger`` to cut
a backlog into smaller micro-batches; by default one batch takes all of it.

* Cleaned rows are appended through Spark's file sink, whose commit log
  makes the append exactly-once across restarts.
* Sales per day are a stateful streaming aggregation in complete mode; the
  state holds one row per day, so it is bounded by the days, not by the data.
* Revenue per store type adds each micro-batch, reduced like the batch reports
  reduce the fact, to the totals published before it.
* Each micro-batch publishes its totals as a new complete version, so readers
  never see a half-written table.
* No watermark is set: rows that arrive late are counted, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.money import money
from tallyhouse.operators.relational import total_by
from tallyhouse.plans import cleaning
from tallyhouse.plans.reports import revenue_by_store_attrs
from tallyhouse.plans.star import Star
from tallyhouse.session import apply_job_settings, warehouse_dir
from tallyhouse.sources.sinks import NothingPublished, latest_version, read_version, write_and_publish
from tallyhouse.sources.tables import table_path

# Version of what the streams write. A checkpoint only fits the query that
# made it, and a sink table only holds rows cleaned by that code: bump this
# when the streamed cleaning or totals change, so runs start afresh in a new
# folder instead of resuming state that no longer matches.
STREAM_FORMAT = 2


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed table, a folder of Parquet files or a single one, as a stream with its declared raw schema."""
    reader = spark.readStream.schema(S.RAW_SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches just the table's own path.
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/streams/{job}/v{STREAM_FORMAT}"


def _append_until_caught_up(cleaned: DataFrame, root: str) -> None:
    query = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_orders_into_fact(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Appends newly landed sales rows, cleaned, to the streamed fact table; returns the table."""
    apply_job_settings(spark)
    root = _stream_root(spark, source_dir, "orders_table")
    _append_until_caught_up(cleaning.clean_orders(stream_table(spark, source_dir, S.RAW_ORDERS, files_per_trigger)), root)
    return spark.read.parquet(f"{root}/table")


def stream_sale_times_into_dimension(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Appends newly landed sale-time rows, cleaned, to the streamed date dimension."""
    apply_job_settings(spark)
    root = _stream_root(spark, source_dir, "dim_date_times")
    _append_until_caught_up(cleaning.clean_dates(stream_table(spark, source_dir, S.RAW_DATES, files_per_trigger)), root)
    return spark.read.parquet(f"{root}/table")


def _publish_totals_until_caught_up(totals: DataFrame, root: str, table: str) -> None:
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        write_and_publish(batch.sparkSession, f"{root}/published", {table: batch})

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_totals(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = latest_version(spark, f"{root}/published")
    return read_version(spark, f"{root}/published", version, [table])[table]


def stream_revenue_by_store_type(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keeps order rows, units and revenue per store type current as sales land.

    Each micro-batch is reduced per store and product before it meets the
    dimensions, so a hot store is spread over all tasks. Its totals are added
    to those published before; a batch that runs again after a failure finds
    its number there and is not added twice. Revenue is an exact decimal,
    rounded only on output. The dimensions are cleaned and written once per
    run.
    """
    apply_job_settings(spark)
    table = "revenue_by_store_type"
    root = _stream_root(spark, source_dir, table)
    star = Star.from_raw(spark, source_dir)
    dimensions, _ = write_and_publish(
        spark,
        f"{root}/dimensions",
        {
            S.DIM_STORES: star.stores.select("store_code", "store_type"),
            S.DIM_PRODUCTS: star.products.select("product_code", "product_price_sterling"),
        },
    )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        static = read_version(session, f"{root}/dimensions", dimensions, [S.DIM_STORES, S.DIM_PRODUCTS])
        sales = Star({}).replace(orders=batch, stores=static[S.DIM_STORES], products=static[S.DIM_PRODUCTS])
        totals = revenue_by_store_attrs(sales, ["store_type"])
        try:
            before = _latest_totals(session, root, table)
        except NothingPublished:
            pass
        else:
            last = before.agg(F.max("batch")).first()[0]
            if last is not None and last >= batch_id:
                return
            totals = total_by(totals.unionByName(before.drop("batch")), ["store_type"])
        write_and_publish(session, f"{root}/published", {table: totals.withColumn("batch", F.lit(batch_id))})

    query = (
        cleaning.clean_orders(stream_table(spark, source_dir, S.RAW_ORDERS, files_per_trigger))
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_totals(spark, root, table)
    return latest.select("store_type", "order_rows", "units", money(F.col("revenue")).alias("total_sales"))


def stream_daily_sale_counts(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the number of sales per calendar day current, counting late rows too."""
    apply_job_settings(spark)
    root = _stream_root(spark, source_dir, "daily_sale_counts")
    sales = cleaning.clean_dates(stream_table(spark, source_dir, S.RAW_DATES, files_per_trigger)).filter(
        F.col("purchase_datetime").isNotNull()
    )
    totals = sales.groupBy(F.window("purchase_datetime", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("sales"))
    totals = totals.select(F.col("day.start").alias("window_start"), "sales")
    _publish_totals_until_caught_up(totals, root, "daily_sale_counts")
    return _latest_totals(spark, root, "daily_sale_counts")


# ----------------------------------------------------------------- reference SQL
# Once every landed row has streamed through, each job's table equals a batch
# result; these DuckDB statements state it over the raw tables.

STREAM_ORDERS_INTO_FACT_SQL = cleaning.ORDERS_TABLE_SQL

STREAM_SALE_TIMES_INTO_DIMENSION_SQL = cleaning.DIM_DATE_TIMES_SQL

STREAM_REVENUE_BY_STORE_TYPE_SQL = cleaning.with_star("""
SELECT s.store_type, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(CAST(p.product_price_sterling AS DECIMAL(18,2)) * o.product_quantity), 2) AS DOUBLE)
           AS total_sales
FROM fact_orders o
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY s.store_type
""")

STREAM_DAILY_SALE_COUNTS_SQL = cleaning.with_star("""
SELECT date_trunc('day', purchase_datetime) AS window_start, COUNT(*) AS sales
FROM dim_date_times WHERE purchase_datetime IS NOT NULL
GROUP BY 1
""")

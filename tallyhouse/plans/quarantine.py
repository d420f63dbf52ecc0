"""Loads that set bad rows aside instead of stopping.

Every raw row gets one outcome. Loadable rows are published as a valid star
schema; the others are stored beside it, as their source held them, with the
outcome that kept them out. The checks run in this order:

* ``rejected``: the allow-list drops the row (junk, repeated page headers);
* ``unreadable``: a value cannot be converted;
* ``too_long``: a cleaned value exceeds its column's declared length;
* ``no_key``: a dimension row has no primary key;
* ``copy`` and ``conflict``: several dimension rows share a key. If all are
  equal, one is published and the others are copies; if not, none is;
* ``orphan``: a sale refers to a dimension row that isn't published.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.operators.quality import broken_keys, foreign_key_violations_together, union_all
from tallyhouse.plans import cleaning
from tallyhouse.plans.quality import require_valid
from tallyhouse.plans.warehouse import require_declared_schema, star_root
from tallyhouse.session import apply_job_settings
from tallyhouse.sources.sinks import new_version, publish, read_version, version_path, write_table
from tallyhouse.sources.tables import read_table

SOURCE_ROW = "_source_row"
OUTCOME = "outcome"
PUBLISHED = "published"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _rejected(raw: DataFrame, table: str) -> DataFrame:
    return raw.where(~F.coalesce(cleaning.KEEP_CONDITIONS[S.SOURCE_OF[table]](), F.lit(False))).select(F.lit("rejected").alias(OUTCOME))


def _judged(raw: DataFrame, table: str) -> DataFrame:
    """The rows that the allow-list keeps, cleaned, with the outcome of the checks on each row alone.

    Each also carries the row as its source held it. All values are converted once.
    """
    clean = cleaning.clean_products_unfilled if table == S.DIM_PRODUCTS else cleaning.CLEANERS[table]
    cleaned = clean(raw.select("*", F.struct(*raw.columns).alias(SOURCE_ROW)), carry=[SOURCE_ROW, cleaning.UNREADABLE])
    # As a fixed-length text column would, lengths leave out trailing spaces.
    long = _any([F.char_length(F.rtrim(F.col(c).cast("string"))) > bound for c, bound in S.LENGTH_BOUNDS[table].items()])
    outcome = F.when(F.col(cleaning.UNREADABLE), "unreadable").when(long, "too_long")
    if table in S.PRIMARY_KEYS:
        outcome = outcome.when(F.col(S.PRIMARY_KEYS[table]).isNull(), "no_key")
    return cleaned.withColumn(OUTCOME, outcome).drop(cleaning.UNREADABLE)


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """Per primary key: its number of rows and, if all are equal, the row."""
    row = F.struct(*rows.columns)
    grouped = rows.groupBy(key).agg(F.count("*").alias("rows"), F.min(row).alias("row"), F.max(row).alias("last"))
    return grouped.select(key, "rows", F.when(F.col("row").eqNullSafe(F.col("last")), F.col("row")).alias("row"))


def load_with_quarantine(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, raw: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Publishes all loadable rows as one version of the star schema and sets the others aside.

    Returns ``table_name`` (raw), ``outcome`` and ``row_count``. The rows set
    aside are published with the schema as tables ``quarantine_<raw table>``,
    each with the columns of its source and ``outcome``; rejected rows and
    copies are only counted.
    """
    apply_job_settings(spark)
    given = raw or {}
    root, version = star_root(spark, source_dir, warehouse), new_version()
    written, counts = [], []

    def write(name: str, df: DataFrame) -> DataFrame:
        write_table(df, version_path(root, version, name))
        written.append(name)
        return read_version(spark, root, version, [name])[name]

    def count(table: str, rows: DataFrame, amount: Column = F.count("*")) -> None:
        counts.append(rows.groupBy(OUTCOME).agg(amount.alias("row_count")).select(F.lit(table).alias("table_name"), OUTCOME, "row_count"))

    def set_aside(source: str, bad: DataFrame) -> None:
        count(source, write(f"quarantine_{source}", bad.select(f"{SOURCE_ROW}.*", OUTCOME)))

    def judge(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The good rows and those set aside so far, stored, so that every later step sees the same rows."""
        kept_source = F.when(F.col(OUTCOME).isNotNull(), F.col(SOURCE_ROW))
        judged = write(f"judged_{S.SOURCE_OF[table]}", _judged(rows, table).withColumn(SOURCE_ROW, kept_source))
        bad = judged.where(F.col(OUTCOME).isin("unreadable", "too_long", "no_key")).select(SOURCE_ROW, OUTCOME)
        return judged.where(F.col(OUTCOME).isNull()).drop(SOURCE_ROW, OUTCOME), bad

    def good_sources(table: str, rows: DataFrame) -> DataFrame:
        """Good rows, each with the row as its source held it; read again where other rows decide about them."""
        return _judged(rows, table).where(F.col(OUTCOME).isNull()).drop(OUTCOME)

    published = {}
    for table in S.STAR_TABLES:
        source = S.SOURCE_OF[table]
        rows = given[source] if source in given else read_table(spark, source_dir, source)
        count(source, _rejected(rows, table))
        good, bad = judge(table, rows)
        if table == S.FACT_ORDERS:
            sales, bad_sales, raw_sales, fact_source = good, bad, rows, source
            continue
        # Most keys have one row, which is published as it is. The others are listed first; Spark then
        # sees how short that list is and moves no rows where it can be sent to them.
        key = S.PRIMARY_KEYS[table]
        several = write(f"repeated_keys_of_{source}", good.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key))
        repeated = write(f"repeated_{source}", _by_key(good.join(several, key, "left_semi"), key))
        whole = repeated.where(F.col("row").isNotNull())
        single = good.join(several, key, "left_anti").select(*good.columns)
        unique = single.unionAll(whole.select("row.*"))
        published[table] = write(table, cleaning.fill_weights(unique) if table == S.DIM_PRODUCTS else unique)
        conflicts = write(f"conflicts_of_{source}", repeated.where(F.col("row").isNull()).select(key))
        if not conflicts.isEmpty():
            found = good_sources(table, rows).join(conflicts, key, "left_semi")
            bad = bad.unionAll(found.select(SOURCE_ROW, F.lit("conflict").alias(OUTCOME)))
        set_aside(source, bad)
        count(source, published[table].withColumn(OUTCOME, F.lit(PUBLISHED)))
        count(source, whole.withColumn(OUTCOME, F.lit("copy")), F.sum(F.col("rows") - 1))

    # The few key values without a dimension row are found first, and sales are then held against them.
    dimensions = {key: published[dim] for dim, key in S.PRIMARY_KEYS.items()}
    broken = write("broken_keys", broken_keys(sales, dimensions))
    lost = foreign_key_violations_together(sales, S.FACT_ORDERS, dimensions, broken).select("column_name", "key_value")
    orphan = _any([F.col(f"_lost_{key}") for key in dimensions])

    def with_lost(rows: DataFrame) -> DataFrame:
        for key in dimensions:
            own = lost.where(F.col("column_name") == key).select(F.col("key_value").alias(key), F.lit(True).alias(f"_lost_{key}"))
            rows = rows.join(own, key, "left")
        return rows

    if not lost.isEmpty():
        orphans = with_lost(good_sources(S.FACT_ORDERS, raw_sales)).where(orphan)
        bad_sales = bad_sales.unionAll(orphans.select(SOURCE_ROW, F.lit("orphan").alias(OUTCOME)))
        sales = with_lost(sales).where(~orphan).select(*sales.columns)
    published[S.FACT_ORDERS] = write(S.FACT_ORDERS, sales)
    set_aside(fact_source, bad_sales)
    count(fact_source, published[S.FACT_ORDERS].withColumn(OUTCOME, F.lit(PUBLISHED)))

    for name, df in published.items():
        require_declared_schema(name, df)
    # No sale with a lost key is published; all other keys stand as they were checked.
    require_valid(published, broken.where("dim_rows > 0"))
    publish(spark, root, version, [*published, *[name for name in written if name.startswith("quarantine_")]])
    return union_all(counts)

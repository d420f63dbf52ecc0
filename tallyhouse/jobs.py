"""Runnable jobs: each takes a session and the folder of raw tables.

Reports clean the raw tables on the fly (cleaning is row-local, so it fuses
into the scan stage) and return a DataFrame. With ``published=True`` they read
the last published star schema instead and clean nothing. Load and build jobs also write
and publish warehouse tables below the session's shared folder (see
:mod:`tallyhouse.session`). Nothing here collects table rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas as S
from tallyhouse.plans import analytics as A
from tallyhouse.plans import customers as C
from tallyhouse.plans import branches, forecast, monthly_sales, quarantine
from tallyhouse.plans import quality as Q
from tallyhouse.plans import reports as R
from tallyhouse.plans import warehouse as W
from tallyhouse.plans.star import Star
from tallyhouse.streaming import jobs as streams
from tallyhouse.session import apply_job_settings
from tallyhouse.sources.tables import read_table, table_path


def _star(spark: SparkSession, source_dir: str, published: bool) -> Star:
    apply_job_settings(spark)
    if published:
        return W.published_star(spark, W.star_root(spark, source_dir))[1]
    return Star.from_raw(spark, source_dir)


def _as_stored(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw tables with the columns and types that their files have."""
    apply_job_settings(spark)
    return {name: spark.read.parquet(table_path(source_dir, name)) for name in S.RAW_TABLES}


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    apply_job_settings(spark)
    return {name: read_table(spark, source_dir, name) for name in S.RAW_TABLES}


# ----------------------------------------------------------------- loads and the warehouse


def load_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the legacy customer table and publishes the users dimension."""
    return W.load_table(spark, source_dir, S.DIM_USERS)


def load_dim_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans card rows extracted from PDF pages and publishes the card dimension."""
    return W.load_table(spark, source_dir, S.DIM_CARDS)


def load_dim_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the store API objects and publishes the store dimension with each store's sales channel."""
    return W.load_table(spark, source_dir, S.DIM_STORES)


def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the product file, converts weights to kilograms and publishes the product dimension."""
    return W.load_table(spark, source_dir, S.DIM_PRODUCTS)


def load_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the legacy sales table into the fact table, keeping every row, and publishes it."""
    return W.load_table(spark, source_dir, S.FACT_ORDERS)


def load_dim_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the sale-time rows and publishes the date dimension with full purchase timestamps."""
    return W.load_table(spark, source_dir, S.DIM_DATES)


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds all six warehouse tables, checks keys and lengths, and publishes them together; returns row counts."""
    return W.build_star_schema(spark, source_dir)


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the star schema from all loadable rows and sets the others aside; returns row counts by outcome."""
    return quarantine.load_with_quarantine(spark, source_dir)


def publish_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes one wide sales table, stored by sale month, and returns it."""
    return monthly_sales.publish_sales_by_month(spark, source_dir)


def run_business_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the nine business reports over the last published schema and stores each; returns row counts."""
    return W.run_business_reports(spark, source_dir)


# ----------------------------------------------------------------- quality


def validate_star_schema(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Primary-key and foreign-key violations of the cleaned star schema; empty when it is valid."""
    return Q.validate_star_schema(_star(spark, source_dir, published))


def column_length_violations(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Values too long for their warehouse column's declared length."""
    return Q.column_length_violations(_star(spark, source_dir, published))


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw column's type and longest value, used to size the warehouse schema."""
    return Q.profile_raw_columns(_as_stored(spark, source_dir))


def cleaning_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and rejected by each raw table's allow-list."""
    return Q.cleaning_reject_counts(_raw(spark, source_dir))


def unparseable_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values in kept rows that cleaning cannot convert; empty when every load can complete."""
    return Q.unparseable_values_report(_raw(spark, source_dir))


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that occur more than once in each raw table."""
    return Q.raw_duplicate_rows(_as_stored(spark, source_dir))


def weight_unit_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How product weights are written: rows per unit, rows scaled to kilograms, rows imputed."""
    return A.weight_unit_distribution(_raw(spark, source_dir)[S.RAW_PRODUCTS])


def strip_pound_sign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product prices with a leading pound sign removed, every row kept."""
    return A.strip_pound_sign(_raw(spark, source_dir)[S.RAW_PRODUCTS])


# ----------------------------------------------------------------- business reports


def stores_by_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Number of stores per country code, most first."""
    return R.stores_by_country(_star(spark, source_dir, published))


def top_localities(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The five localities with the most stores."""
    return R.top_localities(_star(spark, source_dir, published))


def top_sales_months(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The five calendar months with the most revenue, all years pooled."""
    return R.top_sales_months(_star(spark, source_dir, published))


def sales_by_channel(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows and units sold through the web store against physical stores."""
    return R.sales_by_channel(_star(spark, source_dir, published))


def sales_share_by_store_type(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, most first."""
    return R.sales_share_by_store_type(_star(spark, source_dir, published))


def sales_share_by_store_type_unrounded(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue share per store type with the percentage unrounded, for charts."""
    return R.sales_share_by_store_type(_star(spark, source_dir, published), places=None)


def top_sales_year_months(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The five year-and-month pairs with the most revenue."""
    return R.top_sales_year_months(_star(spark, source_dir, published))


def staff_by_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Total staff per store country code, most first."""
    return R.staff_by_country(_star(spark, source_dir, published))


def country_sales_by_store_type(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The five store types with the most revenue among German stores."""
    return R.country_sales_by_store_type(_star(spark, source_dir, published))


def country_sales_by_store_type_all(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue per store type among German stores, every type."""
    return R.country_sales_by_store_type(_star(spark, source_dir, published), k=None)


def time_between_sales(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The five years with the longest mean time between consecutive sales, as formatted text."""
    return R.time_between_sales(_star(spark, source_dir, published))


# ----------------------------------------------------------------- further reports


def forecast_units_by_category(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Units per product category and month: the last twelve months with a test forecast, and the next twelve."""
    return forecast.forecast_units_by_category(_star(spark, source_dir, published))


def products_bought_by_same_customers(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """For each product, the ten products that share its customers most, for cross-selling."""
    return C.products_bought_by_same_customers(_star(spark, source_dir, published))


def score_customers(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Every customer's grade from 1 to 5 for how recently, how often and how much they bought."""
    return C.score_customers(_star(spark, source_dir, published))


def stores_by_continent(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Stores per continent exactly as written, so spelling errors stand out."""
    return A.stores_by_continent(_star(spark, source_dir, published))


def products_by_weight_class(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Products per weight class and their mean weight."""
    return A.products_by_weight_class(_star(spark, source_dir, published))


def price_summary_by_category(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Count and price range of available products per category."""
    return A.price_summary_by_category(_star(spark, source_dir, published))


def cards_by_expiry_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Cards per expiry year and provider, to plan for expiring cards."""
    return A.cards_by_expiry_year(_star(spark, source_dir, published))


def cards_used_by_several_users(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Cards that appear in sales of more than one customer."""
    return A.cards_used_by_several_users(_star(spark, source_dir, published))


def fact_null_keys(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """How many sales rows lack each key before they are joined."""
    return A.fact_null_keys(_star(spark, source_dir, published))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The ten customers who spent the most."""
    return A.top_customers_by_revenue(_star(spark, source_dir, published))


def customer_order_summary(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Per customer: order rows, units, spend, first and last purchase time."""
    return A.customer_order_summary(_star(spark, source_dir, published))


def users_without_orders(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Customers who never appear in the sales fact."""
    return A.users_without_orders(_star(spark, source_dir, published))


def products_never_sold(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Products that no sale refers to."""
    return A.products_never_sold(_star(spark, source_dir, published))


def buyer_vs_store_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows by buyer's country and selling store's country, showing cross-border and web sales."""
    return A.buyer_vs_store_country(_star(spark, source_dir, published))


def users_by_country_and_join_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Customer sign-ups per country and year."""
    return A.users_by_country_and_join_year(_star(spark, source_dir, published))


def new_vs_returning_buyers_by_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Distinct buyers per year, split into first-time and returning buyers."""
    return A.new_vs_returning_buyers_by_year(_star(spark, source_dir, published))


def distinct_buyers_by_month(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Exact number of distinct customers buying in each month."""
    return A.distinct_buyers_by_month(_star(spark, source_dir, published))


def store_openings_by_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Stores opened per year and store type, with their staff."""
    return A.store_openings_by_year(_star(spark, source_dir, published))


def cards_by_provider(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Number and share of cards per provider."""
    return A.cards_by_provider(_star(spark, source_dir, published))


def distinct_store_types(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The distinct store types in the store dimension."""
    return A.distinct_store_types(_star(spark, source_dir, published))


def distinct_sale_years(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The years that have sales, in order."""
    return A.distinct_sale_years(_star(spark, source_dir, published))


def lookup_store_by_code(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The store dimension row of the web store, to spot-check a patched row."""
    return A.lookup_store_by_code(_star(spark, source_dir, published))


def next_sale_time(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Every sale with the time of the next sale in the same year."""
    return A.next_sale_time(_star(spark, source_dir, published))


def revenue_by_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue, units and order rows per sale year."""
    return A.revenue_by_year(_star(spark, source_dir, published))


def monthly_revenue_trend(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Monthly revenue with its running total in the year and the change from a year before."""
    return A.monthly_revenue_trend(_star(spark, source_dir, published))


def monthly_revenue_by_store_type(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue and units per year, month and store type, for a channel trend chart."""
    return A.monthly_revenue_by_store_type(_star(spark, source_dir, published))


def revenue_by_store_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue and its share per store country."""
    return A.revenue_by_store_country(_star(spark, source_dir, published))


def revenue_by_category(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue, units and share per product category."""
    return A.revenue_by_category(_star(spark, source_dir, published))


def top_products_by_revenue(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The ten products that earned the most."""
    return A.top_products_by_revenue(_star(spark, source_dir, published))


def revenue_by_store(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue, units and order rows of every store with sales."""
    return A.revenue_by_store(_star(spark, source_dir, published))


def top_stores_per_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The three best-selling stores in each country, ranked."""
    return A.top_stores_per_country(_star(spark, source_dir, published))


def revenue_per_staff_member(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue per member of staff for every store, to compare productivity."""
    return A.revenue_per_staff_member(_star(spark, source_dir, published))


def nearest_stores(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """For every store, the five nearest others and what they take, to find branches that compete."""
    return branches.nearest_stores(_star(spark, source_dir, published))


def revenue_by_weight_class(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Units and revenue per product weight class, for delivery planning."""
    return A.revenue_by_weight_class(_star(spark, source_dir, published))


def sales_by_time_period(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Sales and revenue per part of the day."""
    return A.sales_by_time_period(_star(spark, source_dir, published))


def revenue_by_card_provider(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows and revenue per card provider."""
    return A.revenue_by_card_provider(_star(spark, source_dir, published))


def sales_of_removed_products(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Sales of products that are no longer available."""
    return A.sales_of_removed_products(_star(spark, source_dir, published))


def daily_sales(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows, units and revenue for every day with sales."""
    return A.daily_sales(_star(spark, source_dir, published))


def sales_by_hour_of_day(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Number of sales in each hour of the day, all days pooled."""
    return A.sales_by_hour_of_day(_star(spark, source_dir, published))


def sales_by_weekday(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows and revenue per day of the week, Monday first."""
    return A.sales_by_weekday(_star(spark, source_dir, published))


def mean_sale_gap_by_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Mean seconds between consecutive sales for every year."""
    return A.mean_sale_gap_by_year(_star(spark, source_dir, published))


def mean_sale_gap_by_store_type(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Mean seconds between consecutive sales per store type and year."""
    return A.mean_sale_gap_by_store_type(_star(spark, source_dir, published))


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Estimated distinct customers per month, cheaper than an exact count."""
    return A.approx_distinct_buyers_by_month(_star(spark, source_dir, published))


def approx_quantity_percentiles_by_store_type(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Median, 90th and 99th percentile of units per order row per store type."""
    return A.approx_quantity_percentiles_by_store_type(_star(spark, source_dir, published))


def approx_top_products_by_units(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Products selling more than a thousandth of all units, in one pass."""
    return A.approx_top_products_by_units(_star(spark, source_dir, published))


def revenue_by_join_year_cohort(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Customers per join year: how many, how many bought, total and per-buyer spend."""
    return A.revenue_by_join_year_cohort(_star(spark, source_dir, published))


def sales_channel_by_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Order rows, units and revenue per store country and sales channel."""
    return A.sales_channel_by_country(_star(spark, source_dir, published))


def repeat_purchase_interval_by_customer(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Per customer: purchases, first and last purchase, and mean days between purchases."""
    return A.repeat_purchase_interval_by_customer(_star(spark, source_dir, published))


def basket_size_by_store_type_and_month(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Units per order row per store type and month: rows, mean, median and 90th percentile."""
    return A.basket_size_by_store_type_and_month(_star(spark, source_dir, published))


def revenue_by_card_expiry_year(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Cards, order rows and revenue per card expiry year."""
    return A.revenue_by_card_expiry_year(_star(spark, source_dir, published))


def card_expiry_revenue_exposure(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue of the last year on cards that expire in each coming year."""
    return A.card_expiry_revenue_exposure(_star(spark, source_dir, published))


# ----------------------------------------------------------------- streams


def stream_orders_into_fact(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Appends newly landed sales, cleaned, to the streamed fact table; restartable."""
    return streams.stream_orders_into_fact(spark, source_dir, files_per_trigger)


def stream_sale_times_into_dimension(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Appends newly landed sale times, cleaned and late ones included, to the date dimension."""
    return streams.stream_sale_times_into_dimension(spark, source_dir, files_per_trigger)


def stream_revenue_by_store_type(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keeps revenue per store type current as sales land."""
    return streams.stream_revenue_by_store_type(spark, source_dir, files_per_trigger)


def stream_daily_sale_counts(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the number of sales per calendar day current, counting late rows."""
    return streams.stream_daily_sale_counts(spark, source_dir, files_per_trigger)

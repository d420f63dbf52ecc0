"""Further reports on sales, customers, stores, products and cards.

Like the business reports they take a :class:`~tallyhouse.plans.star.Star`,
reduce the fact to the grain they need before joining any dimension, and
sum revenue exactly (price times units) before rounding to pennies.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import expiry_year, seconds_between
from tallyhouse.functions.money import money, percentage
from tallyhouse.functions.text import strip_leading_symbol
from tallyhouse.functions.weights import KILO_FACTORS, weight_number, weight_unit
from tallyhouse.operators.relational import (
    ORDER_ROWS,
    REVENUE,
    UNITS,
    add_revenue,
    attach,
    rank_within,
    share_of_total,
    summarize_fact,
    summarize_revenue,
    top_k,
    total_by,
)
from tallyhouse.operators.distribution import quantiles_from_counts
from tallyhouse.operators.timeline import gap_span, mean_gap_seconds, next_event
from tallyhouse.plans import cleaning
from tallyhouse.plans.cleaning import with_star
from tallyhouse.plans.reports import REVENUE_SQL, dated_revenue, dated_sales, revenue_by_date_parts
from tallyhouse.plans.star import Star

# Measures multiplied when a dimension row repeats, revenue included.
PRICED = ("order_rows", UNITS, "qty_rows", REVENUE)
# Store whose dimension row the lookup returns by default (the web store).
DEFAULT_STORE_CODE = "WEB-7720431Q"


def _total_sales() -> F.Column:
    return money(F.col(REVENUE)).alias("total_sales")


# ----------------------------------------------------------------- stores


def stores_by_continent(star: Star) -> DataFrame:
    """Stores per continent exactly as written, so misspellings show up as their own groups."""
    return (
        star.stores.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("stores"))
        .orderBy(F.col("stores").desc(), F.col("continent").asc())
    )


def store_openings_by_year(star: Star) -> DataFrame:
    """Stores opened and their staff per opening year and store type."""
    return star.stores.groupBy(F.year("opening_date").alias("opening_year"), "store_type").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("staff_numbers").alias("staff")
    )


def distinct_store_types(star: Star) -> DataFrame:
    return star.stores.select("store_type").distinct()


def lookup_store_by_code(star: Star, code: str = DEFAULT_STORE_CODE) -> DataFrame:
    """The store dimension rows whose code equals ``code`` exactly."""
    return star.stores.filter(F.col("store_code") == F.lit(code))


# ----------------------------------------------------------------- products and cards


def products_by_weight_class(star: Star) -> DataFrame:
    return star.products.groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("products"), F.avg("weight_kg").alias("mean_weight_kg")
    )


def price_summary_by_category(star: Star) -> DataFrame:
    """Count and price range of available products per category."""
    price = F.col("product_price_sterling")
    return (
        star.products.filter(F.col("still_available"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.avg(price).alias("mean_price"),
        )
    )


def cards_by_expiry_year(star: Star) -> DataFrame:
    """Cards per expiry year (20YY from MM/YY) and provider."""
    year = expiry_year(F.col("expiry_date"))
    return star.cards.groupBy(year.alias("expiry_year"), "card_provider").agg(F.count(F.lit(1)).alias("cards"))


def revenue_by_card_expiry_year(star: Star) -> DataFrame:
    """Cards, order rows and revenue per card expiry year, to see how much spend rides on cards about to expire.

    Sales are priced and reduced per card before they meet the card table; a card's expiry year is 20YY from its MM/YY expiry.
    """
    per_card = summarize_revenue(star.orders, star.products, ["card_number"])
    cards = star.cards.withColumn("expiry_year", expiry_year(F.col("expiry_date")))
    by_year = total_by(attach(per_card, cards, "card_number", ["expiry_year"], PRICED), ["expiry_year"])
    card_counts = cards.groupBy("expiry_year").agg(F.count(F.lit(1)).alias("cards"))
    return by_year.join(card_counts, on=by_year["expiry_year"].eqNullSafe(card_counts["expiry_year"])).select(
        by_year["expiry_year"], "cards", ORDER_ROWS, _total_sales()
    )


def cards_by_provider(star: Star) -> DataFrame:
    """Cards per provider and their share of all cards, most first."""
    counted = star.cards.groupBy("card_provider").agg(F.count(F.lit(1)).alias("cards"))
    return counted.select(
        "card_provider",
        "cards",
        percentage(F.col("cards").cast("decimal(38,0)"), F.sum("cards").over(Window.partitionBy()).cast("decimal(38,0)")).alias(
            "percentage_total"
        ),
    ).orderBy(F.col("cards").desc(), F.col("card_provider").asc())


def weight_unit_distribution(raw_products: DataFrame) -> DataFrame:
    """How kept products write their weight: rows per unit, rows scaled to kg, rows imputed."""
    kept = cleaning.keep_products(raw_products)
    unit = weight_unit(F.col("weight"))
    number = weight_number(F.col("weight"))
    return (
        kept.select(unit.alias("unit"), number.alias("_number"))
        .groupBy("unit")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("unit").isin(list(KILO_FACTORS)) & F.col("_number").isNotNull()).alias("scaled_rows"),
            F.count_if(F.col("_number").isNull()).alias("missing_rows"),
        )
    )


def strip_pound_sign(raw_products: DataFrame) -> DataFrame:
    """Raw product prices without their leading pound sign, every row kept."""
    return raw_products.select("unnamed_0", strip_leading_symbol(F.col("product_price")).alias("product_price"))


# ----------------------------------------------------------------- fact keys and customers


def fact_null_keys(star: Star) -> DataFrame:
    """Per key column of the fact: rows where it is NULL, and all rows; one scan."""
    keys = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code"]
    counts = star.orders.agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(k).isNull()).alias(k) for k in keys]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("null_rows")) for k in keys])
    ).alias("c")
    return counts.select(stacked, "total_rows").select("c.column_name", "c.null_rows", "total_rows")


def cards_used_by_several_users(star: Star) -> DataFrame:
    """Cards seen in sales of at least two distinct customers."""
    pairs = (
        star.orders.filter(F.col("card_number").isNotNull() & F.col("user_uuid").isNotNull())
        .groupBy("card_number", "user_uuid")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("_rows").alias("order_rows"))
        .filter(F.col("users") >= 2)
    )


def card_expiry_revenue_exposure(star: Star, as_of: datetime.date | None = None) -> DataFrame:
    """Revenue of the year up to ``as_of`` on cards that expire in its month or later, per expiry year.

    ``as_of`` is the day of the latest sale by default. Cards without a valid
    expiry month are left out.
    """
    day = F.col("purchase_date").cast("date")
    until = star.dates.agg(F.max(day)).scalar() if as_of is None else F.lit(as_of)
    last_year = star.dates.filter((day > F.add_months(until, -12)) & (day <= until))
    per_sale = dated_revenue(star.replace(dates=last_year), ["card_number"], [])
    per_card = total_by(per_sale, ["card_number"])

    expiry = F.col("expiry_date")
    months = F.col("expiry_year") * 12 + F.substring(expiry, 1, 2).cast("int")
    valid = star.cards.filter(expiry.rlike(r"^(0[1-9]|1[0-2])/[0-9]{2}$")).withColumn("expiry_year", expiry_year(expiry))
    exposed = attach(per_card, valid.filter(months >= F.year(until) * 12 + F.month(until)), "card_number", ["expiry_year"], PRICED)
    return exposed.groupBy("expiry_year").agg(
        F.countDistinct("card_number").alias("cards"),
        F.sum(ORDER_ROWS).alias(ORDER_ROWS),
        money(F.sum(REVENUE)).alias("total_sales"),
    )


def top_customers_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent the most."""
    per_user = summarize_revenue(star.orders, star.products, ["user_uuid"])
    named = attach(per_user, star.users, "user_uuid", ["first_name", "last_name", "country"], PRICED)
    per_customer = total_by(named, ["user_uuid", "first_name", "last_name", "country"])
    best = top_k(per_customer, k, [F.col(REVENUE).desc(), F.col("user_uuid").asc()])
    return best.select("user_uuid", "first_name", "last_name", "country", ORDER_ROWS, _total_sales()).orderBy(
        F.col("total_sales").desc(), F.col("user_uuid").asc()
    )


def customer_order_summary(star: Star) -> DataFrame:
    """Per customer with sales: order rows, units, spend, first and last purchase."""
    buyers = star.replace(orders=star.orders.filter(F.col("user_uuid").isNotNull()))
    dated = dated_revenue(buyers, ["user_uuid"], ["purchase_datetime"])
    per_user = dated.groupBy("user_uuid").agg(
        F.sum(ORDER_ROWS).alias(ORDER_ROWS),
        F.sum(UNITS).alias(UNITS),
        F.sum(REVENUE).alias(REVENUE),
        F.min("purchase_datetime").alias("first_purchase"),
        F.max("purchase_datetime").alias("last_purchase"),
    )
    known = attach(per_user, star.users, "user_uuid", [], (ORDER_ROWS, UNITS, REVENUE))
    return known.select("user_uuid", ORDER_ROWS, UNITS, _total_sales(), "first_purchase", "last_purchase")


def users_without_orders(star: Star) -> DataFrame:
    """Customers whose UUID no sale carries."""
    buyers = star.orders.select("user_uuid").filter(F.col("user_uuid").isNotNull()).distinct()
    return star.users.join(buyers, on="user_uuid", how="left_anti").select("user_uuid", "country", "join_date")


def products_never_sold(star: Star) -> DataFrame:
    """Products whose code no sale carries."""
    sold = star.orders.select("product_code").distinct()
    return star.products.join(sold, on="product_code", how="left_anti").select(
        "product_code", "product_name", "still_available"
    )


def buyer_vs_store_country(star: Star) -> DataFrame:
    """Order rows and units by buyer's country and selling store's country."""
    per_pair = summarize_fact(star.orders, ["user_uuid", "store_code"])
    users = star.users.select("user_uuid", F.col("country").alias("buyer_country"))
    stores = star.stores.select("store_code", F.col("country_code").alias("store_country_code"))
    joined = attach(attach(per_pair, users, "user_uuid", ["buyer_country"]), stores, "store_code", ["store_country_code"])
    return total_by(joined, ["buyer_country", "store_country_code"], [ORDER_ROWS, UNITS])


def users_by_country_and_join_year(star: Star) -> DataFrame:
    return star.users.groupBy("country", F.year("join_date").alias("join_year")).agg(F.count(F.lit(1)).alias("users"))


def _buyer_years(star: Star) -> DataFrame:
    """Distinct (customer, sale year) pairs of sales with a sale-time row."""
    buyers = star.replace(orders=star.orders.filter(F.col("user_uuid").isNotNull()))
    dated = dated_sales(buyers, ["user_uuid"], ["year"])
    return dated.select("user_uuid", F.col("year").cast("int").alias("year")).distinct()


def new_vs_returning_buyers_by_year(star: Star) -> DataFrame:
    """Distinct buyers per year, split into first-time and returning.

    Each customer's years are gathered into one set (at most one entry per
    calendar year, plus one for sales without a year), so the first year is
    known without a second join. Sales without a year form their own group
    and never count as a first purchase.
    """
    per_user = _buyer_years(star).groupBy("user_uuid").agg(
        F.collect_set(F.struct("year")).alias("_years"), F.min("year").alias("_first")
    )
    years = per_user.select(F.explode("_years").alias("_y"), "_first").select(F.col("_y.year").alias("year"), "_first")
    return (
        years.groupBy("year")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("year") == F.col("_first")).alias("new_buyers"))
        .withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))
    )


def _monthly_buyers(star: Star) -> DataFrame:
    dated = dated_sales(star, ["user_uuid"], ["year", "month"])
    return dated.select("user_uuid", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


def distinct_buyers_by_month(star: Star) -> DataFrame:
    """Exact distinct customers per year and month with sales."""
    return _monthly_buyers(star).groupBy("year", "month").agg(F.count_distinct("user_uuid").alias("buyers"))


# ----------------------------------------------------------------- revenue


def revenue_by_year(star: Star) -> DataFrame:
    by_year = revenue_by_date_parts(star, ["year"])
    return by_year.select("year", ORDER_ROWS, UNITS, _total_sales()).orderBy("year")


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Monthly revenue, running total within the year, and change from the same month a year before."""
    monthly = revenue_by_date_parts(star, ["year", "month"]).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), REVENUE
    )
    previous = monthly.select((F.col("year") + 1).alias("year"), "month", F.col(REVENUE).alias("_previous"))
    to_date = (
        Window.partitionBy("year")
        .orderBy(F.col("month").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    change = percentage(F.col(REVENUE) - F.col("_previous"), F.col("_previous"))
    return (
        monthly.join(previous, on=["year", "month"], how="left")
        .select(
            "year",
            "month",
            _total_sales(),
            money(F.sum(REVENUE).over(to_date)).alias("year_to_date"),
            change.alias("yoy_change_pct"),
        )
        .orderBy("year", "month")
    )


def monthly_revenue_by_store_type(star: Star) -> DataFrame:
    """Revenue and units per year, month and store type."""
    dated = dated_revenue(star, ["store_code"], ["year", "month"]).withColumns(
        {"year": F.col("year").cast("int"), "month": F.col("month").cast("int")}
    )
    per_store = total_by(dated, ["year", "month", "store_code"])
    typed = attach(per_store, star.stores, "store_code", ["store_type"], PRICED)
    return total_by(typed, ["year", "month", "store_type"]).select(
        "year", "month", "store_type", _total_sales(), UNITS
    )


def _per_store(star: Star) -> DataFrame:
    """Order rows, units and exact revenue per store code."""
    priced = add_revenue(summarize_fact(star.orders, ["store_code", "product_code"]), star.products)
    return total_by(priced, ["store_code"])


def revenue_by_store_country(star: Star) -> DataFrame:
    by_country = total_by(attach(_per_store(star), star.stores, "store_code", ["country_code"], PRICED), ["country_code"])
    return by_country.select("country_code", _total_sales(), share_of_total(REVENUE).alias("percentage_total")).orderBy(
        F.col("total_sales").desc(), F.col("country_code").asc()
    )


def revenue_by_store(star: Star) -> DataFrame:
    """Order rows, units and revenue of every store with sales."""
    stores = attach(_per_store(star), star.stores, "store_code", ["store_type", "country_code"], PRICED)
    return total_by(stores, ["store_code", "store_type", "country_code"]).select(
        "store_code", "store_type", "country_code", ORDER_ROWS, UNITS, _total_sales()
    )


def top_stores_per_country(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling stores of each country, ranked 1 to ``k``."""
    stores = total_by(
        attach(_per_store(star), star.stores, "store_code", ["store_type", "country_code"], PRICED),
        ["store_code", "store_type", "country_code"],
    )
    ranked = rank_within(stores, ["country_code"], [F.col(REVENUE).desc(), F.col("store_code").asc()], k)
    return ranked.select("country_code", "rank", "store_code", "store_type", _total_sales())


def revenue_per_staff_member(star: Star) -> DataFrame:
    """Revenue per member of staff for every store, stores without sales included."""
    revenue = _per_store(star).select("store_code", REVENUE)
    joined = star.stores.join(revenue, on="store_code", how="left")
    earned = F.coalesce(F.col(REVENUE), F.lit(0).cast("decimal(38,2)"))
    staff = F.col("staff_numbers")
    per_staff = F.when(staff.isNotNull() & (staff != 0), money(earned / staff))
    return joined.select("store_code", "store_type", "staff_numbers", money(earned).alias("total_sales"), per_staff.alias("sales_per_staff"))


def revenue_by_category(star: Star) -> DataFrame:
    priced = add_revenue(summarize_fact(star.orders, ["product_code"]), star.products, ["category"])
    by_category = total_by(priced, ["category"])
    return by_category.select("category", UNITS, _total_sales(), share_of_total(REVENUE).alias("percentage_total")).orderBy(
        F.col("total_sales").desc(), F.col("category").asc()
    )


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    priced = add_revenue(summarize_fact(star.orders, ["product_code"]), star.products, ["product_name", "category"])
    per_product = total_by(priced, ["product_code", "product_name", "category"])
    best = top_k(per_product, k, [F.col(REVENUE).desc(), F.col("product_code").asc()])
    return best.select("product_code", "product_name", "category", UNITS, _total_sales()).orderBy(
        F.col("total_sales").desc(), F.col("product_code").asc()
    )


def revenue_by_weight_class(star: Star) -> DataFrame:
    priced = add_revenue(summarize_fact(star.orders, ["product_code"]), star.products, ["weight_class"])
    return total_by(priced, ["weight_class"]).select("weight_class", ORDER_ROWS, UNITS, _total_sales())


def sales_by_time_period(star: Star) -> DataFrame:
    by_period = revenue_by_date_parts(star, ["time_period"])
    return by_period.select("time_period", ORDER_ROWS, UNITS, _total_sales()).orderBy(F.col("total_sales").desc())


def revenue_by_card_provider(star: Star) -> DataFrame:
    per_card = summarize_revenue(star.orders, star.products, ["card_number"])
    providers = total_by(attach(per_card, star.cards, "card_number", ["card_provider"], PRICED), ["card_provider"])
    return providers.select("card_provider", ORDER_ROWS, _total_sales())


def sales_of_removed_products(star: Star) -> DataFrame:
    removed = star.products.filter(~F.col("still_available"))
    priced = add_revenue(summarize_fact(star.orders, ["product_code"]), removed, ["product_name"])
    return total_by(priced, ["product_code", "product_name"]).select("product_code", "product_name", UNITS, _total_sales())


def daily_sales(star: Star) -> DataFrame:
    by_day = revenue_by_date_parts(star, ["purchase_date"])
    return by_day.select(F.col("purchase_date").cast("date").alias("purchase_date"), ORDER_ROWS, UNITS, _total_sales())


def sales_by_weekday(star: Star) -> DataFrame:
    """Order rows and revenue per weekday, 1 for Monday to 7 for Sunday."""
    dated = star.replace(dates=star.dates.select("date_uuid", (F.weekday("purchase_date") + 1).alias("weekday")))
    return revenue_by_date_parts(dated, ["weekday"]).select("weekday", ORDER_ROWS, _total_sales())


# ----------------------------------------------------------------- sale times


def distinct_sale_years(star: Star) -> DataFrame:
    return star.dates.select("year").distinct().orderBy("year")


def sales_by_hour_of_day(star: Star) -> DataFrame:
    timed = star.dates.filter(F.col("purchase_datetime").isNotNull())
    return timed.groupBy(F.hour("purchase_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("sales"))


def mean_sale_gap_by_year(star: Star) -> DataFrame:
    """Sales and mean seconds between consecutive sales, per year."""
    spans = gap_span(star.dates, ["year"], "purchase_datetime")
    return spans.select("year", "sales", mean_gap_seconds(F.col("_span_us"), F.col("_timed")).alias("mean_gap_seconds"))


def mean_sale_gap_by_store_type(star: Star) -> DataFrame:
    """Sales and mean seconds between sales, (latest - earliest) / (sales - 1), per store type and year.

    Sales meet their sale times one row per sale and store, are reduced per
    store and year, and only then typed: the store join sees one row per
    store and year.
    """
    dated = dated_sales(star, ["store_code"], ["year", "purchase_datetime"])
    ts = F.col("purchase_datetime")
    per_store = dated.groupBy("store_code", "year").agg(
        F.sum(ORDER_ROWS).alias("sales"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
    )
    typed = attach(per_store, star.stores, "store_code", ["store_type"], ("sales",))
    spans = typed.groupBy("store_type", "year").agg(
        F.sum("sales").alias("sales"),
        seconds_between(F.min("_first"), F.max("_last")).alias("_span_us"),
    )
    return spans.select("store_type", "year", "sales", mean_gap_seconds(F.col("_span_us"), F.col("sales")).alias("mean_gap_seconds"))


def next_sale_time(star: Star) -> DataFrame:
    """Every sale with the time of the next sale in the same year and the gap in seconds."""
    nxt = next_event(star.dates, "year", "purchase_datetime", "next_purchase_datetime")
    return nxt.select(
        "year",
        "purchase_datetime",
        "next_purchase_datetime",
        F.timestamp_diff("SECOND", F.col("purchase_datetime"), F.col("next_purchase_datetime")).alias("gap_seconds"),
    )


# ----------------------------------------------------------------- estimates


def approx_distinct_buyers_by_month(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Distinct customers per year and month, estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so no task ever holds the set of customers of a
    month. ``relative_error`` is the sketch's standard error.
    """
    return (
        _monthly_buyers(star)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("user_uuid", relative_error).alias("buyers"))
    )


def approx_quantity_percentiles_by_store_type(star: Star, fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of units per order row, per store type.

    Quantities are 16-bit integers, so the distribution of one store type is a
    histogram of at most 65,536 entries. The fact is reduced to counts per
    store and quantity (map-side, whatever the skew), typed, and each
    percentile read off the cumulative counts: exact ranks, in one pass.
    """
    counts = summarize_fact(star.orders.filter(F.col("product_quantity").isNotNull()), ["store_code", "product_quantity"])
    typed = total_by(attach(counts, star.stores, "store_code", ["store_type"], (ORDER_ROWS,)), ["store_type", "product_quantity"], [ORDER_ROWS])
    names = [f"p{round(f * 100)}" for f in fractions]
    out = quantiles_from_counts(typed, ["store_type"], "product_quantity", ORDER_ROWS, fractions, names)
    return out.select("store_type", "rows", *[F.col(n).cast("int").alias(n) for n in names])


def basket_size_by_store_type_and_month(star: Star) -> DataFrame:
    """Units per order row per store type, year and month: rows, mean, median and 90th percentile.

    Sales are counted per sale time, store and quantity before they meet the
    sale-time and store tables; the percentiles are exact, read from the
    quantity histogram of each group.
    """
    sales = star.orders.filter(F.col("product_quantity").isNotNull())
    dated = dated_sales(star.replace(orders=sales), ["store_code", "product_quantity"], ["year", "month"])
    per_store = total_by(dated, ["year", "month", "store_code", "product_quantity"], [ORDER_ROWS])
    typed = total_by(
        attach(per_store, star.stores, "store_code", ["store_type"], (ORDER_ROWS,)),
        ["year", "month", "store_type", "product_quantity"],
        [ORDER_ROWS],
    ).withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
    groups = ["year", "month", "store_type"]
    spread = quantiles_from_counts(
        typed, groups, "product_quantity", ORDER_ROWS, (0.5, 0.9), ("_p50", "_p90"), mean_name="mean_units"
    )
    return spread.select(
        *groups,
        F.col("rows").alias("order_rows"),
        "mean_units",
        F.col("_p50").cast("int").alias("median_units"),
        F.col("_p90").cast("int").alias("p90_units"),
    )


def approx_top_products_by_units(star: Star, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Products selling more than ``support`` of all units.

    Units are summed per product with map-side combining, so the shuffle
    carries at most one row per product and task. The total is summed from
    the same per-product shuffle, which Spark reuses, so the sales are read
    once. Counts are exact; products
    are reported from ``support - error / 2`` of all units up, which meets
    the promise that every product above ``support`` appears and none below
    ``support - error`` does.
    """
    per_product = star.orders.groupBy("product_code").agg(F.sum("product_quantity").alias(UNITS))
    total_units = per_product.agg(F.sum(UNITS)).scalar()
    return per_product.filter(F.col(UNITS) >= total_units * F.lit(support - error / 2))


# ----------------------------------------------------------------- cohorts and channels


def revenue_by_join_year_cohort(star: Star) -> DataFrame:
    """Customers grouped by the year they joined: how many, how many bought, and what they spent.

    Sales are priced and reduced per customer before they meet the customer
    table, so the join sees one row per buying customer.
    """
    buyers = star.orders.filter(F.col("user_uuid").isNotNull())
    per_user = summarize_revenue(buyers, star.products, ["user_uuid"]).select("user_uuid", REVENUE)
    users = star.users.select("user_uuid", F.year("join_date").alias("join_year"))
    joined = users.join(per_user, on="user_uuid", how="left")
    cohorts = joined.groupBy("join_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(REVENUE).alias("buyers"),
        F.sum(REVENUE).alias(REVENUE),
    )
    spend = F.coalesce(F.col(REVENUE), F.lit(0).cast("decimal(38,2)"))
    return cohorts.select(
        "join_year",
        "customers",
        "buyers",
        money(spend).alias("total_sales"),
        F.when(F.col("buyers") > 0, money(spend / F.col("buyers"))).alias("sales_per_buyer"),
    ).orderBy("join_year")


def sales_channel_by_country(star: Star) -> DataFrame:
    """Order rows, units and revenue per store country and sales channel (web or offline)."""
    channels = attach(_per_store(star), star.stores, "store_code", ["country_code", "location"], PRICED)
    return total_by(channels, ["country_code", "location"]).select(
        "country_code", "location", ORDER_ROWS, UNITS, _total_sales()
    )


def repeat_purchase_interval_by_customer(star: Star) -> DataFrame:
    """Per customer with sales: purchases, first and last purchase, and mean days between purchases.

    The mean of consecutive intervals is ``(last - first) / (purchases - 1)``,
    so it is an aggregate per customer; no task orders a customer's sales.
    NULL for a customer with one timed purchase.
    """
    buyers = star.replace(orders=star.orders.filter(F.col("user_uuid").isNotNull()))
    dated = dated_sales(buyers, ["user_uuid"], ["purchase_datetime"])
    ts = F.col("purchase_datetime")
    per_user = dated.groupBy("user_uuid").agg(
        F.sum(ORDER_ROWS).alias("purchases"),
        F.sum(F.when(ts.isNotNull(), F.col(ORDER_ROWS))).alias("_timed"),
        F.min(ts).alias("first_purchase"),
        F.max(ts).alias("last_purchase"),
    )
    known = attach(per_user, star.users, "user_uuid", [], ("purchases", "_timed"))
    span = seconds_between(F.col("first_purchase"), F.col("last_purchase"))
    mean_days = mean_gap_seconds(span, F.coalesce(F.col("_timed"), F.lit(0))) / F.lit(86400.0)
    return known.select("user_uuid", "purchases", "first_purchase", "last_purchase", mean_days.alias("mean_days_between"))


# ----------------------------------------------------------------- reference SQL
# The reports restated in DuckDB SQL over the cleaned tables with row-level
# joins; tests compare the reports with them. Estimating reports have none.

_MONEY = f"CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE)"

STORES_BY_CONTINENT_SQL = with_star("""
SELECT continent, COUNT(*) AS stores FROM dim_store_details GROUP BY continent
ORDER BY stores DESC, continent
""")

STORE_OPENINGS_BY_YEAR_SQL = with_star("""
SELECT CAST(year(opening_date) AS INTEGER) AS opening_year, store_type, COUNT(*) AS stores,
       CAST(SUM(staff_numbers) AS BIGINT) AS staff
FROM dim_store_details GROUP BY ALL
""")

DISTINCT_STORE_TYPES_SQL = with_star("SELECT DISTINCT store_type FROM dim_store_details")

LOOKUP_STORE_BY_CODE_SQL = with_star("SELECT * FROM dim_store_details WHERE store_code = 'WEB-7720431Q'")

PRODUCTS_BY_WEIGHT_CLASS_SQL = with_star("""
SELECT weight_class, COUNT(*) AS products, AVG(weight_kg) AS mean_weight_kg
FROM dim_products GROUP BY weight_class
""")

PRICE_SUMMARY_BY_CATEGORY_SQL = with_star("""
SELECT category, COUNT(*) AS products, MIN(product_price_sterling) AS min_price,
       MAX(product_price_sterling) AS max_price, AVG(product_price_sterling) AS mean_price
FROM dim_products WHERE still_available GROUP BY category
""")

CARDS_BY_EXPIRY_YEAR_SQL = with_star(r"""
SELECT CASE WHEN regexp_full_match(expiry_date, '\d{2}/\d{2}')
            THEN 2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER) END AS expiry_year,
       card_provider, COUNT(*) AS cards
FROM dim_card_details GROUP BY ALL
""")

CARDS_BY_PROVIDER_SQL = with_star("""
SELECT card_provider, COUNT(*) AS cards,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(38,6)) * 100 / SUM(COUNT(*)) OVER (), 2) AS DOUBLE) AS percentage_total
FROM dim_card_details GROUP BY card_provider
ORDER BY cards DESC, card_provider
""")

WEIGHT_UNIT_DISTRIBUTION_SQL = r"""
WITH kept AS (
    SELECT NULLIF(regexp_extract(weight, '[A-Za-z]+'), '') AS unit,
           TRY_CAST(regexp_extract(weight, '(\d+.\d+|\d+)', 1) AS DOUBLE) AS number
    FROM products
    WHERE replace(removed, 'Still_avaliable', 'Still_available') IN ('Still_available', 'Removed')
)
SELECT unit, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE unit IN ('g', 'ml') AND number IS NOT NULL) AS scaled_rows,
       COUNT(*) FILTER (WHERE number IS NULL) AS missing_rows
FROM kept GROUP BY unit
"""

STRIP_POUND_SIGN_SQL = """
SELECT unnamed_0,
       CASE WHEN starts_with(product_price, '£') THEN replace(product_price, '£', '') ELSE product_price END
           AS product_price
FROM products
"""

FACT_NULL_KEYS_SQL = with_star("""
SELECT column_name, null_rows, total_rows FROM (
    SELECT 'date_uuid' AS column_name, COUNT(*) FILTER (WHERE date_uuid IS NULL) AS null_rows, COUNT(*) AS total_rows FROM fact_orders
    UNION ALL SELECT 'user_uuid', COUNT(*) FILTER (WHERE user_uuid IS NULL), COUNT(*) FROM fact_orders
    UNION ALL SELECT 'card_number', COUNT(*) FILTER (WHERE card_number IS NULL), COUNT(*) FROM fact_orders
    UNION ALL SELECT 'store_code', COUNT(*) FILTER (WHERE store_code IS NULL), COUNT(*) FROM fact_orders
    UNION ALL SELECT 'product_code', COUNT(*) FILTER (WHERE product_code IS NULL), COUNT(*) FROM fact_orders
)
""")

CARDS_USED_BY_SEVERAL_USERS_SQL = with_star("""
SELECT card_number, COUNT(DISTINCT user_uuid) AS users, COUNT(*) AS order_rows
FROM fact_orders WHERE card_number IS NOT NULL AND user_uuid IS NOT NULL
GROUP BY card_number HAVING COUNT(DISTINCT user_uuid) >= 2
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_star(f"""
SELECT u.user_uuid, u.first_name, u.last_name, u.country, COUNT(*) AS order_rows, {_MONEY} AS total_sales
FROM fact_orders o
JOIN dim_users u ON u.user_uuid = o.user_uuid
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY u.user_uuid, u.first_name, u.last_name, u.country
ORDER BY SUM({REVENUE_SQL}) DESC, u.user_uuid LIMIT 10
""")

CUSTOMER_ORDER_SUMMARY_SQL = with_star(f"""
SELECT o.user_uuid, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       {_MONEY} AS total_sales,
       MIN(d.purchase_datetime) AS first_purchase, MAX(d.purchase_datetime) AS last_purchase
FROM fact_orders o
JOIN dim_users u ON u.user_uuid = o.user_uuid
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY o.user_uuid
""")

USERS_WITHOUT_ORDERS_SQL = with_star("""
SELECT user_uuid, country, join_date FROM dim_users u
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.user_uuid = u.user_uuid)
""")

PRODUCTS_NEVER_SOLD_SQL = with_star("""
SELECT product_code, product_name, still_available FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.product_code = p.product_code)
""")

BUYER_VS_STORE_COUNTRY_SQL = with_star("""
SELECT u.country AS buyer_country, s.country_code AS store_country_code, COUNT(*) AS order_rows,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM fact_orders o
JOIN dim_users u ON u.user_uuid = o.user_uuid
JOIN dim_store_details s ON s.store_code = o.store_code
GROUP BY ALL
""")

USERS_BY_COUNTRY_AND_JOIN_YEAR_SQL = with_star("""
SELECT country, CAST(year(join_date) AS INTEGER) AS join_year, COUNT(*) AS users FROM dim_users GROUP BY ALL
""")

NEW_VS_RETURNING_BUYERS_BY_YEAR_SQL = with_star("""
, buyer_years AS (
    SELECT DISTINCT CAST(d.year AS INTEGER) AS year, o.user_uuid
    FROM fact_orders o JOIN dim_date_times d ON d.date_uuid = o.date_uuid
    WHERE o.user_uuid IS NOT NULL
), firsts AS (
    SELECT user_uuid, MIN(year) AS first_year FROM buyer_years GROUP BY user_uuid
)
SELECT b.year, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE b.year = f.first_year) AS new_buyers,
       COUNT(*) - COUNT(*) FILTER (WHERE b.year = f.first_year) AS returning_buyers
FROM buyer_years b JOIN firsts f ON f.user_uuid = b.user_uuid
GROUP BY b.year
""")

DISTINCT_BUYERS_BY_MONTH_SQL = with_star("""
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, COUNT(DISTINCT o.user_uuid) AS buyers
FROM fact_orders o JOIN dim_date_times d ON d.date_uuid = o.date_uuid
GROUP BY ALL
""")

_DATED_REVENUE_FROM = """
FROM fact_orders o
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_products p ON p.product_code = o.product_code
"""

REVENUE_BY_YEAR_SQL = with_star(f"""
SELECT d.year, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
{_DATED_REVENUE_FROM}
GROUP BY d.year ORDER BY d.year
""")

MONTHLY_REVENUE_TREND_SQL = with_star(f"""
, monthly AS (
    SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, SUM({REVENUE_SQL}) AS revenue
    {_DATED_REVENUE_FROM}
    GROUP BY ALL
)
SELECT m.year, m.month, CAST(ROUND(m.revenue, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(m.revenue) OVER (PARTITION BY m.year ORDER BY m.month), 2) AS DOUBLE) AS year_to_date,
       CAST(ROUND((m.revenue - prev.revenue) * 100 / prev.revenue, 2) AS DOUBLE) AS yoy_change_pct
FROM monthly m LEFT JOIN monthly prev ON prev.year = m.year - 1 AND prev.month = m.month
ORDER BY m.year, m.month
""")

MONTHLY_REVENUE_BY_STORE_TYPE_SQL = with_star(f"""
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, s.store_type,
       {_MONEY} AS total_sales, CAST(SUM(o.product_quantity) AS BIGINT) AS units
{_DATED_REVENUE_FROM}
JOIN dim_store_details s ON s.store_code = o.store_code
GROUP BY ALL
""")

_STORE_REVENUE_FROM = """
FROM fact_orders o
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code
"""

REVENUE_BY_STORE_COUNTRY_SQL = with_star(f"""
SELECT s.country_code, {_MONEY} AS total_sales,
       CAST(ROUND(SUM({REVENUE_SQL}) * 100 / SUM(SUM({REVENUE_SQL})) OVER (), 2) AS DOUBLE) AS percentage_total
{_STORE_REVENUE_FROM}
GROUP BY s.country_code ORDER BY total_sales DESC, s.country_code
""")

REVENUE_BY_STORE_SQL = with_star(f"""
SELECT s.store_code, s.store_type, s.country_code, COUNT(*) AS order_rows,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
{_STORE_REVENUE_FROM}
GROUP BY ALL
""")

TOP_STORES_PER_COUNTRY_SQL = with_star(f"""
, per_store AS (
    SELECT s.store_code, s.store_type, s.country_code, SUM({REVENUE_SQL}) AS revenue
    {_STORE_REVENUE_FROM}
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country_code ORDER BY revenue DESC, store_code) AS INTEGER) AS rank
    FROM per_store
)
SELECT country_code, rank, store_code, store_type, CAST(ROUND(revenue, 2) AS DOUBLE) AS total_sales
FROM ranked WHERE rank <= 3
""")

REVENUE_PER_STAFF_MEMBER_SQL = with_star(f"""
, per_store AS (
    SELECT o.store_code, SUM({REVENUE_SQL}) AS revenue
    FROM fact_orders o
    JOIN dim_store_details s ON s.store_code = o.store_code
    JOIN dim_products p ON p.product_code = o.product_code
    GROUP BY o.store_code
)
SELECT s.store_code, s.store_type, s.staff_numbers,
       CAST(ROUND(coalesce(r.revenue, 0), 2) AS DOUBLE) AS total_sales,
       CASE WHEN s.staff_numbers <> 0
            THEN CAST((2 * CAST(coalesce(r.revenue, 0) * 100 AS HUGEINT) + s.staff_numbers) // (2 * s.staff_numbers)
                      AS DOUBLE) / 100 END AS sales_per_staff
FROM dim_store_details s LEFT JOIN per_store r ON r.store_code = s.store_code
""")

_PRODUCT_REVENUE_FROM = """
FROM fact_orders o
JOIN dim_products p ON p.product_code = o.product_code
"""

REVENUE_BY_CATEGORY_SQL = with_star(f"""
SELECT p.category, CAST(SUM(o.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales,
       CAST(ROUND(SUM({REVENUE_SQL}) * 100 / SUM(SUM({REVENUE_SQL})) OVER (), 2) AS DOUBLE) AS percentage_total
{_PRODUCT_REVENUE_FROM}
GROUP BY p.category ORDER BY total_sales DESC, p.category
""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_star(f"""
SELECT p.product_code, p.product_name, p.category, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       {_MONEY} AS total_sales
{_PRODUCT_REVENUE_FROM}
GROUP BY ALL
ORDER BY SUM({REVENUE_SQL}) DESC, p.product_code LIMIT 10
""")

REVENUE_BY_WEIGHT_CLASS_SQL = with_star(f"""
SELECT p.weight_class, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       {_MONEY} AS total_sales
{_PRODUCT_REVENUE_FROM}
GROUP BY p.weight_class
""")

SALES_BY_TIME_PERIOD_SQL = with_star(f"""
SELECT d.time_period, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       {_MONEY} AS total_sales
{_DATED_REVENUE_FROM}
GROUP BY d.time_period ORDER BY total_sales DESC
""")

REVENUE_BY_CARD_PROVIDER_SQL = with_star(f"""
SELECT c.card_provider, COUNT(*) AS order_rows, {_MONEY} AS total_sales
FROM fact_orders o
JOIN dim_card_details c ON c.card_number = o.card_number
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY c.card_provider
""")

SALES_OF_REMOVED_PRODUCTS_SQL = with_star(f"""
SELECT p.product_code, p.product_name, CAST(SUM(o.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
{_PRODUCT_REVENUE_FROM}
WHERE NOT p.still_available
GROUP BY ALL
""")

DAILY_SALES_SQL = with_star(f"""
SELECT CAST(d.purchase_date AS DATE) AS purchase_date, COUNT(*) AS order_rows,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
{_DATED_REVENUE_FROM}
GROUP BY ALL
""")

SALES_BY_WEEKDAY_SQL = with_star(f"""
SELECT CAST(isodow(d.purchase_date) AS INTEGER) AS weekday, COUNT(*) AS order_rows, {_MONEY} AS total_sales
{_DATED_REVENUE_FROM}
GROUP BY ALL
""")

DISTINCT_SALE_YEARS_SQL = with_star("SELECT DISTINCT year FROM dim_date_times ORDER BY year")

SALES_BY_HOUR_OF_DAY_SQL = with_star("""
SELECT CAST(hour(purchase_datetime) AS INTEGER) AS hour, COUNT(*) AS sales
FROM dim_date_times WHERE purchase_datetime IS NOT NULL GROUP BY ALL
""")

MEAN_SALE_GAP_BY_YEAR_SQL = with_star("""
, gaps AS (
    SELECT year,
           epoch(LEAD(purchase_datetime) OVER (PARTITION BY year ORDER BY purchase_datetime))
             - epoch(purchase_datetime) AS gap
    FROM dim_date_times
)
SELECT year, COUNT(*) AS sales, AVG(gap) AS mean_gap_seconds FROM gaps GROUP BY year
""")

MEAN_SALE_GAP_BY_STORE_TYPE_SQL = with_star("""
SELECT s.store_type, d.year, COUNT(*) AS sales,
       (epoch(MAX(d.purchase_datetime)) - epoch(MIN(d.purchase_datetime))) / NULLIF(COUNT(*) - 1, 0) AS mean_gap_seconds
FROM fact_orders o
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_store_details s ON s.store_code = o.store_code
GROUP BY ALL
""")

NEXT_SALE_TIME_SQL = with_star("""
SELECT year, purchase_datetime, next_purchase_datetime,
       CAST(epoch(next_purchase_datetime) - epoch(purchase_datetime) AS BIGINT) AS gap_seconds
FROM (
    SELECT year, purchase_datetime,
           LEAD(purchase_datetime) OVER (PARTITION BY year ORDER BY purchase_datetime) AS next_purchase_datetime
    FROM dim_date_times
)
""")

APPROX_QUANTITY_PERCENTILES_BY_STORE_TYPE_SQL = with_star("""
SELECT s.store_type, COUNT(*) AS "rows",
       CAST(quantile_disc(o.product_quantity, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(o.product_quantity, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(o.product_quantity, 0.99) AS INTEGER) AS p99
FROM fact_orders o JOIN dim_store_details s ON s.store_code = o.store_code
GROUP BY s.store_type
""")

REVENUE_BY_JOIN_YEAR_COHORT_SQL = with_star(f"""
, per_user AS (
    SELECT o.user_uuid, SUM({REVENUE_SQL}) AS revenue
    FROM fact_orders o JOIN dim_products p ON p.product_code = o.product_code
    WHERE o.user_uuid IS NOT NULL
    GROUP BY o.user_uuid
)
SELECT CAST(year(u.join_date) AS INTEGER) AS join_year, COUNT(*) AS customers, COUNT(r.revenue) AS buyers,
       CAST(ROUND(coalesce(SUM(r.revenue), 0), 2) AS DOUBLE) AS total_sales,
       CASE WHEN COUNT(r.revenue) > 0
            THEN CAST(ROUND(coalesce(SUM(r.revenue), 0) / COUNT(r.revenue), 2) AS DOUBLE) END AS sales_per_buyer
FROM dim_users u LEFT JOIN per_user r ON r.user_uuid = u.user_uuid
GROUP BY 1 ORDER BY 1
""")

SALES_CHANNEL_BY_COUNTRY_SQL = with_star(f"""
SELECT s.country_code, s.location, COUNT(*) AS order_rows, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       {_MONEY} AS total_sales
{_STORE_REVENUE_FROM}
GROUP BY ALL
""")

REPEAT_PURCHASE_INTERVAL_BY_CUSTOMER_SQL = with_star("""
, gaps AS (
    SELECT o.user_uuid, d.purchase_datetime,
           epoch(LEAD(d.purchase_datetime) OVER (PARTITION BY o.user_uuid ORDER BY d.purchase_datetime))
             - epoch(d.purchase_datetime) AS gap
    FROM fact_orders o
    JOIN dim_date_times d ON d.date_uuid = o.date_uuid
    JOIN dim_users u ON u.user_uuid = o.user_uuid
)
SELECT user_uuid, COUNT(*) AS purchases, MIN(purchase_datetime) AS first_purchase,
       MAX(purchase_datetime) AS last_purchase, AVG(gap) / 86400.0 AS mean_days_between
FROM gaps GROUP BY user_uuid
""")

BASKET_SIZE_BY_STORE_TYPE_AND_MONTH_SQL = with_star("""
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, s.store_type,
       COUNT(*) AS order_rows, AVG(o.product_quantity) AS mean_units,
       CAST(quantile_disc(o.product_quantity, 0.5) AS INTEGER) AS median_units,
       CAST(quantile_disc(o.product_quantity, 0.9) AS INTEGER) AS p90_units
FROM fact_orders o
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_store_details s ON s.store_code = o.store_code
WHERE o.product_quantity IS NOT NULL
GROUP BY ALL
""")

CARD_EXPIRY_REVENUE_EXPOSURE_SQL = with_star(f"""
, latest AS (
    SELECT CAST(MAX(purchase_date) AS DATE) AS as_of FROM dim_date_times
), cards AS (
    SELECT card_number, 2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER) AS expiry_year
    FROM dim_card_details, latest
    WHERE regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9][0-9]')
      AND '20' || substr(expiry_date, 4, 2) || substr(expiry_date, 1, 2) >= strftime(as_of, '%Y%m')
)
SELECT c.expiry_year, COUNT(DISTINCT c.card_number) AS cards, COUNT(*) AS order_rows, {_MONEY} AS total_sales
FROM fact_orders o
JOIN cards c ON c.card_number = o.card_number
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_products p ON p.product_code = o.product_code
CROSS JOIN latest
WHERE d.purchase_date > as_of - INTERVAL 1 YEAR AND d.purchase_date <= as_of
GROUP BY c.expiry_year
""")


REVENUE_BY_CARD_EXPIRY_YEAR_SQL = with_star(rf"""
, cards AS (
    SELECT *, CASE WHEN regexp_full_match(expiry_date, '\d{{2}}/\d{{2}}')
                   THEN 2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER) END AS expiry_year
    FROM dim_card_details
), sales AS (
    SELECT c.expiry_year, COUNT(*) AS order_rows, {_MONEY} AS total_sales
    FROM fact_orders o
    JOIN cards c ON c.card_number = o.card_number
    JOIN dim_products p ON p.product_code = o.product_code
    GROUP BY c.expiry_year
), counts AS (
    SELECT expiry_year, COUNT(*) AS cards FROM cards GROUP BY expiry_year
)
SELECT s.expiry_year, k.cards, s.order_rows, s.total_sales
FROM sales s JOIN counts k ON k.expiry_year IS NOT DISTINCT FROM s.expiry_year
""")

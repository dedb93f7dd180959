"""The dashboard's KPIs, charts and dimensions over the stored gold facts.

All history counts: every stored batch, including batches stored twice.
Money is read from the stored doubles as exact ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.json_codec import iso_time
from cartflow.functions.labels import utc_date
from cartflow.functions.money import DASHBOARD_NEGATED, NEGATIVE_TYPES
from cartflow.operators import dimensions, kpis, metrics, rankings
from cartflow.sources.gold import read_gold_store, stored_transaction_lines, stored_user_events
from cartflow.sources.tables import read_table
from cartflow.schemas import STORED_TRANSACTION_LINE, STORED_USER_EVENT

TOP_N = 10


def gold_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stored transaction lines as the typed fact (``batch_id`` first)."""
    return stored_transaction_lines(read_table(spark, tables, "gold_transaction_lines", STORED_TRANSACTION_LINE))


def gold_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stored user events (``batch_id`` first)."""
    return stored_user_events(read_table(spark, tables, "gold_user_events", STORED_USER_EVENT))


def read_gold_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """All stored transaction-line batches as one typed fact table."""
    return gold_lines(spark, tables)


def read_gold_user_events(spark: SparkSession, tables: str) -> DataFrame:
    """All stored user-event batches as one fact table."""
    return gold_events(spark, tables)


# --- transaction KPIs -------------------------------------------------------

def total_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of the stored total over every line (an n-line transaction counts n times)."""
    return metrics.total_sales(gold_lines(spark, tables))


def total_sales_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """Total sales with each transaction's total counted once."""
    return metrics.total_sales(gold_lines(spark, tables), grain=metrics.TRANSACTION)


def spend_by_user(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user sum of the stored total over the user's lines."""
    return metrics.spend_by_user(gold_lines(spark, tables))


def spend_by_user_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user spend with each transaction counted once."""
    return metrics.spend_by_user(gold_lines(spark, tables), grain=metrics.TRANSACTION)


def top_spender(spark: SparkSession, tables: str) -> DataFrame:
    """The user with the largest line-grain spend."""
    return rankings.top_spender(gold_lines(spark, tables))


def top_spender_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """The user with the largest spend, each transaction counted once."""
    return rankings.top_spender(gold_lines(spark, tables), grain=metrics.TRANSACTION)


def lines_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Stored lines per product name."""
    return metrics.lines_by_product(gold_lines(spark, tables))


def most_bought_product(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's 'most bought product': the alphabetically first name and its lines."""
    return rankings.most_bought_product(gold_lines(spark, tables))


def most_bought_product_by_count(spark: SparkSession, tables: str) -> DataFrame:
    """The product name with the most stored lines."""
    return rankings.most_bought_product(gold_lines(spark, tables), order="count")


def purchases_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Stored lines per billing country, every transaction type."""
    return metrics.purchases_by_country(gold_lines(spark, tables))


def purchases_by_country_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct purchase transactions per billing country."""
    return metrics.purchases_by_country(gold_lines(spark, tables), grain=metrics.TRANSACTION)


def top_country(spark: SparkSession, tables: str) -> DataFrame:
    """The billing country with the most stored lines."""
    return rankings.top_country(gold_lines(spark, tables))


def top_country_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """The billing country with the most distinct purchase transactions."""
    return rankings.top_country(gold_lines(spark, tables), grain=metrics.TRANSACTION)


def sales_by_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Line-grain sales per currency: the dashboard's total sales before it adds currencies together."""
    lines = gold_lines(spark, tables)
    return lines.groupBy("currency").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("line_sales"))


def sales_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per payload day (UTC) and currency, at the dashboard's line grain and per transaction.

    ``lines`` and ``line_sales`` count every stored line (a transaction's total
    once per line); ``transactions`` and ``transaction_sales`` count each
    ``(transaction_id, user_id, total)`` once.  Both come from one grouping by
    transaction.
    """
    lines = gold_lines(spark, tables).withColumn("day", utc_date(iso_time(F.col("timestamp"))))
    transactions = lines.groupBy("day", "currency", "transaction_id", "user_id", "total").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("line_total"))
    return transactions.groupBy("day", "currency").agg(
        F.sum("n").alias("lines"), F.sum("line_total").cast("decimal(28,2)").alias("line_sales"),
        F.count(F.lit(1)).alias("transactions"), F.sum("total").alias("transaction_sales"))


# --- product revenue --------------------------------------------------------

def signed_line_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored line with its revenue before tax, negated for refunds."""
    stored = read_table(spark, tables, "gold_transaction_lines", STORED_TRANSACTION_LINE)
    lines = stored.select(
        "batch_dir",
        "transaction_id",
        "product_name",
        "transaction_type",
        "quantity",
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
    )
    return metrics.with_signed_revenue(lines, DASHBOARD_NEGATED)


def revenue_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Signed revenue per product name, refunds negated, chargebacks counted as revenue."""
    return metrics.revenue_by_product(gold_lines(spark, tables), DASHBOARD_NEGATED)


def revenue_by_product_net_chargebacks(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per product name with refunds and chargebacks both subtracted."""
    return metrics.revenue_by_product(gold_lines(spark, tables), NEGATIVE_TYPES)


def top_products_by_revenue(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The dashboard's top-ten chart: highest signed revenue."""
    return rankings.top_products(gold_lines(spark, tables), n)


def bottom_products_by_revenue(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The dashboard's bottom-ten chart: lowest signed revenue, possibly negative."""
    return rankings.bottom_products(gold_lines(spark, tables), n)


def top_products_by_revenue_net_chargebacks(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """Top-ten products with refunds and chargebacks both subtracted."""
    return rankings.top_products(gold_lines(spark, tables), n, negate=NEGATIVE_TYPES)


# --- engagement -------------------------------------------------------------

def events_by_browser(spark: SparkSession, tables: str) -> DataFrame:
    """Stored user events per browser (exact strings: case and spaces distinguish browsers)."""
    return metrics.events_by_browser(gold_events(spark, tables))


def events_by_user(spark: SparkSession, tables: str) -> DataFrame:
    """Stored user events per user id."""
    return metrics.events_by_user(gold_events(spark, tables))


def events_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of stored user events by event type."""
    return metrics.events_by_type(gold_events(spark, tables))


def most_used_browser(spark: SparkSession, tables: str) -> DataFrame:
    """The browser with the most stored events (ties: smallest browser)."""
    return rankings.most_used_browser(gold_events(spark, tables))


def most_active_user(spark: SparkSession, tables: str) -> DataFrame:
    """The user with the most stored events (ties: smallest user id)."""
    return rankings.most_active_user(gold_events(spark, tables))


def top_event_type(spark: SparkSession, tables: str) -> DataFrame:
    """The most frequent stored event type and its count."""
    return rankings.top_event_type(gold_events(spark, tables))


def top_event_types(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The dashboard's event chart: up to ten most frequent event types."""
    return rankings.top_event_types(gold_events(spark, tables), n)


def dashboard_kpi_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The seven headline KPIs as rows ``kpi, subject, amount, count``."""
    return kpis.kpi_summary(gold_lines(spark, tables), gold_events(spark, tables))


def gold_store_cards(spark: SparkSession, gold: str) -> DataFrame:
    """The headline KPIs of the gold store below ``gold`` as the dashboard's cards.

    Returns ``position, label, value, caption``; a fact without rows has no cards.
    """
    cards = kpis.kpi_cards(kpis.kpi_summary(*read_gold_store(spark, gold))).filter("value is not null")
    order = F.array(*[F.lit(k) for k in kpis.CARD_TITLES])
    return cards.select(F.array_position(order, F.col("kpi")).cast("int").alias("position"), "label", "value", "caption")


# --- dimensions -------------------------------------------------------------

def dim_users(spark: SparkSession, tables: str) -> DataFrame:
    """Global user dimension: distinct user ids of stored user events (transaction-only users are absent)."""
    return dimensions.dimension(gold_events(spark, tables), "user_id")


def dim_browser(spark: SparkSession, tables: str) -> DataFrame:
    """Global browser dimension: distinct browsers of stored user events."""
    return dimensions.dimension(gold_events(spark, tables), "browser")


def dim_products(spark: SparkSession, tables: str) -> DataFrame:
    """Global product dimension: distinct product names (not ids) of stored lines."""
    return dimensions.dimension(gold_lines(spark, tables), "product_name")


def dim_country(spark: SparkSession, tables: str) -> DataFrame:
    """Global country dimension: distinct billing countries of stored lines."""
    return dimensions.dimension(gold_lines(spark, tables), "country")


def dim_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Global currency dimension: distinct currency codes of stored lines."""
    return dimensions.dimension(gold_lines(spark, tables), "currency")


def dim_payment_method(spark: SparkSession, tables: str) -> DataFrame:
    """Global payment-method dimension: distinct payment methods of stored lines."""
    return dimensions.dimension(gold_lines(spark, tables), "payment_method")


def dims_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The six per-batch dimensions as the transform stores them, from the stored facts."""
    lines = read_table(spark, tables, "gold_transaction_lines", STORED_TRANSACTION_LINE)
    events = read_table(spark, tables, "gold_user_events", STORED_USER_EVENT)
    return dimensions.dimension_values(lines, events, keys=("batch_dir",))


def approx_distinct_users(spark: SparkSession, tables: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per fact table and for both together, from mergeable HLL sketches.

    One scan per table feeds a rollup over the source: the per-source sketches
    and the combined one are built in the same partial aggregation, and the
    sketches (a few kilobytes each) are all that is shuffled.
    ``lg_config_k=14`` gives a relative standard error under 1%.  Values are
    prefixed before hashing so that the empty string counts as a user.
    """
    users = gold_lines(spark, tables).select(F.lit("transactions").alias("source"), "user_id").unionByName(
        gold_events(spark, tables).select(F.lit("user_events").alias("source"), "user_id")
    )
    # A row without a user per source keeps an empty table in the result, with 0 users.
    sources = spark.range(1).select(F.explode(F.array(F.lit("transactions"), F.lit("user_events"))).alias("source"),
                                    F.lit(None).cast("string").alias("user_id"))
    users = users.unionByName(sources)
    value = F.concat(F.lit("u:"), F.col("user_id"))
    sketches = users.rollup("source").agg(F.hll_sketch_agg(value, lg_config_k).alias("sketch"))
    return sketches.select(
        F.coalesce(F.col("source"), F.lit("all")).alias("source"),
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("users"),
    )

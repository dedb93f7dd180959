"""The dashboard's seven headline KPIs as one small table.

Rows ``kpi, subject, amount, count``:

==================== ============================== ============================
kpi                  subject                        measure
==================== ============================== ============================
total_sales          null                           amount: sum of line totals
top_spender          user with the largest spend    amount: that spend
most_bought_product  smallest product name          count: its lines
top_country          country with the most lines    count: its lines
most_used_browser    browser with the most events   count
most_active_user     user with the most events      count
top_event_type       most frequent event type       count
==================== ============================== ============================

Ties go to the smallest subject.  The transaction KPIs need one scan of the
lines and the engagement KPIs one scan of the events: grouping sets compute
every per-key aggregate in a single shuffle, and a global aggregate of
``min(struct(-measure, key))`` picks each winner with partial aggregation, so
no per-key table is ever sorted in one task.  A fact with no rows contributes
no KPI rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators import metrics, rankings

AMOUNT = T.DecimalType(28, 2)
KPI_ORDER = (
    "total_sales",
    "top_spender",
    "most_bought_product",
    "top_country",
    "most_used_browser",
    "most_active_user",
    "top_event_type",
)


def kpi_row(kpi: str, subject: Column, amount: Column | None, count: Column | None) -> Column:
    """One KPI row as a struct ``kpi, subject, amount, count``; the unused measure is null."""
    return F.struct(
        F.lit(kpi).alias("kpi"),
        subject.cast("string").alias("subject"),
        (amount if amount is not None else F.lit(None)).cast(AMOUNT).alias("amount"),
        (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
    )


def _largest(gid: Column, want: int, measure: Column, key: str) -> Column:
    """Winner of one grouping set: largest measure, then smallest key."""
    return F.min(F.when(gid == want, F.struct((-measure).alias("m"), F.col(key).alias("k"), measure.alias("v"))))


def transaction_kpis(lines: DataFrame) -> DataFrame:
    """KPI rows from transaction lines (``user_id, product_name, country, total``)."""
    keys = ("user_id", "product_name", "country")
    grouped = lines.groupingSets([[], ["user_id"], ["product_name"], ["country"]], *keys).agg(
        F.sum("total").alias("amount"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    gid, amount, n = F.col("gid"), F.col("amount"), F.col("n")
    # grouping_id sets one bit per column left out: 0b011 keeps only user_id, and so on.
    winners = grouped.agg(
        F.max(F.when(gid == 0b111, amount)).alias("total"),
        _largest(gid, 0b011, amount, "user_id").alias("spender"),
        F.min(F.when(gid == 0b101, F.struct(F.col("product_name").alias("k"), n.alias("v")))).alias("first_product"),
        _largest(gid, 0b110, n, "country").alias("country"),
    )
    rows = F.array(
        kpi_row("total_sales", F.lit(None), F.col("total"), None),
        kpi_row("top_spender", F.col("spender.k"), F.col("spender.v"), None),
        kpi_row("most_bought_product", F.col("first_product.k"), None, F.col("first_product.v")),
        kpi_row("top_country", F.col("country.k"), None, F.col("country.v")),
    )
    return winners.select(F.inline(rows)).filter(F.col("amount").isNotNull() | F.col("count").isNotNull())


def engagement_kpis(events: DataFrame) -> DataFrame:
    """KPI rows from user events (``browser, user_id, event_type``)."""
    keys = ("browser", "user_id", "event_type")
    grouped = events.groupingSets([["browser"], ["user_id"], ["event_type"]], *keys).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    gid, n = F.col("gid"), F.col("n")
    winners = grouped.agg(
        _largest(gid, 0b011, n, "browser").alias("browser"),
        _largest(gid, 0b101, n, "user_id").alias("user"),
        _largest(gid, 0b110, n, "event_type").alias("event_type"),
    )
    rows = F.array(
        kpi_row("most_used_browser", F.col("browser.k"), None, F.col("browser.v")),
        kpi_row("most_active_user", F.col("user.k"), None, F.col("user.v")),
        kpi_row("top_event_type", F.col("event_type.k"), None, F.col("event_type.v")),
    )
    return winners.select(F.inline(rows)).filter(F.col("count").isNotNull())


def kpi_summary(lines: DataFrame, events: DataFrame) -> DataFrame:
    """All seven KPI rows; each fact's rows are absent when that fact is empty."""
    return transaction_kpis(lines).unionByName(engagement_kpis(events))


def ranking(chart: str, ranked: DataFrame, measure: str) -> DataFrame:
    """A ranking (``rank``, subject, measure) as ``panel, rank, subject, amount, count`` rows."""
    subject = next(c for c in ranked.columns if c not in ("rank", measure))
    amount, count = (F.col(measure) if wanted else F.lit(None) for wanted in (measure == "revenue", measure != "revenue"))
    return ranked.select(F.lit(chart).alias("panel"), "rank", F.col(subject).alias("subject"),
                         amount.cast("decimal(38,2)").alias("amount"), count.cast("bigint").alias("count"))


def charts(revenue: DataFrame, event_counts: DataFrame, n: int = 10) -> DataFrame:
    """The dashboard's three ranking charts from ``product_name, revenue`` and ``event_type, count``."""
    return (ranking("top_products", rankings.ranked(revenue, "revenue", "product_name", n), "revenue")
            .unionByName(ranking("bottom_products", rankings.ranked(revenue, "revenue", "product_name", n, descending=False), "revenue"))
            .unionByName(ranking("top_event_types", rankings.ranked(event_counts, "count", "event_type", n), "count")))


def panels(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Everything the dashboard shows: the seven KPIs, each with rank 1, and the three charts."""
    heads = kpi_summary(lines, events).select(
        F.col("kpi").alias("panel"), F.lit(1).alias("rank"), "subject", F.col("amount").cast("decimal(38,2)").alias("amount"), "count")
    return heads.unionByName(charts(metrics.revenue_by_product(lines), metrics.count_by(events, "event_type", "count")))


# The dashboard's card titles and captions, by KPI.
CARD_TITLES = {
    "total_sales": "Total Sales",
    "top_spender": "Top Spender",
    "most_bought_product": "Most Bought Product",
    "top_country": "Top Buying Country",
    "most_used_browser": "Most Used Browser",
    "most_active_user": "Most Active User",
    "top_event_type": "Top Event",
}
CAPTION_SUFFIX = {
    "most_bought_product": " bought",
    "top_country": " purchases",
    "most_used_browser": " times used",
    "most_active_user": " events",
    "top_event_type": " events",
}


def kpi_cards(summary: DataFrame) -> DataFrame:
    """KPI rows formatted as the dashboard's cards: ``kpi, label, value, caption`` strings.

    Total sales shows as ``$1,234.56``; the top spender's caption is
    ``Total Spent $1234.56``; count KPIs read ``<n> bought``, ``<n> events`` and so on.
    """
    kpi = F.col("kpi")
    title = F.element_at(F.create_map(*[x for k, v in CARD_TITLES.items() for x in (F.lit(k), F.lit(v))]), kpi)
    suffix = F.element_at(F.create_map(*[x for k, v in CAPTION_SUFFIX.items() for x in (F.lit(k), F.lit(v))]), kpi)
    amount = F.col("amount")
    value = F.when(kpi == "total_sales", F.concat(F.lit("$"), F.format_number(amount, 2))).otherwise(F.col("subject"))
    caption = (
        F.when(kpi == "total_sales", F.lit(None).cast("string"))
        .when(kpi == "top_spender", F.concat(F.lit("Total Spent $"), amount.cast("string")))
        .otherwise(F.concat(F.col("count").cast("string"), suffix))
    )
    return summary.select("kpi", title.alias("label"), value.alias("value"), caption.alias("caption"))

"""Money arithmetic on exact decimals.

All amounts are ``decimal(18,2)``.  Sums widen to Spark's decimal sum types
(``decimal(28,2)`` for totals, ``decimal(38,2)`` for quantity x price), so no
amount is ever rounded through a float.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schemas import MONEY

# Transaction types whose total is negative in the payload.
NEGATIVE_TYPES = ("refund", "chargeback")
# Types the dashboard negates when it charts product revenue (refunds only).
DASHBOARD_NEGATED = ("refund",)

WIDE = "decimal(38,2)"


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Revenue of one line before tax: quantity x unit price, exact (``decimal(38,2)``)."""
    return quantity * unit_price


def signed(amount: Column, transaction_type: Column, negate: Iterable[str] = DASHBOARD_NEGATED) -> Column:
    """``-amount`` when the transaction type is exactly one of ``negate``, else ``amount``."""
    types = list(negate)
    if not types:
        return amount
    return F.when(transaction_type.isin(*types), -amount).otherwise(amount)


def basket_subtotal(products: Column) -> Column:
    """Sum of quantity x unit price over a basket, as ``decimal(18,2)``.

    An empty basket costs 0.00; a null basket, a null element or an element
    without quantity or price makes the subtotal null, and so does one too large
    for ``decimal(18,2)``.
    """
    zero = F.lit(0).cast(WIDE)
    total = F.aggregate(
        products,
        zero,
        lambda acc, p: F.try_add(acc, F.try_multiply(p["quantity"], p["unit_price"])).try_cast(WIDE),
    )
    return total.try_cast(MONEY)


def rate_literal(rate: float | str | Decimal) -> Column:
    """A tax rate as an exact decimal literal (``0.08`` stays 0.08, not a binary fraction)."""
    return F.lit(Decimal(str(rate)))


def tax(subtotal: Column, rate: Column) -> Column:
    """``subtotal x rate`` rounded to cents, halves away from zero."""
    return F.round(subtotal * rate, 2).try_cast(MONEY)


def signed_total(total: Column, transaction_type: Column) -> Column:
    """The payload's sign rule: refunds and chargebacks carry a negative total."""
    return signed(total, transaction_type, NEGATIVE_TYPES).try_cast(MONEY)


def to_money(value: Column) -> Column:
    """A stored double (at most two decimals) as exact ``decimal(18,2)``."""
    return value.cast(MONEY)

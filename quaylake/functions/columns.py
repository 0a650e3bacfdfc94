"""Column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation and run on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered dates and times are text; only these exact shapes are accepted.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Text ``yyyy-MM-dd`` naming a real date as a date; any other text is null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def iso_timestamp(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` as a timestamp in the session zone (UTC); else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def label_key(c) -> Column:
    """Case- and surrounding-space-insensitive form of a free-text label."""
    return F.lower(strip_ws(c))


def line_amount(quantity, price) -> Column:
    """Quantity times price; null when either is null."""
    return _col(quantity) * _col(price)


def order_value(items) -> Column:
    """Sum over an items array of quantity times price where both are set; 0 if none."""
    return F.aggregate(
        F.coalesce(_col(items), F.array()), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["quantity"] * x["price"], F.lit(0).cast("bigint")))


def order_units(items) -> Column:
    """Sum of item quantities of an items array, nulls skipped; 0 if none."""
    return F.aggregate(
        F.coalesce(_col(items), F.array()), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))

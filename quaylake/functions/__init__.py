"""Column expressions shared by the jobs: strict casts, normalised labels, amounts."""

from quaylake.functions.columns import (
    iso_date, iso_timestamp, label_key, line_amount, order_units, order_value, strip_ws,
)

__all__ = ["iso_date", "iso_timestamp", "label_key", "line_amount", "order_units",
           "order_value", "strip_ws"]

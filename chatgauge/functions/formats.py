"""Number formatting for reports: two decimals, half-up rounding, no thousands separators or scientific notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit

from chatgauge.functions.common import ColumnOrName, as_column


def rate_text(value: ColumnOrName) -> Column:
    """Format ``1230`` as ``1230.00``, rounding its decimal form. Falls back to ``format_string`` on overflow."""
    value = as_column(value)
    return coalesce(
        value.try_cast("decimal(38, 2)").cast("string"), format_string("%.2f", value)
    )


def share_text(value: ColumnOrName) -> Column:
    """Format ``0.125`` as ``12.50%``. Rounds before scaling so floating-point error cannot affect ties."""
    value = as_column(value)
    percent = (value.try_cast("decimal(30, 4)") * 100).cast("decimal(38, 2)")
    return concat(
        coalesce(percent.cast("string"), format_string("%.0f00.00", value)), lit("%")
    )

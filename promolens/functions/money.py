"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def round_money(column: str | Column, precision: int = 10, scale: int = 0) -> Column:
    """Cast money to ``decimal(precision, scale)``.

    The cast rounds half away from zero, so with the default scale 0 cents are
    rounded away: 29.99 becomes 30 and 2.5 becomes 3. Under ANSI mode a value
    too large for the precision raises instead of becoming null.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(T.DecimalType(precision, scale))

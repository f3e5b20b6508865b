"""Numeric handling of ids that arrive as text or JSON numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def id_number(c: Column) -> Column:
    """Event id text as a number, so that 12-digit ids sort after 11-digit ones.

    Text that is not a number gives NULL.
    """
    return F.trim(c).try_cast("decimal(38,0)")


def strict_bigint(c: Column, what: str) -> Column:
    """Whole-number text (surrounding spaces allowed) as bigint.

    NULL stays NULL; any other text, or a number too large, raises an error that names ``what``.
    """
    trimmed = F.trim(c)
    number = F.when(trimmed.rlike(_WHOLE_NUMBER), trimmed.try_cast("bigint"))
    error = F.raise_error(F.concat(F.lit(f"not a whole number of 64 bits in {what}: "), c)).cast("bigint")
    return F.when(c.isNotNull(), F.coalesce(number, error))

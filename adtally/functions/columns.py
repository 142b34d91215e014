"""Helpers for referencing and aggregating columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, transform, when


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(as_column(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once even if used repeatedly."""
    return get(transform(array(value), func), 0)

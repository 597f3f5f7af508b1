"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for a row.

    A lambda that looks into a large array by position must get it this way:
    Spark may copy a column's definition to where it is used, for example
    into a filter, and would then compute the array anew for each element.
    """
    return F.transform(F.array(value), body)[0]

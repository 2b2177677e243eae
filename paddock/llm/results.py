"""Columns that an operator adds to its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD = "_operator_result"


def add_results(rows: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the named fields of a struct; an input column of the same name gives way to the new one.

    Names are compared as Spark compares them, without regard to case.
    """
    taken = {n.lower() for n in names}
    kept = [f"`{c.replace('`', '``')}`" for c in rows.columns if c.lower() not in taken]
    return rows.withColumn(HELD, result).select(*kept, *(F.col(HELD)[n].alias(n) for n in names))

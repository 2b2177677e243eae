"""Differences between stored races and the pages that they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .races import RESULT_COLUMNS

RUNNER = ["race_id", "umaban"]
VALUES = [c for c in RESULT_COLUMNS if c not in RUNNER]
PAYOUT = ["race_id", "indicator", "horse_1", "horse_2", "horse_3", "pay"]
#: Stored and printed numbers may differ by this, and by the error of doubles.
TOLERANCE = 0.001 + 1e-9


def _both(stored: DataFrame, page: DataFrame, columns: list[str]) -> DataFrame:
    return stored.select(*columns, F.lit(True).alias("stored")).unionByName(page.select(*columns, F.lit(False).alias("stored")))


def _differs(column: str, text: bool) -> Column:
    """Whether a group's rows hold more than one value; missing values equal each other only."""
    low, high = F.min(column), F.max(column)
    same = (low == high) if text else (low == high) | (high - low <= TOLERANCE)
    return (F.count(column) > 0) & ((F.count(column) < F.count("*")) | ~same)


def runner_versions(stored: DataFrame, page: DataFrame) -> DataFrame:
    """Every runner with the sides that have it and the columns in which its rows differ.

    A runner that only one side has differs in its number.
    """
    rows = _both(stored, page, RESULT_COLUMNS).where(F.col("umaban").isNotNull())
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    one_sided = F.every("stored") | ~F.some("stored")
    columns = F.array_compact(F.array(*(F.when(_differs(c, c in texts), F.lit(c)) for c in VALUES)))
    return rows.groupBy(*RUNNER).agg(F.some("stored").alias("is_stored"), F.some(~F.col("stored")).alias("on_page"),
                                     F.when(one_sided, F.array(F.lit("umaban"))).otherwise(columns).alias("columns"))


def payout_versions(stored: DataFrame, page: DataFrame) -> DataFrame:
    """Distinct payouts that only one side has; ``stored`` says which."""
    return _both(stored, page, PAYOUT).groupBy(*PAYOUT).agg(F.every("stored").alias("stored"), F.some("stored").alias("any")).where(
        F.col("stored") | ~F.col("any")).drop("any")


def race_differences(runners: DataFrame, payouts: DataFrame) -> DataFrame:
    """Each race that both sides have runners of, with its runners and how many runners and payouts differ."""
    races = runners.groupBy("race_id").agg(F.count("*").alias("runners"), F.count_if(F.size("columns") > 0).alias("runners_differ"),
                                           F.some("is_stored").alias("is_stored"), F.some("on_page").alias("on_page")).where("is_stored AND on_page")
    paid = payouts.groupBy("race_id").agg(F.count("*").alias("payouts_differ"))
    return races.join(paid, "race_id", "left").select("race_id", "runners", "runners_differ", F.coalesce("payouts_differ", F.lit(0).cast("bigint")).alias("payouts_differ"))


def differing_values(runners: DataFrame, stored: DataFrame, page: DataFrame) -> DataFrame:
    """The stored and the page versions of every differing value, as text: race_id, umaban, column, in_store, on_page."""
    def versions(side: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(side, F.coalesce("value", F.lit("NULL")))))

    changed = runners.select(*RUNNER, F.explode("columns").alias("column"))
    value = F.element_at(F.create_map(*(x for c in RESULT_COLUMNS for x in (F.lit(c), F.col(c).cast("string")))), F.col("column"))
    rows = _both(stored, page, RESULT_COLUMNS).join(changed, RUNNER).select(*RUNNER, "column", "stored", value.alias("value"))
    return rows.groupBy(*RUNNER, "column").agg(versions(F.col("stored")).alias("in_store"), versions(~F.col("stored")).alias("on_page"))

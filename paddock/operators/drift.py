"""Changes of model inputs from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .races import distinct_results
from .speed import header_of

NUMBERS = ["horse_year", "kinryo", "odds", "time", "last3f", "horse_weight", "dif_horse_weight", "distance", "horse_count"]
TEXTS = ["horse_sex", "kind", "condition", "place", "race_rank1", "race_rank2"]
VALUE = ["input", "number", "text"]


def input_drift(result: DataFrame, info: DataFrame) -> DataFrame:
    """Every input and month against all earlier months together: gaps, and how far the other values have moved.

    For numbers, drift is the greatest difference between the two shares of values up to any x; for texts, the share
    that would have to change for both to be alike. Starts are counted by month and value first. All later steps
    read these counts, whose number depends on the months and the distinct values, not on the starts.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    inputs = [F.struct(F.lit(c).alias("input"), F.nanvl(F.col(c).cast("double"), no_number).alias("number"), no_text.alias("text")) for c in NUMBERS]
    inputs += [F.struct(F.lit(c).alias("input"), no_number.alias("number"), F.col(c).alias("text")) for c in TEXTS]
    starts = distinct_results(result).join(header_of(info), "race_id").where(F.col("race_date").isNotNull())
    counts = starts.select(F.trunc("race_date", "MM").alias("month"), F.inline(F.array(*inputs))).groupBy("month", *VALUE).agg(F.count("*").alias("n"))

    known = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    before = Window.partitionBy("input").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counts.groupBy("input", "month").agg(F.sum("n").alias("starts"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("values")).withColumns({
        "earlier_starts": F.sum("starts").over(before), "earlier_values": F.sum("values").over(before)}).where("earlier_starts IS NOT NULL")

    # Every value stands in each month from its first one on, so that shares can be summed up to it.
    values = counts.where(known)
    first = values.groupBy(*VALUE).agg(F.min("month").alias("first"))
    absent = first.join(F.broadcast(months.select("input", "month")), "input").where("month > first").select("month", *VALUE, F.lit(0).cast("bigint").alias("n"))
    history = Window.partitionBy(*VALUE).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    spread = values.unionByName(absent).groupBy("month", *VALUE).agg(F.sum("n").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(history), F.lit(0)))
    gap = F.try_divide("n", "values") - F.try_divide("earlier", "earlier_values")
    upto = Window.partitionBy("input", "month").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = F.try_divide(F.sum("n").over(upto), F.col("values")) - F.try_divide(F.sum("earlier").over(upto), F.col("earlier_values"))
    drift = spread.join(F.broadcast(months), ["input", "month"]).select("input", "month", "text", F.abs(gap).alias("gap"), F.abs(summed).alias("summed")).groupBy(
        "input", "month").agg(F.when(F.col("input").isin(*TEXTS), F.sum("gap") / 2).otherwise(F.max("summed")).alias("drift"))
    return months.join(drift, ["input", "month"], "left").select(
        "month", "input", "starts", (1 - F.col("values") / F.col("starts")).alias("null_share"),
        (1 - F.col("earlier_values") / F.col("earlier_starts")).alias("earlier_null_share"), "drift")

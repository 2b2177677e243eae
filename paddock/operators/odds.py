"""What bets return when stakes follow the chances that the win odds imply."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bet type: how many runners it names, and whether their order counts.
DRAWS = {"tan": (1, True), "umatan": (2, True), "sanrentan": (3, True), "umaren": (2, False), "sanrenfuku": (3, False)}


def field_weights(result: DataFrame) -> DataFrame:
    """A map from runner number to 1 / odds for each race, and its sum.

    Runners need finite odds above 0. Races that store one number with differing odds are left out.
    """
    odds = F.col("odds")
    runners = result.where((odds > 0) & (odds < float("inf")) & F.col("umaban").isNotNull()).select("race_id", "umaban", "odds").dropDuplicates()
    fields = runners.groupBy("race_id").agg(
        F.sort_array(F.collect_list(F.struct("umaban", (1 / odds).alias("weight")))).alias("field"), F.count_distinct("umaban").alias("numbers"))
    return fields.where(F.size("field") == F.col("numbers")).select(
        "race_id", F.map_from_entries("field").alias("weights"), F.aggregate("field", F.lit(0.0), lambda done, r: done + r["weight"]).alias("total"))


def _drawn_in_order(weights: list[Column], total: Column) -> Column:
    chance, left = F.lit(1.0), total
    for weight in weights:
        chance, left = chance * F.try_divide(weight, left), left - weight
    return chance


def _chance(runners: list[Column], ordered: bool) -> Column:
    """The chance that these runners are drawn first; NULL if one is missing, repeated or without odds."""
    weights = [F.try_element_at("weights", r) for r in runners]
    orders = [weights] if ordered else permutations(weights)
    chance = sum((_drawn_in_order(list(order), F.col("total")) for order in orders), F.lit(0.0))
    return F.when(F.size(F.array_distinct(F.array(*runners))) == len(runners), chance)


def compare_bet_types(result: DataFrame, pay: DataFrame) -> DataFrame:
    """For each bet type its races, their mean return from 100 yen, and the standard error of that mean.

    A race returns the sum of its payouts, each times the chance of its combination. It doesn't count for a bet type
    if one of the type's payouts names a runner without odds. Payouts join one row of odds a race.
    """
    runners = [F.col(f"horse_{i}") for i in (1, 2, 3)]
    chance = F.coalesce(*(F.when(F.col("indicator") == bet, _chance(runners[:n], ordered)) for bet, (n, ordered) in DRAWS.items()))
    paid = pay.where(F.col("indicator").isin(*DRAWS)).select("race_id", "indicator", *runners, "pay").dropDuplicates()
    returns = paid.join(field_weights(result), "race_id").withColumn("chance", chance).groupBy("race_id", "indicator").agg(
        F.sum(F.col("pay") * F.col("chance")).alias("back"), F.every(F.col("chance").isNotNull()).alias("complete"))
    return returns.where("complete").groupBy("indicator").agg(
        F.count("*").alias("races"), F.avg("back").alias("return_rate"), (F.stddev_samp("back") / F.sqrt(F.count("*"))).alias("std_error"))

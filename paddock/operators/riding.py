"""Skill of jockeys apart from the horses they ride.

Each ride's share of beaten rivals is explained by a value of the horse and one of the jockey, both drawn towards 0 as
if by ten average rides. The equations have one solution. With the horses' values put in, only those of the jockeys are
left, and conjugate gradients solve these; every step is one pass over the counts of rides by horse and jockey.

The stop is proven. In each jockey's equation the own factor exceeds the sum of the others by ``margin``. No jockey's
error is therefore above the greatest ratio of what an equation is off to its margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVERAGE_RIDES = 10


def beaten_shares(result: DataFrame) -> DataFrame:
    """Distinct rides that finished, with the part of the other finishers that came in later; dead heats count half.

    Races with a single finisher are left out. Shares are worked out once for each place of a race.
    """
    finishers = result.where(F.col("tyaku") < 99)
    places = finishers.select("race_id", "umaban", "tyaku").dropDuplicates().groupBy("race_id", "tyaku").agg(F.count("*").alias("n"))
    race = Window.partitionBy("race_id")
    behind = F.coalesce(F.sum("n").over(race.orderBy(F.desc("tyaku")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = places.select("race_id", "tyaku", "n", behind.alias("behind"), F.sum("n").over(race).alias("field")).where("field > 1")
    share = (F.col("behind") + (F.col("n") - 1) / 2) / (F.col("field") - 1)
    rides = finishers.where(F.col("jockey").isNotNull()).select("race_id", "umaban", "tyaku", "horse_id", "jockey").dropDuplicates()
    return rides.join(places.select("race_id", "tyaku", share.alias("share")), ["race_id", "tyaku"])


def rate_jockeys(result: DataFrame, folder: str, within: float = 1e-6, most_passes: int = 500) -> tuple[DataFrame, DataFrame]:
    """Jockeys with rides, mean_share and skill, and horses with rides and value.

    Skill is the share of rivals that the jockey would beat on an average horse, at most ``within`` off. Passes are
    written under ``folder``, so a lost executor repeats one pass at most.
    """
    spark = result.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    pairs = stored(beaten_shares(result).groupBy("horse_id", "jockey").agg(
        F.count("*").alias("rides"), F.sum(F.col("share") - 0.5).alias("above")), "pairs")

    def horse_values(jockeys: DataFrame, value: str, above: str = "above") -> DataFrame:
        """Each horse's value, given the jockeys' values and how far above half its rides were."""
        return pairs.join(jockeys.select("jockey", value), "jockey").groupBy("horse_id").agg(
            F.sum("rides").alias("mounts"), (F.sum(F.expr(above) - F.col("rides") * F.col(value)) / (F.sum("rides") + AVERAGE_RIDES)).alias("value"))

    start = pairs.groupBy("jockey").agg(F.sum("rides").alias("rides"), F.sum("above").alias("above")).withColumn("skill", F.lit(0.0))
    by_horse = pairs.drop("above").join(horse_values(start, "skill"), "horse_id").groupBy("jockey").agg(
        F.sum(F.col("rides") * F.col("value")).alias("owed"),
        (AVERAGE_RIDES + F.sum(F.col("rides") * AVERAGE_RIDES / (F.col("mounts") + AVERAGE_RIDES))).alias("margin"))
    own, rest, way = F.col("rides") + AVERAGE_RIDES, F.col("rest"), F.col("way")
    work = start.join(by_horse, "jockey").withColumn("rest", F.col("above") - F.col("owed")).withColumn("way", rest / own).drop("owed")
    for step in range(most_passes):
        pulled = pairs.drop("above").join(horse_values(work, "way", "0"), "horse_id").groupBy("jockey").agg(
            F.sum(F.col("rides") * F.col("value")).alias("pull"))
        work = stored(work.join(pulled, "jockey").withColumn("bend", own * way + F.col("pull")).drop("pull"), f"pass={step}")
        bend = F.col("bend")
        error, left, along, across, bent = work.agg(
            F.max(F.abs(rest) / F.col("margin")), F.sum(rest ** 2 / own), F.sum(way * bend), F.sum(rest * bend / own), F.sum(bend ** 2 / own)).first()
        if error is None or error <= within:
            return (work.select("jockey", "rides", (0.5 + F.col("above") / F.col("rides")).alias("mean_share"), (0.5 + F.col("skill")).alias("skill")),
                    horse_values(work, "skill").select("horse_id", F.col("mounts").alias("rides"), "value"))
        length = left / along
        after = left - 2 * length * across + length ** 2 * bent
        work = work.withColumns({"skill": F.col("skill") + length * way, "rest": rest - length * bend}).withColumn(
            "way", rest / own + after / left * way).drop("bend")
    raise RuntimeError(f"skills are not within {within} after {most_passes} passes")

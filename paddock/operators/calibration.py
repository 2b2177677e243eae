"""Saved scores against what earlier race days and the betting odds say."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import local_day

#: Chance of a runner without a saved score.
UNSCORED = 0.1
LOWEST = 0.001


def newest_scores(outputs: DataFrame) -> DataFrame:
    """The latest model row of each runner number of a race; of equally late ones, that of the smallest horse_id."""
    newest = F.max_by(F.struct("horse_id", "scored_at", "pred_model_3"), F.struct("scored_at", -F.col("horse_id")))
    return outputs.groupBy("race_id", "umaban").agg(newest.alias("row")).select("race_id", "umaban", "row.*")


def calibrate(scored: DataFrame, folder: str) -> DataFrame:
    """Each score's chance by the rising curve that fits all strictly earlier race days best; NULL on the first day.

    ``scored`` has race_id, umaban, race_day, p and target, and is read once for each race day, as later days need other
    curves. The days' rows are written under ``folder``, and so is the curve of all days, as ``curve``.
    """
    spark, path = scored.sparkSession, f"{folder}/calibrated"
    curve = IsotonicRegression(featuresCol="p", labelCol="target", predictionCol="calibrated")
    rows, model = scored.select("race_id", "umaban", "race_day", "p", F.col("target").cast("double").alias("target")), None
    columns = ["race_id", "umaban", "race_day", "p", "calibrated"]
    unknown = rows.withColumn("calibrated", F.lit(None).cast("double")).select(*columns)
    unknown.limit(0).write.parquet(path)
    for (day,) in rows.select("race_day").distinct().orderBy("race_day").collect():
        today = F.col("race_day") == F.lit(day)
        (model.transform(rows.where(today)).select(*columns) if model else unknown.where(today)).write.mode("append").parquet(path)
        model = curve.fit(rows.where(F.col("race_day") <= F.lit(day)))
    if model:
        model.save(f"{folder}/curve")
    return spark.read.schema(unknown.schema).parquet(path)


def winners_and_rivals(outputs: DataFrame, result: DataFrame) -> DataFrame:
    """One row for each scored race with one winner: race_day and, for every runner, its log score and log odds chance less the winner's.

    Runners need finite odds above 0. Races that store one number in differing versions are left out.
    """
    p = F.coalesce(F.nanvl(F.get("pred_model_3", F.lit(0)), F.lit(None).cast("double")), F.lit(UNSCORED))
    model = F.log(F.greatest(F.least(p, F.lit(1 - LOWEST)), F.lit(LOWEST)))
    days = outputs.groupBy("race_id").agg(local_day(F.max("scored_at")).alias("race_day"))
    runners = result.where((F.col("odds") > 0) & (F.col("odds") < float("inf"))).select("race_id", "umaban", "odds", "tyaku").dropDuplicates()
    runner = F.struct(model.alias("model"), (-F.log("odds")).alias("odds"))
    won = F.col("tyaku") == 1
    fields = runners.join(days, "race_id").join(newest_scores(outputs), ["race_id", "umaban"], "left").groupBy("race_id", "race_day").agg(
        F.collect_list(runner).alias("field"), F.size(F.collect_set("umaban")).alias("numbers"), F.count_if(won).alias("winners"), F.max(F.when(won, runner)).alias("winner"))
    rivals = F.transform("field", lambda r: F.struct((r["model"] - F.col("winner.model")).alias("model"), (r["odds"] - F.col("winner.odds")).alias("odds")))
    return fields.where((F.size("field") == F.col("numbers")) & (F.col("winners") == 1)).select("race_id", "race_day", rivals.alias("rivals"))


def _with_sums(races: DataFrame) -> DataFrame:
    """Adds ``total``, one over the winner's chance under the weights in the row, and means over the chances of all runners."""
    parts = F.transform("rivals", lambda r: F.struct(
        F.exp(F.col("model_weight") * r["model"] + F.col("odds_weight") * r["odds"]).alias("part"), r["model"].alias("m"), r["odds"].alias("o")))

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda done, r: done + r["part"] * value(r))

    sums = {"m": lambda r: r["m"], "o": lambda r: r["o"], "mm": lambda r: r["m"] * r["m"], "mo": lambda r: r["m"] * r["o"], "oo": lambda r: r["o"] * r["o"]}
    return races.withColumn("parts", parts).withColumn("total", total(lambda r: F.lit(1.0))).withColumns(
        {name: total(value) / F.col("total") for name, value in sums.items()}).drop("parts")


def weigh_against_odds(races: DataFrame, within: float = 1e-6, most_passes: int = 200) -> DataFrame:
    """For each race day the weights of score and odds that predicted earlier winners best, and both log losses of the day.

    ``races`` is the stored result of ``winners_and_rivals``. A pass over it serves all days at once: a race meets the two
    weights of each later day, so a pass grows with races times days. Steps are shortened by how fast the curvature can
    change, which makes them converge from anywhere. The penalty curves by 1 in every direction, so no weight is
    further off than the slope that is left.
    """
    spark = races.sparkSession
    days = {day: (0.0, 1.0) for (day,) in races.select("race_day").distinct().collect()}
    schema = "day date, model_weight double, odds_weight double"
    furthest = F.array_max(F.transform("rivals", lambda r: F.sqrt(r["model"] ** 2 + r["odds"] ** 2)))
    reach = 2 * (races.agg(F.max(furthest)).first()[0] or 0.0)
    open_days = dict(days)
    for _ in range(most_passes):
        weights = F.broadcast(spark.createDataFrame([(day, *at) for day, at in open_days.items()], schema))
        sums = _with_sums(races.join(weights, F.col("race_day") < F.col("day"))).groupBy("day").agg(
            F.sum("m"), F.sum("o"), F.sum(F.expr("mm - m * m")), F.sum(F.expr("mo - m * o")), F.sum(F.expr("oo - o * o"))).collect()
        open_days = {}
        for day, m, o, mm, mo, oo in sums:
            a, b = days[day]
            slope_a, slope_b, mm, oo = -m - a, -o - (b - 1), mm + 1, oo + 1
            if math.hypot(slope_a, slope_b) > within:
                area = mm * oo - mo * mo
                step_a, step_b = (oo * slope_a - mo * slope_b) / area, (mm * slope_b - mo * slope_a) / area
                bend = reach * math.hypot(step_a, step_b)
                part = math.log1p(bend) / bend if bend else 1.0
                days[day] = open_days[day] = (a + part * step_a, b + part * step_b)
        if not open_days:
            break
    else:
        raise RuntimeError(f"weights are not within {within} after {most_passes} passes")
    found = spark.createDataFrame([(day, *at) for day, at in days.items()], schema.replace("day", "race_day", 1))
    plain = _with_sums(races.withColumns({"model_weight": F.lit(0.0), "odds_weight": F.lit(1.0)})).select("race_id", "race_day", "rivals", F.log("total").alias("odds_loss"))
    return _with_sums(plain.join(F.broadcast(found), "race_day")).groupBy("race_day").agg(
        F.count("*").alias("races"), F.first("model_weight").alias("model_weight"), F.first("odds_weight").alias("odds_weight"),
        F.avg(F.log("total")).alias("log_loss"), F.avg("odds_loss").alias("odds_log_loss"))

"""Race-day scoring jobs: model vectors, composite scores, picks and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import picks
from ..session import new_run_dir, read_table


def _inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, table_dir, "model_outputs"), read_table(spark, table_dir, "card_snapshots")


def align_model_outputs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every carded runner of a scored race with four model vectors."""
    return picks.align_model_outputs(*_inputs(spark, table_dir))


_ROSTER_SQL = """
WITH snaps AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, snapshot_at) AS rn FROM card_snapshots) WHERE rn = 1),
s2 AS (SELECT *, to_timestamp(epoch(race_day::TIMESTAMP) + CAST(split_part(trim(start_time), ':', 1) AS INT) * 3600
    + CAST(split_part(trim(start_time), ':', 2) AS INT) * 60 - 32400) AS start_at FROM snaps
  WHERE race_id IN (SELECT race_id FROM model_outputs)),
ro AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY race_id
  ORDER BY coalesce(snapshot_at < start_at, false) DESC, snapshot_at DESC) AS rn FROM s2) WHERE rn = 1),
rr AS (SELECT race_id, race_day, r.umaban, r.horse_id, r.horse_name FROM (SELECT race_id, race_day, unnest(runners) AS r FROM ro)),
mo AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY race_id, umaban ORDER BY scored_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_outputs)) WHERE rn = 1),
al AS (SELECT rr.race_id, rr.umaban, rr.horse_id,
  coalesce(mo.pred_model_1, [0.0, 0.0, 0.0, 0.005, 0.995]) AS m1, coalesce(mo.pred_model_2, [0.0, 0.0, 0.0, 0.005, 0.995]) AS m2,
  coalesce(mo.pred_model_3, [0.1]) AS m3, mo.pred_model_4 AS stacked
  FROM rr LEFT JOIN mo ON rr.race_id = mo.race_id AND rr.umaban = mo.umaban)
"""

ALIGN_MODEL_OUTPUTS_SQL = _ROSTER_SQL + "SELECT * FROM al"


def composite_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seven composite scores for every carded runner of a scored race."""
    return picks.composite_scores(*_inputs(spark, table_dir))


COMPOSITE_SCORES_SQL = _ROSTER_SQL + """
SELECT race_id, umaban, horse_id,
  CASE WHEN stacked IS NOT NULL THEN 1.5 * stacked[1] + m1[1] + m1[2] + m2[1] + m2[2] + m3[1] END AS result1,
  CASE WHEN stacked IS NOT NULL THEN 1.5 * stacked[2] + m1[1] + m1[2] + m1[3] + m2[1] + m2[2] + m2[3] + m3[1] END AS result2,
  CASE WHEN stacked IS NOT NULL THEN stacked[1] + stacked[2] END AS result3,
  CASE WHEN stacked IS NOT NULL THEN (m1[4] + m1[5] + stacked[3]) / 3 END AS result4,
  CASE WHEN stacked IS NOT NULL THEN (m2[4] + m2[5] + stacked[3]) / 3 END AS result5,
  CASE WHEN stacked IS NOT NULL THEN ((1 - m3[1]) + stacked[3]) / 2 END AS result6,
  CASE WHEN stacked IS NOT NULL THEN m1[4] + m1[5] + m2[4] + m2[5] + (1 - m3[1]) + stacked[3] END AS result7
FROM al
"""


def select_picks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seven distinct picks per scored race."""
    return picks.select_picks(*_inputs(spark, table_dir))


def race_roster(spark: SparkSession, table_dir: str) -> DataFrame:
    """Header and sorted runners of each scored race."""
    out, snaps = _inputs(spark, table_dir)
    return picks.race_roster(snaps, out)


RACE_ROSTER_SQL = _ROSTER_SQL + """
SELECT race_id, race_day, race_num, race_name, place,
  list_sort(list_distinct(list_transform(runners, lambda r: {'umaban': r.umaban, 'horse_id': r.horse_id,
    'horse_name': r.horse_name}))) AS runners
FROM ro
"""


def pick_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published pick text of each scored race."""
    return picks.pick_messages(*_inputs(spark, table_dir))


def quinella_tickets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quinella tickets of each race's picks."""
    return picks.quinella_tickets(*_inputs(spark, table_dir))


def trio_tickets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trio tickets of each race's picks."""
    return picks.trio_tickets(*_inputs(spark, table_dir))


def scored_picks(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Picks with race day, roster header and the pick message."""
    j = picks.picks_with_roster(outputs, snaps)
    msg = picks.pick_message(F.col("race_day"), F.col("place"), F.col("race_num"), F.col("race_name"),
                             [F.col(c) for c in picks.PICK_COLUMNS], F.col("runners"))
    return j.select("race_id", "race_day", *picks.PICK_COLUMNS, msg.alias("message"))


def score_and_pick_races(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores, seven picks and the message per race, stored as the day's outputs.

    Writes per-runner scores (``horse_predict``), picks partitioned by race
    day (``race_predict``) and one outgoing message per race under
    ``out_dir`` (a fresh run folder when not given).
    """
    outputs, snaps = _inputs(spark, table_dir)
    out = out_dir or new_run_dir(spark, "scoring")
    scores = picks.with_composite_scores(picks.align_model_outputs(outputs, snaps))
    scores.select("race_id", "horse_id", F.col("m1").alias("pred_model_1"), F.col("m2").alias("pred_model_2"),
                  F.col("m3").alias("pred_model_3"), F.col("stacked").alias("pred_model_4"),
                  *[f"result{i}" for i in range(1, 8)]).write.mode("overwrite").parquet(f"{out}/horse_predict")
    sp = scored_picks(outputs, snaps)
    store_day_picks(sp.select("race_id", *picks.PICK_COLUMNS, "race_day"), f"{out}/race_predict")
    sp.select("race_id", "message").write.mode("overwrite").parquet(f"{out}/messages")
    picks_back = spark.read.parquet(f"{out}/race_predict")
    msgs = spark.read.parquet(f"{out}/messages")
    return picks_back.join(msgs, "race_id").select("race_id", "race_day", *picks.PICK_COLUMNS, "message")


def store_day_picks(picks_df: DataFrame, path: str) -> None:
    """Store picks under ``race_day=<day>`` partitions, replacing only those days.

    Dynamic partition overwrite rewrites just the days present in
    ``picks_df``, so appending another day keeps earlier days and storing
    the same day twice does not duplicate rows.
    """
    (picks_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("race_day").parquet(path))


def read_day_picks(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Picks of one race day; the filter prunes to that day's partition."""
    return spark.read.parquet(path).filter(F.col("race_day") == F.lit(day).cast("date"))


def day_partitioned_picks(spark: SparkSession, table_dir: str, day: str = "2020-05-09",
                          out_dir: str | None = None) -> DataFrame:
    """Store picks by race day and read back one day's picks."""
    outputs, snaps = _inputs(spark, table_dir)
    path = (out_dir or new_run_dir(spark, "race_predict")) + "/race_predict"
    sp = scored_picks(outputs, snaps).select("race_id", *picks.PICK_COLUMNS, "race_day")
    store_day_picks(sp, path)
    return read_day_picks(spark, path, day).select("race_id", "race_day", *picks.PICK_COLUMNS)

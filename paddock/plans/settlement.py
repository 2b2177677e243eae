"""Settlement jobs: payout arrays, settled bets and hit-and-return reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import odds, picks, settlement
from ..session import new_run_dir, read_table
from .scoring import read_day_picks, scored_picks, store_day_picks


def extract_settlement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per race: flat winner and payout arrays of the seven bet types."""
    return settlement.settlement_arrays(read_table(spark, table_dir, "race_pay"))


_ARR_SQL = """
p AS (SELECT DISTINCT * FROM race_pay),
l AS (SELECT race_id, indicator, list_filter([horse_1, horse_2, horse_3], lambda x: x IS NOT NULL) AS h, pay,
  row_number() OVER (PARTITION BY race_id, indicator ORDER BY horse_1 NULLS LAST, horse_2 NULLS LAST,
    horse_3 NULLS LAST, pay) AS k FROM p),
a AS (SELECT race_id, {aggs} FROM p LEFT JOIN l USING (race_id) GROUP BY race_id)
"""

_BETS = list(settlement.BET_GROUP_SIZES)

EXTRACT_SETTLEMENT_SQL = "WITH " + _ARR_SQL.format(aggs=", ".join(
    f"coalesce(flatten(list(h ORDER BY k) FILTER (WHERE indicator = '{b}')), []) AS {b}_u, "
    f"coalesce(list(pay ORDER BY k) FILTER (WHERE indicator = '{b}'), []) AS {b}_p" for b in _BETS)).replace(
    "FROM p LEFT JOIN l USING (race_id)", "FROM (SELECT DISTINCT race_id FROM p) LEFT JOIN l USING (race_id)") + \
    "SELECT race_id, " + ", ".join(f"{b}_u, {b}_p" for b in _BETS) + " FROM a"


def unnest_payouts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Settlement arrays of complete payout lines cut back into one row per winning combination."""
    return settlement.unnest_payouts(settlement.settlement_arrays(settlement.complete_lines(read_table(spark, table_dir, "race_pay"))))


UNNEST_PAYOUTS_SQL = "SELECT DISTINCT race_id, indicator, horse_1, horse_2, horse_3, pay FROM race_pay WHERE " + " OR ".join(
    f"(indicator = '{b}' AND " + " AND ".join(
        [f"horse_{i} IS NOT NULL" for i in range(1, g + 1)] + [f"horse_{i} IS NULL" for i in range(g + 1, 4)]) + ")"
    for b, g in settlement.BET_GROUP_SIZES.items())


def _inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model rows, card snapshots and the payouts of races with model rows."""
    outputs, snaps, pay = (read_table(spark, table_dir, n) for n in ("model_outputs", "card_snapshots", "race_pay"))
    return outputs, snaps, settlement.payouts_of(outputs, pay)


def settled_races(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every picked race with payout rows, all bets settled."""
    outputs, snaps, pay = _inputs(spark, table_dir)
    sp = scored_picks(outputs, snaps).drop("message")
    return settlement.settle(sp, pay)


def join_picks_payouts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Picks with the fourteen payout arrays; one settled-race file per day."""
    outputs, snaps, pay = _inputs(spark, table_dir)
    sp = scored_picks(outputs, snaps).drop("message")
    j = sp.join(settlement.settlement_arrays(pay), "race_id").select(
        "race_id", "race_day", *picks.PICK_COLUMNS, *settlement.SETTLEMENT_COLUMNS)
    path = (out_dir or new_run_dir(spark, "settled")) + "/settled"
    j.repartition("race_day").write.mode("overwrite").partitionBy("race_day").json(path)
    return j


def settle_win(spark: SparkSession, table_dir: str) -> DataFrame:
    """Win bet on each race's first pick."""
    return settled_races(spark, table_dir).select("race_id", "no1", "win_hit", "win_return")


def top2_hit_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each of the first three picks is in a winning quinella."""
    return settled_races(spark, table_dir).select("race_id", "ren1", "ren2", "ren3")


def settle_quinella(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quinella tickets, stake and payout per settled race."""
    s = settled_races(spark, table_dir)
    return s.select("race_id", F.col("q_tickets").alias("tickets"), (F.col("q_tickets") * 100).alias("stake"),
                    F.col("q_payout").alias("payout"))


def settle_trio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trio tickets, stake and payout per settled race."""
    s = settled_races(spark, table_dir)
    return s.select("race_id", F.col("t_tickets").alias("tickets"), (F.col("t_tickets") * 100).alias("stake"),
                    F.col("t_payout").alias("payout"))


def performance_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hit and return rates per venue."""
    outputs, snaps, pay = _inputs(spark, table_dir)
    sp = scored_picks(outputs, snaps).drop("message")
    roster = picks.race_roster(snaps, outputs).select("race_id", "place")
    s = settlement.settle(sp, pay).join(roster, "race_id")
    return settlement.report(s, ["place"]).select("place", *settlement.REPORT_COLUMNS)


def daily_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hit and return rates per race day."""
    return settlement.report(settled_races(spark, table_dir), ["race_day"]).select(
        "race_day", *settlement.REPORT_COLUMNS)


def settle_daily_picks(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily report job: store picks by day, settle each day and report.

    For every race day the stored picks of that day are read back (one
    partition), settled against the payouts, written as the day's settled
    file and summarised in the day's report row and message.
    """
    outputs, snaps, pay = _inputs(spark, table_dir)
    out = out_dir or new_run_dir(spark, "daily_report")
    store_day_picks(scored_picks(outputs, snaps).drop("message"), f"{out}/race_predict")
    stored = spark.read.parquet(f"{out}/race_predict")
    settled = settlement.settle(stored, pay)
    (settled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("race_day").parquet(f"{out}/settled"))
    rep = settlement.report(spark.read.parquet(f"{out}/settled"), ["race_day"])
    rates = {c: F.col(c) for c in settlement.REPORT_COLUMNS}
    rep = rep.withColumn("message", settlement.report_message(F.col("race_day"), F.col("races"), rates))
    rep.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").select("race_day", *settlement.REPORT_COLUMNS)


def report_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published summary text of each day's report."""
    rep = daily_report(spark, table_dir)
    rates = {c: F.col(c) for c in settlement.REPORT_COLUMNS}
    return rep.select("race_day", settlement.report_message(F.col("race_day"), F.col("races"), rates).alias("message"))


def compare_bet_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each bet type returns when stakes follow the chances that the win odds imply."""
    return odds.compare_bet_types(read_table(spark, table_dir, "race_result"), read_table(spark, table_dir, "race_pay"))


COMPARE_BET_TYPES_SQL = """
WITH o AS (SELECT DISTINCT race_id, umaban, 1 / odds AS w FROM race_result WHERE odds > 0 AND isfinite(odds)),
r AS (SELECT race_id, sum(w) AS t FROM o GROUP BY race_id HAVING count(*) = count(DISTINCT umaban)),
p AS (SELECT DISTINCT race_id, indicator, horse_1, horse_2, horse_3, pay FROM race_pay),
k AS (SELECT p.*, r.t, a.w AS a, b.w AS b, c.w AS c FROM p JOIN r USING (race_id)
  LEFT JOIN o a ON a.race_id = p.race_id AND a.umaban = horse_1 LEFT JOIN o b ON b.race_id = p.race_id AND b.umaban = horse_2 AND horse_2 <> horse_1
  LEFT JOIN o c ON c.race_id = p.race_id AND c.umaban = horse_3 AND horse_3 <> horse_1 AND horse_3 <> horse_2),
q AS (SELECT race_id, indicator, pay, CASE indicator WHEN 'tan' THEN a / t WHEN 'umatan' THEN a * b / t / (t - a)
  WHEN 'umaren' THEN a * b / t * (1 / (t - a) + 1 / (t - b)) WHEN 'sanrentan' THEN a * b * c / t / (t - a) / (t - a - b)
  WHEN 'sanrenfuku' THEN a * b * c / t * ((1 / (t - a) + 1 / (t - b)) / (t - a - b) + (1 / (t - a) + 1 / (t - c)) / (t - a - c)
    + (1 / (t - b) + 1 / (t - c)) / (t - b - c)) END AS chance
  FROM k WHERE indicator IN ('tan', 'umatan', 'umaren', 'sanrentan', 'sanrenfuku')),
g AS (SELECT race_id, indicator, sum(pay * chance) AS back FROM q GROUP BY ALL HAVING count(*) = count(chance))
SELECT indicator, count(*) AS races, avg(back) AS return_rate, stddev_samp(back) / sqrt(count(*)) AS std_error FROM g GROUP BY indicator
"""


__all__ = ["read_day_picks"]

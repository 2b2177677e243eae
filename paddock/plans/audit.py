"""Audit of the stored races: before training, and against the pages that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corrections
from ..operators.races import distinct_results
from ..session import new_run_dir, read_table
from ..sources import pages
from .ingest import parsed_latest_pages, staged

TABLES = ["race_info", "race_result", "race_pay"]


def race_problems(info: DataFrame, result: DataFrame, pay: DataFrame) -> DataFrame:
    """One row for each race and check that it fails: race_id, problem.

    - ``no_info``, ``no_result``, ``no_pay``: the race has no row in a table that the others name it in.
    - ``info_conflict``: its header is stored in differing versions.
    - ``runner_conflict``: a runner number or a horse stands in more than one of its differing runner rows.
    - ``field_size``: no stored field size equals its number of runners.
    - ``winner``: the runners that win bets were paid for are not those that came first.

    Repeated rows count once. Each table is reduced to one row a race before the three are compared.
    """
    headers = info.dropDuplicates().groupBy("race_id").agg(F.count("*").alias("versions"), F.collect_set("horse_count").alias("sizes"))
    runners = distinct_results(result).groupBy("race_id").agg(
        F.count("*").alias("rows"), F.size(F.collect_set("umaban")).alias("numbers"), F.size(F.collect_set("horse_id")).alias("horses"),
        F.sort_array(F.collect_set(F.when(F.col("tyaku") == 1, F.col("umaban")))).alias("first"))
    paid = pay.groupBy("race_id").agg(F.sort_array(F.collect_set(F.when(F.col("indicator") == "tan", F.col("horse_1")))).alias("paid"))
    races = headers.join(runners, "race_id", "full").join(paid, "race_id", "full")
    lacks = {"no_info": "versions", "no_result": "rows", "no_pay": "paid"}
    fails = {name: F.col(column).isNull() for name, column in lacks.items()} | {
        "info_conflict": F.col("versions") > 1,
        "runner_conflict": (F.col("rows") > F.col("numbers")) | (F.col("rows") > F.col("horses")),
        "field_size": ~F.array_contains("sizes", F.col("numbers").cast("bigint")),
        "winner": F.col("first") != F.col("paid")}
    problems = F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in fails.items())))
    return races.select("race_id", F.explode(problems).alias("problem"))


def audit_race_tables(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every race that fails a check, and write the three tables without these races under ``clean``."""
    run = out_dir or new_run_dir(spark, "race_audit")
    tables = {name: read_table(spark, table_dir, name) for name in TABLES}
    race_problems(*tables.values()).write.mode("overwrite").parquet(f"{run}/problems")
    problems = spark.read.parquet(f"{run}/problems")
    for name, rows in tables.items():
        rows.join(problems, "race_id", "left_anti").select(*rows.columns).write.mode("overwrite").parquet(f"{run}/clean/{name}")
    return problems


AUDIT_RACE_TABLES_SQL = """
WITH i AS (SELECT DISTINCT * FROM race_info), r AS (SELECT DISTINCT * FROM race_result), p AS (SELECT DISTINCT * FROM race_pay),
ids AS (SELECT race_id FROM i UNION SELECT race_id FROM r UNION SELECT race_id FROM p)
SELECT race_id, 'no_info' AS problem FROM ids WHERE race_id NOT IN (SELECT race_id FROM i)
UNION ALL SELECT race_id, 'no_result' FROM ids WHERE race_id NOT IN (SELECT race_id FROM r)
UNION ALL SELECT race_id, 'no_pay' FROM ids WHERE race_id NOT IN (SELECT race_id FROM p)
UNION ALL SELECT race_id, 'info_conflict' FROM i GROUP BY race_id HAVING count(*) > 1
UNION ALL SELECT DISTINCT race_id, 'runner_conflict' FROM (
  SELECT race_id FROM r GROUP BY race_id, umaban HAVING count(*) > 1
  UNION ALL SELECT race_id FROM r GROUP BY race_id, horse_id HAVING count(*) > 1)
UNION ALL SELECT race_id, 'field_size' FROM (SELECT race_id, count(DISTINCT umaban) AS n FROM r GROUP BY race_id) f
  WHERE race_id IN (SELECT race_id FROM i) AND NOT EXISTS (SELECT 1 FROM i WHERE i.race_id = f.race_id AND i.horse_count = f.n)
UNION ALL SELECT DISTINCT race_id, 'winner' FROM (
  SELECT race_id, coalesce(a.n, b.n) AS n FROM
    (SELECT DISTINCT race_id, umaban AS n FROM r WHERE tyaku = 1) a FULL JOIN
    (SELECT DISTINCT race_id, horse_1 AS n FROM p WHERE indicator = 'tan') b USING (race_id, n) WHERE a.n IS NULL OR b.n IS NULL)
  WHERE race_id IN (SELECT race_id FROM r) AND race_id IN (SELECT race_id FROM p)
"""


def verify_stored_races(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many runners and payouts of each stored race differ from its newest saved page.

    The differing values are written under ``runners``, with their stored and page versions, and under ``payouts``.
    """
    run = out_dir or new_run_dir(spark, "race_corrections")
    parsed = staged(pages.accepted_national(parsed_latest_pages(spark, table_dir)), f"{run}/parsed")
    stored, page = read_table(spark, table_dir, "race_result"), pages.race_result_rows(parsed)
    runners = staged(corrections.runner_versions(stored, page), f"{run}/compared")
    payouts = staged(corrections.payout_versions(read_table(spark, table_dir, "race_pay"), pages.pay_lines(parsed)), f"{run}/compared")
    races = staged(corrections.race_differences(runners, payouts), f"{run}/races")
    corrections.differing_values(runners.join(races, "race_id", "left_semi"), stored, page).write.parquet(f"{run}/runners")
    payouts.join(races, "race_id", "left_semi").write.parquet(f"{run}/payouts")
    return races

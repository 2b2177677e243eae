"""Watching the model's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift
from ..session import read_table


def input_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each model input has moved, month by month, from all earlier months."""
    return drift.input_drift(read_table(spark, table_dir, "race_result"), read_table(spark, table_dir, "race_info"))


INPUT_DRIFT_SQL = """
WITH h AS (SELECT * FROM race_info QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY condition NULLS LAST, race_num NULLS LAST,
    race_name NULLS LAST, race_date NULLS LAST, race_rank1 NULLS LAST, race_rank2 NULLS LAST, distance NULLS LAST, kind NULLS LAST,
    place NULLS LAST, horse_count NULLS LAST) = 1),
s AS (SELECT r.*, h.* EXCLUDE (race_id), date_trunc('month', race_date)::DATE AS month FROM (SELECT DISTINCT * FROM race_result) r JOIN h USING (race_id)),
v AS (""" + " UNION ALL ".join(
    [f"SELECT month, '{c}' AS input, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS x, NULL::VARCHAR AS t FROM s" for c in drift.NUMBERS]
    + [f"SELECT month, '{c}', NULL, {c} FROM s" for c in drift.TEXTS]) + """),
m AS (SELECT DISTINCT input, month FROM v),
b AS (SELECT m.input, m.month, v.month = m.month AS now, x, t FROM m JOIN v ON v.input = m.input AND v.month <= m.month),
n AS (SELECT input, month, count(*) FILTER (now) AS starts, count(*) FILTER (NOT now) AS earlier, count(coalesce(x::VARCHAR, t)) FILTER (now) AS a,
  count(coalesce(x::VARCHAR, t)) FILTER (NOT now) AS e FROM b GROUP BY ALL),
c AS (SELECT input, month, x, t, count(*) FILTER (now) AS k, count(*) FILTER (NOT now) AS l FROM b WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
d AS (SELECT input, month, t, k, l, sum(k) OVER w AS kk, sum(l) OVER w AS ll FROM c WINDOW w AS (PARTITION BY input, month ORDER BY x)),
f AS (SELECT input, month, CASE WHEN any_value(t) IS NULL THEN max(abs(kk / a - ll / e)) ELSE sum(abs(k / a - l / e)) / 2 END AS drift
  FROM d JOIN n USING (input, month) WHERE a > 0 AND e > 0 GROUP BY ALL)
SELECT month, input, starts, 1 - a / starts AS null_share, 1 - e / earlier AS earlier_null_share, drift FROM n LEFT JOIN f USING (input, month) WHERE earlier > 0
"""

"""Evaluation and sampling jobs over the stored tables.

Metrics read the saved top-three probabilities (``pred_model_3``) of the
scored runners and compare them with actual finishes; sampling jobs build
the reproducible splits, folds and encodings the training jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calibration, metrics, sampling
from ..operators.history import dated_starts
from ..operators.races import RESULT_COLUMNS, starts
from ..session import new_run_dir, read_table
from .ingest import staged


def _scored(spark: SparkSession, table_dir: str) -> DataFrame:
    return metrics.scored_rows(read_table(spark, table_dir, "model_outputs"),
                               read_table(spark, table_dir, "race_result"))


def log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean binary cross-entropy per race day."""
    return metrics.log_loss(_scored(spark, table_dir), ["race_day"])


_SCORED_SQL = """
WITH mo AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY race_id, umaban
    ORDER BY scored_at DESC) AS rn FROM (SELECT DISTINCT * FROM model_outputs)) WHERE rn = 1),
r AS (SELECT race_id, umaban, CASE WHEN min(tyaku) <= 3 THEN 1 ELSE 0 END AS target
  FROM (SELECT DISTINCT * FROM race_result) GROUP BY race_id, umaban HAVING count(*) = 1),
s AS (SELECT mo.race_id, mo.umaban, mo.pred_model_3[1] AS p, r.target,
  CAST(mo.scored_at AT TIME ZONE 'Asia/Tokyo' AS DATE) AS race_day
  FROM mo JOIN r ON mo.race_id = r.race_id AND mo.umaban = r.umaban
  WHERE mo.pred_model_3 IS NOT NULL AND mo.pred_model_3[1] IS NOT NULL)
"""

LOG_LOSS_SQL = _SCORED_SQL + """
SELECT race_day, count(*) AS rows, sum(target)::BIGINT AS positives,
  avg(-(target * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - target) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))))
    AS log_loss
FROM s GROUP BY race_day
"""


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score."""
    return metrics.roc_curve(_scored(spark, table_dir))


ROC_CURVE_SQL = _SCORED_SQL + """,
t AS (SELECT sum(target) AS P, sum(1 - target) AS N FROM s)
SELECT d.p AS threshold,
  (SELECT sum(1 - target) FROM s WHERE s.p >= d.p) / nullif(t.N, 0)::DOUBLE AS fpr,
  (SELECT sum(target) FROM s WHERE s.p >= d.p) / nullif(t.P, 0)::DOUBLE AS tpr
FROM (SELECT DISTINCT p FROM s) d, t
"""


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Area under the ROC curve per race day, ties counting half."""
    return metrics.roc_auc(_scored(spark, table_dir), ["race_day"])


ROC_AUC_SQL = _SCORED_SQL + """
SELECT race_day, CASE WHEN sum(target) > 0 AND sum(1 - target) > 0 THEN
  (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) FROM s a, s b
   WHERE a.race_day = g.race_day AND b.race_day = g.race_day AND a.target = 1 AND b.target = 0)
  / (sum(target) * sum(1 - target)) END AS auc
FROM s g GROUP BY race_day
"""


def accuracy_f1(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy and positive-class F1 per race day."""
    return metrics.accuracy_f1(_scored(spark, table_dir), ["race_day"], threshold)


ACCURACY_F1_SQL = _SCORED_SQL + """
SELECT race_day, avg(CASE WHEN (p > 0.5)::INT = target THEN 1.0 ELSE 0.0 END) AS accuracy,
  2.0 * sum(CASE WHEN p > 0.5 AND target = 1 THEN 1 ELSE 0 END) / nullif(2 * sum(CASE WHEN p > 0.5 AND target = 1 THEN 1 ELSE 0 END)
   + sum(CASE WHEN p > 0.5 AND target = 0 THEN 1 ELSE 0 END) + sum(CASE WHEN p <= 0.5 AND target = 1 THEN 1 ELSE 0 END), 0) AS f1
FROM s GROUP BY race_day
"""

_ALL_COLS = ", ".join(RESULT_COLUMNS)
_ORDER_ALL = ", ".join(f"{c} NULLS FIRST" for c in RESULT_COLUMNS)


def assign_folds(spark: SparkSession, table_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """k shuffled folds of near-equal size."""
    rows = sampling.labelled(read_table(spark, table_dir, "race_result"))
    out = sampling.assign_folds_df(rows, k, seed, tie_cols=RESULT_COLUMNS)
    return out.select("race_id", "umaban", "horse_id", "fold")


ASSIGN_FOLDS_SQL = f"""
SELECT race_id, umaban, horse_id, CAST((row_number() OVER (ORDER BY md5('1|' || coalesce(race_id::VARCHAR, '') || '|'
  || coalesce(umaban::VARCHAR, '') || '|' || coalesce(horse_id::VARCHAR, '')), {_ORDER_ALL}) - 1) % 5 AS INT) AS fold
FROM (SELECT DISTINCT * FROM race_result)
"""


def stratified_split(spark: SparkSession, table_dir: str, test_share: float = 0.2, seed: int = 1) -> DataFrame:
    """Seeded 80/20 split that keeps each label's share."""
    rows = sampling.labelled(read_table(spark, table_dir, "race_result"))
    out = sampling.stratified_split_df(rows, test_share, seed, tie_cols=RESULT_COLUMNS)
    return out.select("race_id", "umaban", "horse_id", "target", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT *, CAST(CASE WHEN tyaku <= 3 THEN 1 ELSE 0 END AS INT) AS target FROM (SELECT DISTINCT * FROM race_result)),
p AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY md5('1|' || coalesce(race_id::VARCHAR, '') || '|'
  || coalesce(umaban::VARCHAR, '') || '|' || coalesce(horse_id::VARCHAR, '')), {_ORDER_ALL}) - 1 AS pos,
  count(*) OVER (PARTITION BY target) AS n FROM r)
SELECT race_id, umaban, horse_id, target, CASE WHEN pos < floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM p
"""


def rebalance_classes(spark: SparkSession, table_dir: str, seed: int = 1) -> DataFrame:
    """Top-three labels balanced by undersampling and redrawing."""
    rows = sampling.labelled(read_table(spark, table_dir, "race_result"))
    return sampling.rebalance(rows, 0.8, seed, tie_cols=RESULT_COLUMNS).select("race_id", "umaban", "horse_id", "target")


def one_hot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sparse one-hot rows of the categorical start columns."""
    s = starts(read_table(spark, table_dir, "race_result"), read_table(spark, table_dir, "race_info"))
    return sampling.one_hot_long(s)


ONE_HOT_SQL = """
WITH res AS (SELECT DISTINCT * FROM race_result),
hdr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY condition ASC NULLS LAST,
  race_num NULLS FIRST, race_name NULLS FIRST, race_date NULLS FIRST, race_rank1 NULLS FIRST, race_rank2 NULLS FIRST,
  distance NULLS FIRST, kind NULLS FIRST, place NULLS FIRST, horse_count NULLS FIRST, lap_time NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM race_info)) WHERE rn = 1),
s AS (SELECT res.race_id, umaban, horse_id, horse_sex, place, kind, condition, race_rank1, race_rank2
  FROM res JOIN hdr USING (race_id)),
l AS (UNPIVOT s ON horse_sex, place, kind, condition, race_rank1, race_rank2 INTO NAME "column" VALUE level),
f AS (SELECT "column", min(level) AS first FROM l GROUP BY "column")
SELECT race_id, umaban, horse_id, l."column", level FROM l JOIN f USING ("column") WHERE level <> f.first
"""


def standardize(spark: SparkSession, table_dir: str, fit_before: str = "2020-01-01") -> DataFrame:
    """z-scores of numeric start columns fitted on earlier starts only."""
    s = dated_starts(read_table(spark, table_dir, "race_result"), read_table(spark, table_dir, "race_info"),
                     gaps=False)
    fit = s.filter(F.col("race_date") < F.lit(fit_before).cast("date"))
    out = sampling.standardize_df(s, fit)
    return out.select("race_id", "umaban", "horse_id", *[f"z_{c}" for c in sampling.STANDARDIZE_COLUMNS])


STANDARDIZE_SQL = """
WITH rd AS (SELECT race_id, min(race_date) AS race_date FROM race_info GROUP BY race_id),
s AS (SELECT r.*, rd.race_date FROM (SELECT DISTINCT * FROM race_result) r JOIN rd USING (race_id)),
m AS (SELECT avg(kinryo) mk, stddev_pop(kinryo) sk, avg(horse_weight) mw, stddev_pop(horse_weight) sw,
  avg(dif_horse_weight) md, stddev_pop(dif_horse_weight) sd, avg(last3f) ml, stddev_pop(last3f) sl
  FROM s WHERE race_date < DATE '2020-01-01')
SELECT race_id, umaban, horse_id, (kinryo - mk) / nullif(sk, 0) AS z_kinryo, (horse_weight - mw) / nullif(sw, 0) AS z_horse_weight,
  (dif_horse_weight - md) / nullif(sd, 0) AS z_dif_horse_weight, (last3f - ml) / nullif(sl, 0) AS z_last3f
FROM s, m
"""


def calibrate_top3(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The saved top-three scores as chances that match earlier race days; the newest curve is saved for the next day."""
    run = out_dir or new_run_dir(spark, "calibration")
    newest = calibration.newest_scores(read_table(spark, table_dir, "model_outputs"))
    scored = metrics.scored_rows(newest, read_table(spark, table_dir, "race_result")).where(F.abs("p") < float("inf"))
    return calibration.calibrate(staged(scored, f"{run}/scored"), run).select("race_id", "umaban", "race_day", "p", "calibrated")


def model_against_odds(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the saved top-three score tells more about winners than the betting odds do, by race day."""
    run = out_dir or new_run_dir(spark, "model_against_odds")
    races = calibration.winners_and_rivals(read_table(spark, table_dir, "model_outputs"), read_table(spark, table_dir, "race_result"))
    return calibration.weigh_against_odds(staged(races, f"{run}/races"))

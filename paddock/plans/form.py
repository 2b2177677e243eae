"""Form jobs over the stored race tables: starts, history and features.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the tables (as views named after them); the test suite runs them in
DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, history, races
from ..session import new_run_dir, read_table


def _tables(spark: SparkSession, table_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, table_dir, n) for n in names]


# Shared SQL building blocks: distinct runners, one header per race, race dates.
RACE_BASE_SQL = """
res AS (SELECT DISTINCT * FROM race_result),
hdr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY condition ASC NULLS LAST,
      race_num NULLS FIRST, race_name NULLS FIRST, race_date NULLS FIRST, race_rank1 NULLS FIRST,
      race_rank2 NULLS FIRST, distance NULLS FIRST, kind NULLS FIRST, place NULLS FIRST,
      horse_count NULLS FIRST, lap_time NULLS FIRST, conner1 NULLS FIRST, conner2 NULLS FIRST,
      conner3 NULLS FIRST, conner4 NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM race_info)) WHERE rn = 1),
rd AS (SELECT race_id, min(race_date) AS race_date FROM race_info GROUP BY race_id)
"""


def last_two_starts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every runner's last two earlier starts with gap to the winner and rest days."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.last_two_starts(r, i)


LAST_TWO_STARTS_SQL = f"""
WITH {RACE_BASE_SQL},
g AS (SELECT *, round(time - min(time) OVER (PARTITION BY race_id), 2) AS dif_time FROM res),
s AS (SELECT g.*, rd.race_date FROM g JOIN rd USING (race_id)),
p AS (
  SELECT e.race_id AS pred_race_id, e.umaban AS pred_umaban, e.horse_id, e.race_date AS pred_race_date,
    row_number() OVER (PARTITION BY e.race_id, e.umaban, e.horse_id, e.tyaku, e.time, e.jockey
                       ORDER BY p.race_date DESC, p.race_id DESC, p.umaban) AS past_race_num,
    p.race_id AS past_race_id, p.race_date AS past_race_date, p.tyaku AS past_tyaku,
    p.dif_time AS past_dif_time, datediff('day', p.race_date, e.race_date) AS lotation
  FROM s e JOIN s p ON e.horse_id = p.horse_id AND p.race_date < e.race_date)
SELECT * FROM p WHERE past_race_num <= 2
"""


def join_result_info(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runner rows with their race's header: the starts table."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return races.join_result_info(r, i)


JOIN_RESULT_INFO_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT res.*, hdr.* EXCLUDE (race_id) FROM res LEFT JOIN hdr USING (race_id)
"""


def gap_to_winner(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each runner's time behind the race winner."""
    (r,) = _tables(spark, table_dir, "race_result")
    return history.gap_to_winner(r)


GAP_TO_WINNER_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, umaban, horse_id, time, round(time - min(time) OVER (PARTITION BY race_id), 2) AS dif_time
FROM res
"""


def neighbour_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each runner's gaps to the runners just ahead and just behind."""
    (r,) = _tables(spark, table_dir, "race_result")
    return history.neighbour_gaps(r)


NEIGHBOUR_GAPS_SQL = f"""
WITH {RACE_BASE_SQL},
t AS (SELECT *,
  round(time - lag(time) OVER w, 2) AS d1, round(lead(time) OVER w - time, 2) AS d2
  FROM res WHERE time IS NOT NULL WINDOW w AS (PARTITION BY race_id ORDER BY time, tyaku, umaban))
SELECT race_id, umaban, horse_id, time, d1 AS dif_time1, d2 AS dif_time2 FROM t
UNION ALL
SELECT race_id, umaban, horse_id, time, NULL, NULL FROM res WHERE time IS NULL
"""


def recency_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each horse's starts numbered newest first."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.recency_rank(r, i)


RECENCY_RANK_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT horse_id, race_id, race_date,
  row_number() OVER (PARTITION BY horse_id ORDER BY race_date DESC, race_id DESC) AS recency
FROM (SELECT DISTINCT horse_id, race_id FROM race_result) JOIN rd USING (race_id)
"""


def last_n_starts(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """The n latest starts of every horse."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.last_n_starts(r, i, n)


LAST_N_STARTS_SQL = f"SELECT * FROM ({RECENCY_RANK_SQL}) WHERE recency <= 2"

_PAIRS_SQL = f"""
WITH {RACE_BASE_SQL},
s AS (SELECT res.*, rd.race_date FROM res JOIN rd USING (race_id)),
p AS (
  SELECT e.race_id AS pred_race_id, e.umaban AS pred_umaban, e.horse_id,
    p.race_id AS past_race_id, p.umaban AS past_umaban,
    row_number() OVER (PARTITION BY e.race_id, e.umaban, e.horse_id, e.tyaku, e.time, e.jockey
                       ORDER BY p.race_date {{d}}, p.race_id {{d}}, p.umaban) AS past_race_num
  FROM s e JOIN s p ON e.horse_id = p.horse_id AND p.race_date {{op}} e.race_date)
"""


def past_start_pairs(spark: SparkSession, table_dir: str, depth: int | None = None) -> DataFrame:
    """Each start with every strictly earlier start of its horse."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.past_start_pairs(r, i, depth)


PAST_START_PAIRS_SQL = _PAIRS_SQL.format(d="DESC", op="<") + "SELECT * FROM p"


def future_start_pairs(spark: SparkSession, table_dir: str, depth: int | None = None) -> DataFrame:
    """Each start with every strictly later start of its horse."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.future_start_pairs(r, i, depth)


FUTURE_START_PAIRS_SQL = _PAIRS_SQL.format(d="ASC", op=">") + """
SELECT pred_race_id, pred_umaban, horse_id, past_race_id AS next_race_id, past_umaban AS next_umaban,
  past_race_num AS next_race_num FROM p"""


def slice_history(spark: SparkSession, table_dir: str, n: int = 1) -> DataFrame:
    """Each entry's n-th latest earlier start."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.slice_history(r, i, n)


SLICE_HISTORY_SQL = _PAIRS_SQL.format(d="DESC", op="<") + """
SELECT pred_race_id, pred_umaban, horse_id, past_race_id, past_umaban FROM p WHERE past_race_num = 1"""


def rest_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days since each start's previous start of the same horse."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.rest_days(r, i)


_PREV_SQL = f"""
WITH {RACE_BASE_SQL},
s AS (SELECT res.*, rd.race_date FROM res JOIN rd USING (race_id)),
p AS (
  SELECT e.race_id, e.umaban, e.horse_id, e.tyaku, e.time, e.jockey, e.race_date,
    p.race_id AS prev_race_id, p.race_date AS prev_date,
    row_number() OVER (PARTITION BY e.race_id, e.umaban, e.horse_id, e.tyaku, e.time, e.jockey
                       ORDER BY p.race_date DESC, p.race_id DESC, p.umaban) AS k
  FROM s e LEFT JOIN s p ON e.horse_id = p.horse_id AND p.race_date < e.race_date)
"""

REST_DAYS_SQL = _PREV_SQL + """
SELECT race_id, umaban, horse_id, race_date, prev_race_id, datediff('day', prev_date, race_date) AS lotation
FROM p WHERE k = 1"""


def build_history_pairs(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 45-column training history table, written in export order."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    target = out_dir or new_run_dir(spark, "history_pairs")
    return spark.read.parquet(history.write_history_pairs(history.build_history_pairs(r, i), i, f"{target}/pairs"))


BUILD_HISTORY_PAIRS_SQL = f"""
WITH {RACE_BASE_SQL},
g AS MATERIALIZED (SELECT row_number() OVER () AS entry, *, round(time - min(time) OVER (PARTITION BY race_id), 2) AS dif_time FROM res),
n AS (SELECT entry, round(time - lag(time) OVER w, 2) AS dif_time1, round(lead(time) OVER w - time, 2) AS dif_time2
  FROM g WHERE time IS NOT NULL WINDOW w AS (PARTITION BY race_id ORDER BY time, tyaku, umaban)),
s AS (SELECT g.*, n.dif_time1, n.dif_time2, hdr.race_date AS d, hdr.* EXCLUDE (race_id, race_date)
  FROM g LEFT JOIN n ON g.entry = n.entry JOIN hdr ON g.race_id = hdr.race_id)
SELECT e.race_id AS pred_race_id, p.race_id AS past_race_id, e.horse_id, e.horse_name,
  row_number() OVER (PARTITION BY e.entry
                     ORDER BY p.d DESC, p.race_id DESC, p.umaban) AS past_race_num,
  e.tyaku AS pred_tyaku, e.wakuban AS pred_wakuban, e.umaban AS pred_umaban, e.horse_year AS pred_horse_year,
  e.horse_sex AS pred_horse_sex, e.d AS pred_race_date, e.race_rank1 AS pred_race_rank1,
  e.race_rank2 AS pred_race_rank2, e.kind AS pred_kind, e.distance AS pred_distance,
  e.condition AS pred_condition, e.place AS pred_place, e.horse_weight AS pred_horse_weight,
  e.dif_horse_weight AS pred_dif_horse_weight,
  p.tyaku AS past_tyaku, p.wakuban AS past_wakuban, p.umaban AS past_umaban, p.horse_sex AS past_horse_sex,
  p.horse_year AS past_horse_year, p.kinryo AS past_kinryo, p.time AS past_time, p.last3f AS past_last3f,
  p.p1 AS past_p1, p.p2 AS past_p2, p.p3 AS past_p3, p.p4 AS past_p4, p.horse_weight AS past_horse_weight,
  p.dif_horse_weight AS past_dif_horse_weight, p.d AS past_race_date, p.race_rank1 AS past_race_rank1,
  p.race_rank2 AS past_race_rank2, p.distance AS past_distance, p.kind AS past_kind,
  p.condition AS past_condition, p.place AS past_place, p.horse_count AS past_horse_count,
  p.lap_time AS past_lap_time, p.dif_time AS past_dif_time, p.dif_time1 AS past_dif_time1,
  p.dif_time2 AS past_dif_time2
FROM s e JOIN s p ON e.horse_id = p.horse_id AND p.d < e.d
"""


def project_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pred_-named entry view of finished races."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return features.project_entries(r, i)


PROJECT_ENTRIES_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id AS pred_race_id, horse_id, horse_name, tyaku AS pred_tyaku, wakuban AS pred_wakuban,
  umaban AS pred_umaban, horse_year AS pred_horse_year, horse_sex AS pred_horse_sex,
  hdr.race_date AS pred_race_date, race_rank1 AS pred_race_rank1, race_rank2 AS pred_race_rank2,
  kind AS pred_kind, distance AS pred_distance, condition AS pred_condition, place AS pred_place,
  horse_weight AS pred_horse_weight, dif_horse_weight AS pred_dif_horse_weight
FROM res JOIN hdr USING (race_id)
"""


def label_top3(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top-three training label of every start."""
    (r,) = _tables(spark, table_dir, "race_result")
    return features.label_top3(r)


LABEL_TOP3_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, umaban, horse_id, tyaku, CAST(CASE WHEN tyaku IN (1, 2, 3) THEN 1 ELSE 0 END AS INT) AS target
FROM res
"""


def race_last3f_stats(spark: SparkSession, table_dir: str, exclude_non_finishers: bool = False) -> DataFrame:
    """Per race mean and sample deviation of last3f."""
    (r,) = _tables(spark, table_dir, "race_result")
    return features.race_last3f_stats(r, exclude_non_finishers)


RACE_LAST3F_STATS_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, count(last3f) AS runners, avg(last3f) AS mean_last3f,
  CASE WHEN count(last3f) >= 2 THEN stddev_samp(last3f) END AS std_last3f
FROM res GROUP BY race_id
"""


def field_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runners per race against the stored field size."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return races.field_size(r, i)


FIELD_SIZE_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT c.race_id, c.n AS horse_count, hdr.horse_count AS stored_count,
  CASE WHEN hdr.horse_count IS NOT NULL THEN c.n = hdr.horse_count END AS agrees
FROM (SELECT race_id, count(*) AS n FROM res GROUP BY race_id) c LEFT JOIN hdr USING (race_id)
"""


def closing_speed_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each runner's closing speed scored within its race."""
    (r,) = _tables(spark, table_dir, "race_result")
    return features.closing_speed_score(r)


CLOSING_SPEED_SCORE_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, umaban, horse_id, last3f,
  50 - 10 * (last3f - avg(last3f) OVER w) / nullif(stddev_samp(last3f) OVER w, 0) AS h_last3f
FROM res WINDOW w AS (PARTITION BY race_id)
"""


def first_corner_position(spark: SparkSession, table_dir: str) -> DataFrame:
    """First recorded corner position as a share of the field."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return features.first_corner_position(r, i)


FIRST_CORNER_POSITION_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, horse_id, umaban,
  coalesce(nullif(p1, 0), nullif(p2, 0), nullif(p3, 0), nullif(p4, 0), 0) / nullif(hdr.horse_count, 0)::DOUBLE
    AS first_past
FROM res JOIN hdr USING (race_id)
"""


def position_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Finish and corner positions scaled by field size."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return features.position_features(r, i)


POSITION_FEATURES_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT race_id, horse_id, umaban,
  tyaku / nullif(p4, 0)::DOUBLE AS dif_past,
  p1 / nullif(hdr.horse_count, 0)::DOUBLE AS s1, p2 / nullif(hdr.horse_count, 0)::DOUBLE AS s2,
  p3 / nullif(hdr.horse_count, 0)::DOUBLE AS s3, p4 / nullif(hdr.horse_count, 0)::DOUBLE AS s4,
  tyaku / nullif(hdr.horse_count, 0)::DOUBLE AS past_pg,
  p3 / nullif(hdr.horse_count, 0)::DOUBLE - p4 / nullif(hdr.horse_count, 0)::DOUBLE AS dif_past2
FROM res JOIN hdr USING (race_id)
"""


def encode_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Race text encoded with the fixed dictionaries."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.encode_categories(i)


ENCODE_CATEGORIES_SQL = f"""
WITH {RACE_BASE_SQL},
h AS (SELECT race_id, regexp_replace(place, '[\\s\\p{{Z}}]', '', 'g') AS pl,
  regexp_replace(condition, '[\\s\\p{{Z}}]', '', 'g') AS co, regexp_replace(race_rank1, '[\\s\\p{{Z}}]', '', 'g') AS r1,
  regexp_replace(race_rank2, '[\\s\\p{{Z}}]', '', 'g') AS r2, regexp_replace(kind, '[\\s\\p{{Z}}]', '', 'g') AS ki FROM hdr)
SELECT race_id,
  CASE pl WHEN '東京' THEN 0 WHEN '中山' THEN 1 WHEN '阪神' THEN 2 WHEN '京都' THEN 3 WHEN '小倉' THEN 4
    WHEN '新潟' THEN 5 WHEN '福島' THEN 6 WHEN '中京' THEN 7 WHEN '札幌' THEN 8 WHEN '函館' THEN 9 END::BIGINT AS place_code,
  CASE co WHEN '良' THEN 0 WHEN '稍重' THEN 1 WHEN '稍' THEN 1 WHEN '重' THEN 2 WHEN '不良' THEN 3 WHEN '不' THEN 3
    END::BIGINT AS condition_code,
  CASE r1 WHEN '2歳' THEN 0 WHEN '3歳' THEN 1 WHEN '3歳以上' THEN 2 WHEN '4歳以上' THEN 3 END::BIGINT AS rank1_code,
  CASE r2 WHEN '新馬' THEN 0 WHEN '未勝利' THEN 1 WHEN '500万下' THEN 2 WHEN '1勝クラス' THEN 2
    WHEN '1000万下' THEN 3 WHEN '2勝クラス' THEN 3 WHEN '1600万下' THEN 4 WHEN '3勝クラス' THEN 4
    WHEN 'オープン' THEN 5 END::BIGINT AS rank2_code,
  CASE ki WHEN '芝' THEN 0 WHEN 'ダ' THEN 1 WHEN 'ダート' THEN 1 END::BIGINT AS kind_code
FROM h
"""


def lap_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unscaled opening and closing laps per race."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.lap_features(i)


LAP_FEATURES_SQL = f"""
WITH {RACE_BASE_SQL},
l AS (SELECT race_id, list_transform(string_split(lap_time, '-'), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS laps FROM hdr)
SELECT race_id, laps[1] AS lapf1, laps[2] AS lapf2, laps[3] AS lapf3,
  CASE WHEN len(laps) >= 2 THEN laps[len(laps) - 1] END AS lapl2, laps[len(laps)] AS lapl1
FROM l
"""


def pace_features(spark: SparkSession, table_dir: str, swap_laps: bool = False) -> DataFrame:
    """Per race lap pace in seconds per metre."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.pace_features(i, swap_laps)


PACE_FEATURES_SQL = f"""
WITH {RACE_BASE_SQL},
l AS (SELECT race_id, distance,
  list_transform(string_split(lap_time, '-'), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS laps FROM hdr),
v AS (SELECT race_id,
  CASE WHEN len(laps) >= 4 AND list_bool_and(list_transform(laps, lambda x: x IS NOT NULL)) AND distance IS NOT NULL
  THEN true ELSE false END AS ok, laps, distance FROM l),
x AS (SELECT race_id,
  CASE WHEN ok THEN laps[1] / (CASE WHEN distance % 200 <> 0 THEN 100.0 ELSE 200.0 END) END AS f1,
  CASE WHEN ok THEN laps[2] / 200.0 END AS f2, CASE WHEN ok THEN laps[3] / 200.0 END AS f3,
  CASE WHEN ok THEN laps[4] / 200.0 END AS f4,
  CASE WHEN ok THEN laps[len(laps) - 2] / 200.0 END AS l3, CASE WHEN ok THEN laps[len(laps) - 1] / 200.0 END AS l2,
  CASE WHEN ok THEN laps[len(laps)] / 200.0 END AS l1 FROM v)
SELECT race_id, f1 AS lapf1, f2 AS lapf2, f3 AS lapf3, l3 AS lapl3, l2 AS lapl2, l1 AS lapl1,
  f1 + f2 + f3 AS race_first_3f, l3 + l2 + l1 AS race_last_3f, (f1 + f2 + f3) - (l3 + l2 + l1) AS race_dif_3f,
  f2 - f1 AS dif_lap21, f3 - f2 AS dif_lap32, f4 - f3 AS dif_lap43
FROM x
"""


def distance_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distance bucket of each start and its previous start, and the change."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    s = races.starts(r, i).select(*races.RESULT_COLUMNS, F.col("first_race_date").alias("race_date"), "distance")
    prev = history.as_of_pairs(s, ["distance"], depth=1, keep_unpaired=True)
    return prev.select(
        "race_id", "umaban", "horse_id", "distance",
        features.distance_category(F.col("distance")).alias("distance_cat"),
        features.distance_category(F.col("past_distance")).alias("prev_distance_cat"),
        ((F.col("distance") - F.col("past_distance")) / 200.0).alias("dif_distance"),
    )


_BUCKET_SQL = """CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= 1200 THEN 0 WHEN {c} <= 1400 THEN 1
  WHEN {c} <= 1600 THEN 2 WHEN {c} <= 1800 THEN 3 WHEN {c} <= 2000 THEN 4 WHEN {c} <= 2200 THEN 5
  WHEN {c} <= 2400 THEN 6 ELSE 7 END"""

DISTANCE_FEATURES_SQL = f"""
WITH {RACE_BASE_SQL},
s AS (SELECT res.*, rd.race_date, hdr.distance FROM res JOIN rd USING (race_id) JOIN hdr USING (race_id)),
p AS (
  SELECT e.race_id, e.umaban, e.horse_id, e.distance, p.distance AS pd, p.race_id AS pr,
    row_number() OVER (PARTITION BY e.race_id, e.umaban, e.horse_id, e.tyaku, e.time, e.jockey
                       ORDER BY p.race_date DESC, p.race_id DESC, p.umaban) AS k
  FROM s e LEFT JOIN s p ON e.horse_id = p.horse_id AND p.race_date < e.race_date)
SELECT race_id, umaban, horse_id, distance, {_BUCKET_SQL.format(c="distance")} AS distance_cat,
  {_BUCKET_SQL.format(c="pd")} AS prev_distance_cat, (distance - pd) / 200.0 AS dif_distance
FROM p WHERE k = 1
"""


def filter_central_races(spark: SparkSession, table_dir: str) -> DataFrame:
    """Races at the national venues on turf or dirt."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.filter_central_races(i)


_CENTRAL_SQL = f"""
WITH {RACE_BASE_SQL},
c AS (SELECT race_id, race_date, trim(place) AS place,
  nullif(replace(regexp_replace(kind, '[\\s\\p{{Z}}]', '', 'g'), 'ダート', 'ダ'), '') AS kind,
  distance, race_rank1, race_rank2 FROM hdr),
k AS (SELECT * FROM c WHERE place IN ('東京', '中山', '阪神', '京都', '小倉', '新潟', '福島', '中京', '札幌', '函館')
  AND kind IN ('芝', 'ダ'))
"""

FILTER_CENTRAL_RACES_SQL = _CENTRAL_SQL + "SELECT race_id, place, kind FROM k"


def filter_training_scope(spark: SparkSession, table_dir: str, start: str = "2016-01-01", end: str = "2020-04-30",
                          ages: list[str] | None = None, classes: list[str] | None = None) -> DataFrame:
    """National turf and dirt races of 1200 to 2600 m within the dates and, where given, of these ages and classes."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.filter_training_scope(i, start, end, ages, classes)


FILTER_TRAINING_SCOPE_SQL = _CENTRAL_SQL + """
SELECT race_id, race_date, place, kind, distance, race_rank1, race_rank2 FROM k
WHERE distance BETWEEN 1200 AND 2600 AND race_date BETWEEN DATE '2016-01-01' AND DATE '2020-04-30'"""


def fill_and_drop_nulls(spark: SparkSession, table_dir: str) -> DataFrame:
    """History pairs with missing neighbour gaps set to 0 and NULL rows dropped."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    pairs = history.build_history_pairs(r, i).fillna(0.0, subset=["past_dif_time1", "past_dif_time2"])
    kept = pairs.dropna(how="any")
    return kept.select("pred_race_id", "pred_umaban", "horse_id", "past_race_id", "past_race_num",
                       "past_dif_time1", "past_dif_time2")


FILL_AND_DROP_NULLS_SQL = f"""
SELECT pred_race_id, pred_umaban, horse_id, past_race_id, past_race_num,
  coalesce(past_dif_time1, 0.0) AS past_dif_time1, coalesce(past_dif_time2, 0.0) AS past_dif_time2
FROM ({BUILD_HISTORY_PAIRS_SQL}) t
WHERE COLUMNS(* EXCLUDE (past_dif_time1, past_dif_time2)) IS NOT NULL
"""


def date_spine(spark: SparkSession, table_dir: str, start: str = "2016-01-01", end: str = "2020-05-31") -> DataFrame:
    """One row per day of a backfill range with its key and stored race count."""
    (i,) = _tables(spark, table_dir, "race_info")
    days = spark.range(1).select(F.explode(F.when(
        F.lit(end).cast("date") >= F.lit(start).cast("date"),
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).otherwise(
        F.array().cast("array<date>"))).alias("day"))
    stored = i.select(F.col("race_date").alias("day"), "race_id").dropDuplicates().groupBy("day").agg(
        F.count(F.lit(1)).alias("stored_races"))
    out = days.join(stored, "day", "left")
    return out.select("day", F.date_format("day", "yyyyMMdd").alias("day_key"),
                      F.coalesce("stored_races", F.lit(0)).cast("bigint").alias("stored_races"))


DATE_SPINE_SQL = """
SELECT d.day::DATE AS day, strftime(d.day, '%Y%m%d') AS day_key, coalesce(c.n, 0) AS stored_races
FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2020-05-31', INTERVAL 1 DAY)) AS day) d
LEFT JOIN (SELECT race_date, count(DISTINCT race_id) AS n FROM race_info GROUP BY race_date) c
  ON c.race_date = d.day::DATE
"""


def starts_for_horses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored starts of carded horses, gaps computed over the full field."""
    r, i, c = _tables(spark, table_dir, "race_result", "race_info", "card_snapshots")
    horses = c.select(F.explode("runners").alias("_r")).select(F.col("_r.horse_id").alias("horse_id"))
    return history.starts_for_horses(r, i, horses)


STARTS_FOR_HORSES_SQL = f"""
WITH {RACE_BASE_SQL},
h AS (SELECT DISTINCT u.horse_id FROM (SELECT unnest(runners) AS u FROM card_snapshots) WHERE u.horse_id IS NOT NULL),
g AS (SELECT *, round(time - min(time) OVER (PARTITION BY race_id), 2) AS dif_time FROM res)
SELECT g.race_id, g.umaban, g.horse_id, rd.race_date, g.time, g.dif_time
FROM g LEFT JOIN rd USING (race_id) WHERE g.horse_id IN (SELECT horse_id FROM h)
"""


def build_training_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 55-column encoded training-feature table of all history pairs."""
    from ..operators.feature_tables import build_training_features as build
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return build(r, i)


def build_serving_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each carded runner with its two latest earlier starts, encoded."""
    from ..operators.feature_tables import build_serving_features as build
    r, i, c = _tables(spark, table_dir, "race_result", "race_info", "card_snapshots")
    return build(c, r, i)


def jockey_form(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each start with its jockey's record on strictly earlier race days."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.jockey_form(r, i)


# Brute force: every start paired with all earlier-day starts of the same jockey.
JOCKEY_FORM_SQL = f"""
WITH {RACE_BASE_SQL},
s AS (SELECT res.race_id, res.umaban, res.horse_id, res.jockey, res.tyaku, rd.race_date,
        row_number() OVER () AS rid FROM res JOIN rd USING (race_id)),
j AS (
  SELECT e.rid, e.race_id, e.umaban, e.horse_id, e.jockey, e.race_date,
    count(p.rid) AS n, count(p.rid) FILTER (WHERE p.tyaku = 1) AS w, count(p.rid) FILTER (WHERE p.tyaku <= 3) AS t
  FROM s e LEFT JOIN s p ON p.jockey = e.jockey AND p.race_date < e.race_date
  GROUP BY e.rid, e.race_id, e.umaban, e.horse_id, e.jockey, e.race_date)
SELECT race_id, umaban, horse_id, jockey, race_date,
  CASE WHEN jockey IS NOT NULL THEN n END AS prior_starts,
  CASE WHEN jockey IS NOT NULL THEN w END AS prior_wins,
  CASE WHEN jockey IS NOT NULL THEN t END AS prior_top3,
  CASE WHEN jockey IS NOT NULL AND n > 0 THEN w / n END AS win_rate,
  CASE WHEN jockey IS NOT NULL AND n > 0 THEN t / n END AS top3_rate
FROM j
"""


def horse_career_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each horse's career up to (not including) each of its race days."""
    r, i = _tables(spark, table_dir, "race_result", "race_info")
    return history.horse_career_summary(r, i)


# Brute force: every horse-day paired with all earlier-day starts of the horse.
HORSE_CAREER_SUMMARY_SQL = f"""
WITH {RACE_BASE_SQL},
g AS (SELECT *, round(time - min(time) OVER (PARTITION BY race_id), 2) AS dif_time FROM res),
s AS (SELECT g.*, rd.race_date FROM g JOIN rd USING (race_id)),
d AS (SELECT DISTINCT horse_id, race_date FROM s)
SELECT d.horse_id, d.race_date, count(p.horse_id) AS prior_starts,
  count(p.horse_id) FILTER (WHERE p.tyaku = 1) AS prior_wins,
  count(p.horse_id) FILTER (WHERE p.tyaku <= 3) AS prior_top3,
  round(avg(p.dif_time), 6) AS mean_gap
FROM d LEFT JOIN s p ON p.horse_id = d.horse_id AND p.race_date < d.race_date
GROUP BY d.horse_id, d.race_date
"""


def pace_profile_by_course(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean opening and closing pace per venue, surface and distance bucket."""
    (i,) = _tables(spark, table_dir, "race_info")
    return features.pace_profile_by_course(i)


PACE_PROFILE_BY_COURSE_SQL = f"""
WITH {RACE_BASE_SQL}
SELECT h.place,
  nullif(replace(regexp_replace(h.kind, '[\\s\\p{{Z}}]', '', 'g'), 'ダート', 'ダ'), '') AS kind,
  {_BUCKET_SQL.format(c="h.distance")} AS distance_cat, count(*) AS races,
  avg(CAST(pf.race_first_3f AS DECIMAL(18, 8)))::DOUBLE AS mean_first_3f,
  avg(CAST(pf.race_last_3f AS DECIMAL(18, 8)))::DOUBLE AS mean_last_3f,
  avg(CAST(pf.race_dif_3f AS DECIMAL(18, 8)))::DOUBLE AS mean_dif_3f
FROM hdr h JOIN ({PACE_FEATURES_SQL}) pf USING (race_id)
WHERE pf.race_first_3f IS NOT NULL
GROUP BY 1, 2, 3
"""

"""Worked examples: each formula, boundary and tie rule on small hand-made rows.

All horse, race and payout rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import cells
from paddock.functions.clock import local_start
from paddock.operators import features, history, picks, sampling, settlement

RESULT_DDL = ("race_id bigint, tyaku bigint, wakuban bigint, umaban bigint, horse_id bigint, horse_name string, "
              "horse_sex string, horse_year bigint, jockey string, kinryo double, odds double, popular bigint, "
              "time double, last3f double, p1 bigint, p2 bigint, p3 bigint, p4 bigint, horse_weight bigint, "
              "dif_horse_weight bigint")
INFO_DDL = ("race_id bigint, race_num bigint, race_name string, race_date date, race_rank1 string, race_rank2 string, "
            "distance bigint, kind string, condition string, place string, horse_count bigint, lap_time string, "
            "conner1 string, conner2 string, conner3 string, conner4 string")


def runner(race_id, umaban, horse_id, time=None, tyaku=1, last3f=35.0, p=(0, 0, 0, 0)):
    return (race_id, tyaku, 1, umaban, horse_id, "h", "牡", 3, "j", 55.0, 2.0, 1, time, last3f, *p, 480, 0)


def race(race_id, date, distance=1600, lap="12.0-12.0-12.0-12.0", count=16, condition="良"):
    return (race_id, 1, "r", date, "3歳", "未勝利", distance, "芝", condition, "東京", count, lap, None, None, None, None)


def test_runner_cells(spark):
    df = spark.createDataFrame([("1:34.5", "480(+4)", "牡3"), ("58.3", "452(-10)", "牝4"), ("", "480", "セ5"),
                                (None, "計不", "x")], "t string, w string, s string")
    out = df.select(cells.race_time_seconds(F.col("t")).alias("t"), cells.body_weight(F.col("w")).alias("w"),
                    cells.weight_change(F.col("w")).alias("d"), cells.horse_sex(F.col("s")).alias("sex"),
                    cells.horse_year(F.col("s")).alias("age")).collect()
    assert [r.t for r in out] == [94.5, None, None, None]
    assert [(r.w, r.d) for r in out] == [(480, 4), (452, -10), (None, None), (None, None)]
    assert [(r.sex, r.age) for r in out] == [("牡", 3), ("牝", 4), ("セ", 5), (None, None)]


def test_corner_split(spark):
    df = spark.createDataFrame([("3-3-2-1",), ("5-4",), ("7",), (None,), ("1-2-3-4-5",), ("1-x",)], "c string")
    out = [tuple(r) for r in df.select(*cells.corner_positions(F.col("c"))).collect()]
    assert out == [(3, 3, 2, 1), (0, 0, 5, 4), (0, 0, 0, 7), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_gaps(spark):
    rows = [runner(1, 1, 11, 94.5, 1), runner(1, 2, 12, 94.7, 2), runner(1, 3, 13, 95.2, 3),
            runner(1, 4, 14, None, 99)]
    g = history.with_race_gaps(spark.createDataFrame(rows, RESULT_DDL)).orderBy("umaban").collect()
    assert [r.dif_time for r in g] == [0.0, 0.2, 0.7, None]
    assert [r.dif_time1 for r in g] == [None, 0.2, 0.5, None]
    assert [r.dif_time2 for r in g] == [0.2, 0.5, None, None]


def test_same_day_starts_do_not_pair(spark):
    d = dt.date
    info = spark.createDataFrame([race(1, d(2020, 1, 5)), race(2, d(2020, 2, 2)), race(3, d(2020, 2, 2)),
                                  race(4, d(2020, 3, 1))], INFO_DDL)
    res = spark.createDataFrame([runner(i, 1, 7, 90.0) for i in (1, 2, 3, 4)], RESULT_DDL)
    for depth in (None, 5):
        pairs = history.past_start_pairs(res, info, depth).groupBy("pred_race_id").count().collect()
        assert {r.pred_race_id: r["count"] for r in pairs} == {2: 1, 3: 1, 4: 3}
    nxt = history.future_start_pairs(res, info).groupBy("pred_race_id").count().collect()
    assert {r.pred_race_id: r["count"] for r in nxt} == {1: 3, 2: 1, 3: 1}


def test_position_features(spark):
    df = spark.createDataFrame([(2, 0, 0, 8, 4, 16)], "t bigint, p1 bigint, p2 bigint, p3 bigint, p4 bigint, n bigint")
    cols = features.position_columns(F.col("t"), [F.col(f"p{i}") for i in range(1, 5)], F.col("n"))
    r = df.select(features.first_past(*[F.col(f"p{i}") for i in range(1, 5)], F.col("n")).alias("fp"),
                  *[v.alias(k) for k, v in cols.items()]).first()
    assert (r.fp, r.dif_past, r.past_pg, r.dif_past2) == (0.5, 0.5, 0.125, 0.25)


def test_pace(spark):
    df = spark.createDataFrame([("12.4-11.0-11.6-12.0-12.2-11.4-11.2-11.8", 1600)], "l string, d bigint")
    r = df.select(*[v.alias(k) for k, v in features.pace_columns(F.col("l"), F.col("d")).items()]).first()
    assert r.lapf1 == pytest.approx(0.062) and r.race_first_3f == pytest.approx(0.175)
    assert r.race_last_3f == pytest.approx(0.172) and r.dif_lap43 == pytest.approx(0.002)
    s = df.select(*[v.alias(k) for k, v in features.pace_columns(F.col("l"), F.col("d"), True).items()]).first()
    assert s.race_last_3f == pytest.approx(0.175) and s.dif_lap43 == pytest.approx(-0.001)


def test_closing_speed(spark):
    rows = [runner(1, i, i, 90.0, i, last3f=v) for i, v in ((1, 34.0), (2, 35.0), (3, 36.0))] + [
        runner(2, 1, 9, 90.0, 1, last3f=35.0)]
    out = features.closing_speed_score(spark.createDataFrame(rows, RESULT_DDL)).orderBy("race_id", "umaban").collect()
    assert [r.h_last3f for r in out] == [pytest.approx(60.0), pytest.approx(50.0), pytest.approx(40.0), None]


def test_distance_buckets(spark):
    df = spark.createDataFrame([(1200,), (1201,), (2400,), (2401,), (None,)], "d bigint")
    assert [r[0] for r in df.select(features.distance_category(F.col("d"))).collect()] == [0, 1, 6, 7, None]


def test_composite_scores(spark):
    df = spark.createDataFrame([([.4, .3, .1, .1, .1], picks.DEFAULT_FIVE_CLASS, [.6], [.5, .3, .2])],
                               "a array<double>, b array<double>, c array<double>, j array<double>")
    cols = picks.composite_columns(F.col("a"), F.col("b"), F.col("c"), F.col("j"))
    r = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    want = [2.05, 1.85, 0.8, 0.1333, 0.4, 0.3, 1.8]
    assert [round(r[f"result{i}"], 4) for i in range(1, 8)] == pytest.approx(want, abs=1e-4)


def test_pick_ties_and_short_fields(spark):
    rows = [(1, u, *[1.0] * 7) for u in range(1, 9)] + [(2, u, *[1.0] * 7) for u in (3, 5)]
    df = spark.createDataFrame(rows, "race_id bigint, umaban bigint, " + ", ".join(f"result{i} double" for i in range(1, 8)))
    out = {r.race_id: [r[f"no{i}"] for i in range(1, 8)] for r in picks.picks_from_scores(df).collect()}
    assert out[1] == [8, 7, 6, 1, 2, 3, 4]
    assert out[2] == [5, 3, None, None, None, None, None]


def test_ticket_counts(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7)], ", ".join(f"no{i} bigint" for i in range(1, 8)))
    r = df.select(F.size(picks.quinella_ticket_array(picks.pick_array())).alias("q"),
                  F.size(picks.trio_ticket_array(picks.pick_array())).alias("t")).first()
    assert (r.q, r.t) == (15, 25)


def test_dead_heat_quinella_settles_numerically(spark):
    pk = spark.createDataFrame([(1, 2, 10, 5, 1, 3, 4, 6)], "race_id bigint, " + ", ".join(f"no{i} bigint" for i in range(1, 8)))
    pay = spark.createDataFrame([(1, "umaren", 2, 10, None, 1200), (1, "umaren", 2, 5, None, 900),
                                 (1, "tan", 2, None, None, 300)],
                                "race_id bigint, indicator string, horse_1 bigint, horse_2 bigint, horse_3 bigint, pay bigint")
    s = settlement.settle(pk, pay).first()
    assert (s.q_payout, s.q_tickets * 100, s.win_hit, s.win_return) == (2100, 1500, True, 300)
    arrays = settlement.settlement_arrays(pay).first()
    assert list(arrays.umaren_u) == [2, 5, 2, 10] and list(arrays.umaren_p) == [900, 1200]
    back = settlement.unnest_payouts(settlement.settlement_arrays(pay)).filter("indicator = 'umaren'").collect()
    assert sorted((r.horse_1, r.horse_2, r.pay) for r in back) == [(2, 5, 900), (2, 10, 1200)]


def test_rebalance_counts(spark):
    rows = [(i, 1, i, 1 if i < 20 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "race_id bigint, umaban bigint, horse_id bigint, target int")
    out = sampling.rebalance(df, 0.8, seed=3).groupBy("target").count().collect()
    assert {r.target: r["count"] for r in out} == {0: 25, 1: 25}


def test_due_window_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 5, 9), "15:40")], "d date, t string")
    start = df.select(F.unix_seconds(local_start(F.col("d"), F.col("t")))).first()[0]
    local = dt.datetime(2020, 5, 9, 15, 40, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    assert start == int(local.timestamp())
    def due(h, m, s):
        t = int(dt.datetime(2020, 5, 9, h, m, s, tzinfo=dt.timezone(dt.timedelta(hours=9))).timestamp())
        return start - 3600 <= t < start
    assert [due(14, 39, 59), due(14, 40, 0), due(15, 39, 59), due(15, 40, 0)] == [False, True, True, False]

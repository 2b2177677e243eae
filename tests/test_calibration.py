"""Scores against earlier days: worked examples, and plain versions of the same optima."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from paddock.operators.calibration import calibrate, newest_scores, weigh_against_odds, winners_and_rivals

DAYS = [dt.date(2020, 5, d) for d in range(1, 6)]
SCORED = "race_id bigint, umaban bigint, race_day date, p double, target int"


def rising_curve(p, target):
    """The best rising values by their max-min formula, at each distinct p."""
    at = sorted(set(p))
    groups = [[t for q, t in zip(p, target) if q == x] for x in at]
    mean = lambda a, b: np.mean(sum(groups[a:b + 1], []))
    return at, [max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))]


def test_curve_of_the_earlier_day(spark, tmp_path):
    earlier = [(1, i, DAYS[0], p, t) for i, (p, t) in enumerate([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)])]
    today = [(2, i, DAYS[1], p, 1) for i, p in enumerate([0.1, 0.3, 0.5, 0.7, 0.9])]
    got = calibrate(spark.createDataFrame(earlier + today, SCORED), str(tmp_path)).orderBy("race_id", "p").collect()
    assert [r["calibrated"] for r in got[:4]] == [None] * 4
    assert [r["calibrated"] for r in got[4:]] == pytest.approx([0, 0.25, 0.5, 0.75, 1])
    assert IsotonicRegressionModel.load(f"{tmp_path}/curve").predict(0.9) == 1


def test_curves_equal_the_plain_formula(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = [(i, 1, DAYS[i % 4], round(float(random.random()), 1 if i % 2 else 2), int(random.random() < 0.4)) for i in range(160)]
    got = {r["race_id"]: r["calibrated"] for r in calibrate(spark.createDataFrame(rows, SCORED), str(tmp_path)).collect()}
    for race, _, day, p, _ in rows:
        before = [(r[3], r[4]) for r in rows if r[2] < day]
        assert got[race] == (pytest.approx(np.interp(p, *rising_curve(*zip(*before)))) if before else None)


def test_no_scores(spark, tmp_path):
    assert calibrate(spark.createDataFrame([], SCORED), str(tmp_path)).collect() == []


def race_tables(spark, races):
    """Tables of races given as (day, [(odds, p, finish), ...])."""
    outputs, result = [], []
    for race, (day, field) in enumerate(races):
        for umaban, (odds, p, tyaku) in enumerate(field, 1):
            result += [(race, umaban, odds, tyaku)]
            if p is not None:
                outputs += [(race, umaban, umaban, [p], dt.datetime.combine(day, dt.time(3)))]
    return (spark.createDataFrame(outputs, "race_id bigint, horse_id bigint, umaban bigint, pred_model_3 array<double>, scored_at timestamp"),
            spark.createDataFrame(result, "race_id bigint, umaban bigint, odds double, tyaku bigint"))


def test_weights_are_the_best_for_earlier_races(spark):
    random = np.random.default_rng(2)
    races = []
    for i in range(60):
        field = [(float(o), None if j == 3 else float(p), 1 if j == i % 5 else j + 2) for j, (o, p) in enumerate(zip(random.uniform(1.5, 60, 5), random.random(5)))]
        races.append((DAYS[i % 3], field))
    races += [(DAYS[3], [(2.0, 0.5, 1), (0.0, 0.5, 2)]), (DAYS[3], [(2.0, 0.5, 1), (3.0, 0.5, 1)])]
    got = {r["race_day"]: r for r in weigh_against_odds(winners_and_rivals(*race_tables(spark, races)).cache()).collect()}

    def loss(field, a, b):
        runners = [(a * math.log(0.1 if p is None else min(max(p, 0.001), 0.999)) - b * math.log(odds), place) for odds, p, place in field if odds > 0]
        return math.log(sum(math.exp(s) for s, _ in runners)) - next(s for s, place in runners if place == 1)

    assert sorted(got) == DAYS[:4] and [got[d]["races"] for d in DAYS[:4]] == [20, 20, 20, 1]
    assert (got[DAYS[0]]["model_weight"], got[DAYS[0]]["odds_weight"]) == (0, 1)
    for day in DAYS[:3]:
        a, b = got[day]["model_weight"], got[day]["odds_weight"]
        cost = lambda a, b: sum(loss(f, a, b) for d, f in races if d < day) + (a * a + (b - 1) ** 2) / 2
        assert all(cost(a, b) < cost(a + x, b + y) for x, y in [(1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4)])
        assert got[day]["log_loss"] == pytest.approx(np.mean([loss(f, a, b) for d, f in races if d == day]))
        assert got[day]["odds_log_loss"] == pytest.approx(np.mean([loss(f, 0, 1) for d, f in races if d == day]))


def test_newest_score_of_a_runner(spark):
    rows = [(1, h, 1, [p], dt.datetime(2020, 5, 1, hour)) for h, p, hour in [(7, 0.1, 1), (9, 0.2, 2), (8, 0.3, 2)]]
    outputs = spark.createDataFrame(rows, "race_id bigint, horse_id bigint, umaban bigint, pred_model_3 array<double>, scored_at timestamp")
    assert newest_scores(outputs).first()["pred_model_3"] == [0.3]

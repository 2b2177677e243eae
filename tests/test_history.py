"""Pairs of starts on a made-up career."""

from pyspark.sql import functions as F

from paddock.operators.history import as_of_pairs


def test_pairs_are_numbered_without_sorting_them(spark):
    rows = [(1, 7, 3, "2020-01-04"), (2, 7, 1, "2020-01-04"), (3, 7, 5, "2020-02-01"), (4, 7, 2, "2020-03-07"), (4, 8, 6, "2020-03-07"),
            (5, 7, 2, None), (1, None, 4, "2020-01-04"), (4, None, 9, "2020-03-07")]
    starts = spark.createDataFrame(rows, "race_id long, horse_id long, umaban long, day string").withColumn("race_date", F.to_date("day"))
    for forward, want in ((False, {(3, 2, 1), (3, 1, 2), (4, 3, 1), (4, 2, 2), (4, 1, 3)}), (True, {(1, 3, 1), (1, 4, 2), (2, 3, 1), (2, 4, 2), (3, 4, 1)})):
        pairs = as_of_pairs(starts, ["umaban"], forward=forward)
        got = [tuple(r) for r in pairs.select("race_id", "past_race_id", "past_race_num").collect()]
        assert len(got) == len(want) and set(got) == want
        # Plans are printed from the last step to the first.
        plan = pairs._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan[:plan.index("Join")]

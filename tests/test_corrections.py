"""Stored races against their pages: pages parse to what is stored, and every kind of correction is found."""

from paddock.operators import corrections
from paddock.operators.odds import compare_bet_types
from paddock.plans import audit


def compared(stored, page, stored_pay, page_pay):
    runners, payouts = corrections.runner_versions(stored, page), corrections.payout_versions(stored_pay, page_pay)
    return {r["race_id"]: tuple(r)[1:] for r in corrections.race_differences(runners, payouts).collect()}, corrections.differing_values(runners, stored, page)


def test_pages_parse_to_the_stored_races(spark, small_dir, tmp_path):
    got = audit.verify_stored_races(spark, small_dir, str(tmp_path)).collect()
    assert got and all((r["runners_differ"], r["payouts_differ"]) == (0, 0) for r in got)
    assert spark.read.parquet(f"{tmp_path}/runners").count() == 0


def test_bets_by_the_chances_of_the_odds(spark):
    result = spark.createDataFrame([(1, 1, 2.0), (1, 2, 4.0), (1, 3, 4.0), (1, 3, 4.0), (1, 4, 0.0), (2, 1, 2.0), (2, 1, 3.0)], "race_id bigint, umaban bigint, odds double")
    pay = spark.createDataFrame([(1, "umatan", 1, 2, None, 100), (1, "umatan", 1, 2, None, 100), (1, "umaren", 2, 1, None, 100), (1, "sanrenfuku", 3, 1, 2, 100),
                                 (1, "sanrentan", 1, 2, 4, 100), (1, "fuku", 1, None, None, 100), (2, "tan", 1, None, None, 100)],
                                "race_id bigint, indicator string, horse_1 bigint, horse_2 bigint, horse_3 bigint, pay bigint")
    got = {r["indicator"]: (r["races"], round(r["return_rate"], 2), r["std_error"]) for r in compare_bet_types(result, pay).collect()}
    assert got == {"umatan": (1, 25.0, None), "umaren": (1, 41.67, None), "sanrenfuku": (1, 100.0, None)}

"""Skill of jockeys against a worked example and against solving all equations at once."""

import numpy as np
import pytest

from paddock.operators.riding import rate_jockeys

SCHEMA = "race_id bigint, umaban bigint, tyaku bigint, horse_id bigint, jockey string"


def test_one_race_of_two(spark, tmp_path):
    rows = [(1, 1, 1, 1, "a"), (1, 2, 2, 2, "b"), (1, 2, 2, 2, "b"), (1, 3, 99, 3, "c"), (2, 1, 1, 1, "a")]
    jockeys, horses = rate_jockeys(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    got = {r["jockey"]: r for r in jockeys.collect()}
    assert got["a"]["skill"] == pytest.approx(0.5417, abs=1e-4) and got["b"]["skill"] == pytest.approx(0.4583, abs=1e-4)
    assert (got["a"]["rides"], got["a"]["mean_share"], len(got), horses.count()) == (1, 1, 2, 2)


def test_skills_solve_their_equations(spark, tmp_path):
    random = np.random.default_rng(3)
    rows = []
    for race in range(120):
        for umaban, (horse, place) in enumerate(zip(random.permutation(30)[:7], random.integers(1, 7, 7))):
            # One jockey has a third of all rides; some rides name none.
            jockey = None if umaban == 6 else "hot" if umaban < 2 else f"j{random.integers(9)}"
            rows.append((race, umaban, int(place), int(horse), jockey))
    share = {r[:2]: np.mean([(o[2] > r[2]) + (o[2] == r[2]) / 2 for o in rows if o[0] == r[0] and o[1] != r[1]]) for r in rows}
    rides = [r for r in rows if r[4]]
    keys = sorted({r[4] for r in rides}) + sorted({r[3] for r in rides})
    left, right = 10 * np.eye(len(keys)), np.zeros(len(keys))
    for r in rides:
        both = [keys.index(r[4]), keys.index(r[3])]
        left[np.ix_(both, both)] += 1
        right[both] += share[r[:2]] - 0.5
    want = dict(zip(keys, np.linalg.solve(left, right)))
    jockeys, horses = rate_jockeys(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r["jockey"]: r["skill"] - 0.5 for r in jockeys.collect()} == pytest.approx({k: v for k, v in want.items() if isinstance(k, str)}, abs=2e-6)
    assert {r["horse_id"]: r["value"] for r in horses.collect()} == pytest.approx({k: v for k, v in want.items() if isinstance(k, int)}, abs=2e-6)


def test_no_rides(spark, tmp_path):
    assert rate_jockeys(spark.createDataFrame([], SCHEMA), str(tmp_path))[0].collect() == []

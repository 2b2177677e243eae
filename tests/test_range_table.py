"""Loading keys again swaps the files of changed ranges only."""

import pytest
from paddock.sources.range_table import RangeTable

SCHEMA = "race_id bigint, umaban bigint, odds double"


def rows(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def files(table):
    return {f.rsplit("key_range=")[1] for f in table.read().inputFiles()}


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    made = RangeTable(spark, str(tmp_path / "table"), rows(spark, []).schema, width=10)
    assert not made.exists()
    made.create(rows(spark, [(1, 1, 2.0), (1, 1, 2.0), (2, 1, None), (11, 1, 3.0), (25, None, 4.0)]))
    return made


def test_only_changed_ranges_are_rewritten(spark, table):
    before = files(table)
    batch = rows(spark, [(2, 1, 5.0), (11, 1, 3.0), (31, 1, 1.0)])
    assert table.replace(batch, batch) == [0, 3]
    assert content(table) == sorted([(1, 1, 2.0), (1, 1, 2.0), (2, 1, 5.0), (11, 1, 3.0), (25, None, 4.0), (31, 1, 1.0)], key=str)
    after = files(table)
    assert {f for f in before if f[0] in "12"} == {f for f in after if f[0] in "12"} and len(before & after) == 2
    assert table.replace(batch, batch) == [] and files(table) == after


def test_repeats_nulls_and_races_without_rows(spark, table):
    once = rows(spark, [(1, 1, 2.0)])
    assert table.replace(once, once) == [0]
    moved = rows(spark, [(25, 4, None)])
    assert table.replace(moved, moved) == [2]
    assert table.replace(rows(spark, []), rows(spark, [(11, 0, 0.0), (99, 0, 0.0)])) == [1]
    assert content(table) == [(1, 1, 2.0), (2, 1, None), (25, 4, None)]
    everything = table.read()
    assert table.replace(rows(spark, []), everything) == [0, 2] and table.exists() and content(table) == []

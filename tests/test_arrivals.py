"""Arriving files, made up for the tests: damaged pages and rows for the race tables."""

import pytest

from paddock.sources.arrivals import append_routed, read_saved_pages


def test_pages_lose_only_bytes_that_form_no_character(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "a.html").write_bytes("<p>３歳以上\r\n 芝</p>".encode("euc_jp").replace(b"<", b"\xff<"))
    (pages / "b.html").write_bytes("ダート".encode("euc_jp")[:-1])
    (pages / "c.html").write_bytes(b"")
    index = spark.createDataFrame([(f"{n}.html", n, None) for n in "abc"], "file_name string, url string, fetched_at timestamp")
    got = {r["url"]: r["html"] for r in read_saved_pages(spark, str(pages), index).collect()}
    assert got == {"a": "<p>３歳以上\r\n 芝</p>", "b": "ダー", "c": ""}


@pytest.fixture
def tables(spark, tmp_path):
    for name in ("race_result", "race_info", "race_pay"):
        spark.createDataFrame([(1, 0.5)], "race_id bigint, x double").write.parquet(str(tmp_path / "tables" / name))
    return str(tmp_path / "tables")


def test_files_go_to_the_table_that_their_name_implies(spark, tmp_path, tables):
    files = tmp_path / "files" / "day"
    files.mkdir(parents=True)
    (files / "pay_info.json").write_text('{"race_id": 2, "x": 0.1}\n{"race_id": 2, "x": 0.1}\n')
    (files / "result.json").write_text('{"race_id": 3}\n\n')
    (files / "pay.json").write_text("\n")
    (files / "PAY.json").write_text('{"race_id": 4}\n')
    got = {tuple(r) for r in append_routed(spark, str(tmp_path / "files"), tables).collect()}
    assert got == {("day/pay_info.json", "race_info", 2), ("day/result.json", "race_result", 1), ("day/pay.json", "race_pay", 0), ("day/PAY.json", None, 0)}
    stored = {n: sorted(map(tuple, spark.read.parquet(f"{tables}/{n}").collect())) for n in ("race_result", "race_info", "race_pay")}
    assert stored == {"race_result": [(1, 0.5), (3, None)], "race_info": [(1, 0.5), (2, 0.1), (2, 0.1)], "race_pay": [(1, 0.5)]}

"""Vector operators against plain versions of themselves, on small vectors made up for the tests, odd ones included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import nearest_vectors, vector_codes, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id bigint, embedding array<float>, label int, Code string, score string, id string"


def made_up(dims=16, n=600, seed=1):
    """Clustered vectors, then copies of one, then odd ones."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, dims))
    found = (centres[random.integers(0, 12, n)] + 0.4 * random.normal(size=(n, dims))).astype("f4").astype(float)
    rows = [v.tolist() for v in found] + [found[5].tolist()] * 200
    return rows + [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [NAN] + [1.0] * (dims - 1), [INF] + [1.0] * (dims - 1)]


def table(spark, vectors):
    rows = [(i, v, None if i % 7 == 0 else i % 3, "clash", "clash", "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def complete(vectors):
    return {i: v for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("shard", [8192, 50])
def test_nearest_vectors_agree_with_comparing_all(spark, monkeypatch, shard):
    monkeypatch.setattr(nearest_vectors, "SHARD_VECTORS", shard)
    monkeypatch.setattr(nearest_vectors, "SAMPLE_VECTORS", 200)
    vectors = made_up()
    rows = table(spark, vectors)
    got = {}
    for r in nearest_vectors.find_nearest(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    known = {i: np.array(v) for i, v in complete(vectors).items() if any(v)}
    ids, held = np.array(list(known)), np.array(list(known.values()))
    assert set(got) == {i for i in known if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        scores = (held * known[q]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda r: (-r[2], r[1]))
        assert all(s == (known[q] * known[i]).sum() for _, i, s in found)
        hits += len({int(ids[i]) for i in best} & {i for _, i, _ in found})
    assert hits >= 0.95 * 20 * len(got)


def test_few_vectors_are_all_found(spark):
    rows = table(spark, [[1.0, 0.5], [1.0, 0.5], [-1.0, 2.0], [3.0, 0.0], None])
    found = F.sort_array(F.collect_list(F.struct("rank", "id")))["id"]
    got = nearest_vectors.find_nearest(rows, rows).groupBy("query_id").agg(found.alias("ids")).collect()
    assert {r["query_id"]: r["ids"] for r in got} == {0: [3, 1, 2], 1: [3, 0, 2], 2: [0, 1, 3], 3: [0, 1, 2]}


def plain_codes(vectors, parts, entries, rounds):
    whole = {i: np.floor(256 * np.array(v)).astype(int).reshape(parts, -1) for i, v in sorted(complete(vectors).items())}
    books = [[v[p] for v in list(whole.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        apart = [int(((part - e) ** 2).sum()) for e in book]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in whole.values():
                own.setdefault(nearest(v[p], book)[0], []).append(v[p])
            books[p] = [sum(own[e]) // len(own[e]) if e in own else book[e] for e in range(len(book))]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in whole.items()}
    digits = ",".join(str(int(x)) for book in books for entry in book for x in entry)
    return {i: (bytes(c for c, _ in f), sum(e for _, e in f)) for i, f in found.items()}, hashlib.sha256(digits.encode()).hexdigest()


@pytest.mark.parametrize("n", [600, 3])
def test_vector_codes_equal_plain_ones(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "SUBTRIE_LEAVES", 37)
    vectors = made_up(n=600)[-n - 206:] if n == 600 else made_up()[:n]
    coded, books = vector_codes.compress_vectors(table(spark, vectors), parts=4, entries=16)
    expected, digest = plain_codes(vectors, 4, 16, 2)
    assert coded.columns == ["vec_id", "label", "score", "id", "code", "error"]
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    assert books.sha256 == digest


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("common", [1000, 10])
def test_whitened_vectors_equal_plain_ones(spark, monkeypatch, weighted, common):
    monkeypatch.setattr(whitening, "COMMON_ONE_IN", common)
    vectors = made_up(dims=5)
    steps = {i: tuple(np.floor(256 * np.array(v)).astype(int).tolist()) for i, v in complete(vectors).items()}
    fitted = np.array(list(steps.values()) if weighted else sorted(set(steps.values())))
    n, mean = len(fitted), fitted.mean(axis=0)
    variances = np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    rows = whitening.whiten_vectors(table(spark, vectors), weighted=weighted).toPandas()
    assert sorted(zip(rows["id"], rows["component"], strict=True)) == [(i, c) for i in sorted(steps) for c in (1, 2, 3, 4)]
    assert set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    np.testing.assert_allclose(rows.groupby("component")["explained"].first(), variances[:4] / variances.sum(), rtol=1e-9)
    sums = fitted.sum(axis=0)
    assert all(d == sum((n * x - s) ** 2 for x, s in zip(steps[i], sums.tolist(), strict=True)) for i, d in zip(rows["id"], rows["deviation"], strict=True))
    white = rows.pivot(index="id", columns="component", values="whitened")
    _, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    plain = (np.array([steps[i] for i in white.index]) - mean) @ directions[:, ::-1][:, :4] / np.sqrt(variances[:4])
    np.testing.assert_allclose(np.abs(white), np.abs(plain), atol=1e-8)


def test_whitening_without_variance(spark):
    rows = whitening.whiten_vectors(table(spark, [[1.0, 2.0]] * 3 + [None])).collect()
    assert {(r["id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in rows} == {(i, c, 1, 0, 0.0) for i in range(3) for c in (1, 2)}


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_tables_without_vectors(spark, vectors):
    rows = table(spark, vectors)
    assert nearest_vectors.find_nearest(rows, rows).collect() == []
    coded, books = vector_codes.compress_vectors(rows)
    assert coded.collect() == [] and books is None
    assert whitening.whiten_vectors(rows).collect() == []

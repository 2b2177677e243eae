"""Nearest vectors of many queries, by multi-index hashing.

A rotation learned on a bounded sample turns each vector into a code of up to 64
sign bits, cut into parts of 16. Every part is an index of its own: a table of
all vectors by the part's value, stored in shards of bounded size. If two codes
differ in at most ``radius`` of all bits, they differ in at most ``radius //
parts`` bits of one part at least, so a query finds every code within its
radius by visiting, in each index, the shards that hold values so close.

How wide a radius must be follows from the similarity that a neighbour needs to
be among the nearest. A query learns that in steps: from the sample, then from the
buckets of its own values, then it visits all that is within the radius. What is
retrieved is ranked by the inner product of the original vectors.

The closer the neighbours are, the fewer shards a query visits. Vectors without
structure have no close neighbours; then most shards are visited, and the work
grows with the number of queries times the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.vectors import is_complete, matrix, pack, unpack

CODE_BITS = 64
PART_BITS = 16
#: Vectors that the rotation and the first bounds are learned from.
SAMPLE_VECTORS = 16_384
SHARD_VECTORS = 8192
#: Share of the sample's true neighbours that lie within the radius of their similarity.
WITHIN_RADIUS = 0.95
#: More than two ways to sum a product can differ by, as a share of it.
ROUNDING = 1e-9
BOUND_QUERIES = 256
FOUND = "query_id bigint, id bigint, score double"
VISITOR = "shard int, asks boolean, id bigint, vector binary, code bigint, bound double, radius int, reach int"


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """In double precision, each row summed in the same order, so that equal vectors have equal scores."""
    return (vectors * query).sum(axis=1)


@dataclass
class Codes:
    """Sign codes of rotated vectors, and how far apart the codes of similar vectors lie."""

    rotation: np.ndarray
    slack: float

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    @property
    def parts(self) -> int:
        return -(-self.bits // PART_BITS)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(vectors), CODE_BITS), bool)
        signs[:, :self.bits] = vectors @ self.rotation > 0
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")[:, 0]

    def radius(self, cosine: np.ndarray) -> np.ndarray:
        """Bits in which codes of vectors of at least this cosine differ, but for a few."""
        mean, deviation = self._spread(cosine)
        return np.minimum(mean + self.slack * deviation, self.bits).astype("i4")

    def _spread(self, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return self.bits * share, np.sqrt(self.bits * share * (1 - share)) + 0.5


def learn_codes(sample: np.ndarray, neighbours: int) -> Codes:
    """Rotate the main directions until signs lose as little as possible, then measure the codes of true neighbours."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(unit.T @ unit)
    directions = directions[:, ::-1][:, :CODE_BITS]
    main = unit @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(main.shape[1],) * 2))
    for _ in range(30):
        left, _, right = np.linalg.svd(main.T @ np.sign(main @ turn))
        turn = left @ right
    codes = Codes(directions @ turn, 0.0)
    cosines = unit[:512] @ unit.T
    np.fill_diagonal(cosines, -1)
    near = np.argsort(-cosines, axis=1)[:, :min(neighbours, len(unit) - 1)]
    found = codes.encode(unit)
    apart = np.bitwise_count(found[:len(near), None] ^ found[near])
    mean, deviation = codes._spread(np.take_along_axis(cosines, near, 1))
    codes.slack = float(np.quantile((apart - mean) / deviation, WITHIN_RADIUS)) if near.size else 0.0
    return codes


@dataclass
class Shards:
    """Where each index keeps the vectors of a value: in the shards from ``first`` to ``last``."""

    values: list[np.ndarray]
    first: list[np.ndarray]
    last: list[np.ndarray]
    ends: np.ndarray

    @classmethod
    def of(cls, counts: list[tuple[np.ndarray, np.ndarray]]) -> Shards:
        """Neighbouring values share a shard until it is full; a value of more vectors than that has several."""
        values, first, last, ends, begin = [], [], [], [], 0
        for value, count in counts:
            order = np.argsort(value)
            value, count = value[order], count[order]
            copies = -(-count // SHARD_VECTORS)
            before = np.cumsum(np.where(copies > 1, 0, count)) // SHARD_VECTORS
            wide = np.cumsum(np.where(copies > 1, copies + 1, 0))
            at = begin + before + wide - np.where(copies > 1, copies, 0)
            values.append(value)
            first.append(at)
            last.append(at + copies - 1)
            begin = int(last[-1][-1]) + 1
            ends.append(begin)
        return cls(values, first, last, np.array(ends))

    def home(self, part: int, value: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.values[part], value)
        first = self.first[part][at]
        return first + ids % (self.last[part][at] - first + 1)

    def within(self, code: np.ndarray, reach: int) -> np.ndarray:
        """Shards with a value that differs from the code's own in at most ``reach`` bits."""
        steps = np.zeros(self.ends[-1] + 1, "i8")
        for part, values in enumerate(self.values):
            near = np.bitwise_count(values ^ code[part]) <= reach
            np.add.at(steps, self.first[part][near], 1)
            np.add.at(steps, self.last[part][near] + 1, -1)
        return np.flatnonzero(np.cumsum(steps) > 0)


def parts_of(codes: np.ndarray) -> np.ndarray:
    """The 16-bit parts of each code."""
    return np.ascontiguousarray(codes, "<u8").view("<u2").reshape(-1, CODE_BITS // PART_BITS)


class Shard:
    """The vectors of one shard, ready for its visitors."""

    def __init__(self, number: int, part: int):
        self.number, self.part = number, part
        self.held: list[tuple[np.ndarray, ...]] = []

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> None:
        self.held.append((ids, vectors, codes))

    def close(self) -> None:
        """Join what was added in batches."""
        if len(self.held) > 1:
            self.held = [tuple(map(np.concatenate, zip(*self.held, strict=True)))]

    def nearest(self, own: int, query: np.ndarray, code: np.uint64, bound: float, radius: int, reach: int, k: int):
        """Up to ``k`` vectors within the radius and no less similar than the bound, unless an earlier index finds them."""
        if not self.held:
            return (), ()
        ids, vectors, codes = self.held[0]
        differ = codes ^ code
        near = np.flatnonzero(np.bitwise_count(differ) <= radius)
        close = np.bitwise_count(parts_of(differ[near])[:, :self.part + 1]) <= reach
        near = near[close[:, -1] & ~close[:, :-1].any(axis=1)]
        near = near[ids[near] != own]
        near = near[vectors[near] @ query >= bound - abs(bound) * ROUNDING]
        scores = inner_products(vectors[near], query)
        good = np.flatnonzero(scores >= bound)
        best = good[np.lexsort((ids[near[good]], -scores[good]))][:k]
        return ids[near[best]], scores[best]


def find_nearest(vectors: DataFrame, queries: DataFrame, *, neighbours: int = 20, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """For each query the ``neighbours`` vectors of the largest inner product: query_id, rank (from 1), id, score.

    Both tables have ids, unique and whole numbers, and vectors of one length. A query is never its own neighbour; ties
    go to the smaller id. Vectors that are null, empty, zero, or hold a null or a number that isn't finite take no
    part, as queries neither. With fewer other vectors, all are returned. Other columns are ignored.

    The search is approximate: some neighbours whose codes differ more than usual are missed.
    """
    spark = vectors.sparkSession
    rows = _packed(vectors, id_column, vector_column)
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE_VECTORS).limit(2 * SAMPLE_VECTORS).toArrow()
    picked = picked if picked.num_rows else rows.limit(1).toArrow()
    sample_ids, sample = picked["id"].to_numpy(), unpack(picked["vector"].combine_chunks(), "f8")
    codes = learn_codes(sample, neighbours)

    # Of equal vectors, those after the first ones can't be among the nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = rows.withColumn("_copy", copy).where(F.col("_copy") <= neighbours + 1).drop("_copy")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = unpack(b["vector"], "f8")
            yield pa.record_batch([b["id"], b["vector"], pa.array(codes.encode(found).view("i8")), pa.array(np.linalg.norm(found, axis=1))],
                                  ["id", "vector", "code", "length"])

    index = staged(index.mapInArrow(encode, "id bigint, vector binary, code bigint, length double"), "vector_codes")
    longest = index.agg(F.max("length")).first()[0]
    values = F.array(*(F.shiftrightunsigned("code", PART_BITS * p).bitwiseAND(2**PART_BITS - 1) for p in range(codes.parts)))
    counted = index.select(F.posexplode(values).alias("part", "value")).groupBy("part", "value").count().toArrow().to_pandas()
    by_part = [counted[counted["part"] == p] for p in range(codes.parts)]
    shards = Shards.of([(p["value"].to_numpy("<u2"), p["count"].to_numpy()) for p in by_part])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, own = b["id"].to_numpy(), parts_of(b["code"].to_numpy())
            for part in range(codes.parts):
                home = pa.array(shards.home(part, own[:, part], ids), pa.int32())
                n = len(ids)
                yield pa.record_batch([home, pa.array([False] * n), b["id"], b["vector"], b["code"], pa.nulls(n, pa.float64()),
                                       pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32())], VISITOR_NAMES)

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in pa.Table.from_batches([whole]).to_batches(BOUND_QUERIES)):
            scores = unpack(b["vector"], "f8") @ sample.T
            scores[b["id"].to_numpy()[:, None] == sample_ids] = -np.inf
            bounds = np.partition(scores, -neighbours)[:, -neighbours] if len(sample) >= neighbours else np.full(len(b), -np.inf)
            yield pa.record_batch([b["id"], b["vector"], pa.array(bounds - np.abs(bounds) * ROUNDING)], ["id", "vector", "bound"])

    def visit(width: str):
        """Send each query to the shards of its ``own`` values, those within its ``radius``, or ``all``."""
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found, bounds = unpack(b["vector"], "f8"), b["bound"].to_numpy()
                own = codes.encode(found)
                radius = np.full(len(own), codes.bits, "i4")
                if width == "radius":
                    radius = codes.radius(bounds / (np.linalg.norm(found, axis=1) * longest))
                reach = radius // codes.parts * (width != "own")
                for i, code in enumerate(parts_of(own)):
                    to = shards.within(code, reach[i])
                    at = pa.array(np.full(len(to), i))
                    yield pa.record_batch([pa.array(to, pa.int32()), pa.array([True] * len(to)), b["id"].take(at), b["vector"].take(at),
                                           pa.array(own.view("i8")).take(at), b["bound"].take(at), pa.array(radius).take(at),
                                           pa.array(reach).take(at)], VISITOR_NAMES)
        return send

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for b in batches:
            number, asks = b["shard"].to_numpy(), b["asks"].to_numpy(zero_copy_only=False)
            ids, found, own = b["id"].to_numpy(), unpack(b["vector"], "f8"), b["code"].to_numpy().view("u8")
            for run in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(2 * number.astype("i8") + asks)) + 1):
                if not len(run):
                    continue
                if shard is None or shard.number != number[run[0]]:
                    shard = Shard(number[run[0]], int(np.searchsorted(shards.ends, number[run[0]], "right")))
                if not asks[run[0]]:
                    shard.add(ids[run], found[run], own[run])
                    continue
                shard.close()
                bound, radius, reach = (b[c].to_numpy(zero_copy_only=False) for c in ("bound", "radius", "reach"))
                got = [shard.nearest(ids[i], found[i], own[i], bound[i], radius[i], reach[i], neighbours) for i in run]
                yield pa.record_batch([pa.array(np.repeat(ids[run], [len(g[0]) for g in got])),
                                       pa.array(np.concatenate([g[0] for g in got]), pa.int64()),
                                       pa.array(np.concatenate([g[1] for g in got]), pa.float64())], ["query_id", "id", "score"])

    def search(asked: DataFrame, width: str) -> DataFrame:
        """What the visited shards hold, best first."""
        meeting = index.mapInArrow(settle, VISITOR).unionByName(asked.mapInArrow(visit(width), VISITOR))
        found = meeting.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(answer, FOUND)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)

    asked = _packed(queries, id_column, vector_column).mapInArrow(first_bounds, "id bigint, vector binary, bound double")
    asked = staged(asked, "vector_queries")
    better = search(asked, "own").where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"), "score")
    asked = staged(asked.join(better, "id", "left").withColumn("bound", F.greatest("bound", "score")).drop("score"), "vector_queries")
    found = staged(search(asked, "radius"), "nearest_vectors")
    full = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"))
    # A query that finds too few within its radius asks everywhere.
    rest = search(asked.join(full, "id", "left_anti"), "all")
    found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    return found.unionByName(rest).select("query_id", "rank", "id", "score")


VISITOR_NAMES = [c.split()[0] for c in VISITOR.split(", ")]


def _packed(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and bytes of the vectors that take part."""
    vector = F.col(vector_column)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["id"], pack(matrix(b["vector"]))], ["id", "vector"])

    taken = rows.where(is_complete(vector) & F.exists(vector, lambda x: x != 0))
    return taken.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")).mapInArrow(convert, "id bigint, vector binary")

"""Compress vectors into short codes: each part of a vector becomes the number of the nearest entry in its codebook.

Parts are whole numbers, and many begin alike. Sorted, they form a trie with one level
for each component. A node holds the squared distances of its prefix to all entries of
the codebook; its children add their own component's to that, so common prefixes are
worked out once. The trie is walked depth first in subtries of bounded size. At the
leaves the nearest entry is taken, and its parts are added up by their number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results
from paddock.llm.staging import staged
from paddock.llm.vectors import is_complete, matrix, pack, unpack

#: Leaves of a subtrie that is walked at once: 64 distances for each.
SUBTRIE_LEAVES = 4096
WHOLE = "_whole_vector"


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part; ties go to the first entry. Parts that begin alike stand together."""
    nearest, distance = np.empty(len(parts), "i8"), np.empty(len(parts), "i8")
    for begin in range(0, len(parts), SUBTRIE_LEAVES):
        leaves = parts[begin:begin + SUBTRIE_LEAVES]
        starts = np.zeros(len(leaves), bool)
        starts[0] = True
        apart, above = np.zeros((1, len(codebook)), "i8"), np.zeros(len(leaves), "i8")
        for depth in range(parts.shape[1]):
            starts[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            first = np.flatnonzero(starts)
            apart = apart[above[first]] + (leaves[first, depth, None] - codebook[:, depth]) ** 2
            above = np.cumsum(starts) - 1
        best = apart.argmin(axis=1)
        nearest[begin:begin + SUBTRIE_LEAVES] = best[above]
        distance[begin:begin + SUBTRIE_LEAVES] = apart[np.arange(len(best)), best][above]
    return nearest, distance


@dataclass
class Codebooks:
    """Entries by part of the vector, entry and component."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers of each vector's parts, and the sum of their squared distances."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        codes, error = np.empty(parts.shape[:2], "u1"), np.zeros(len(vectors), "i8")
        for p, codebook in enumerate(self.entries):
            order = np.lexsort(parts[:, p].T[::-1])
            codes[order, p], distance = nearest_entries(parts[order, p], codebook)
            error[order] += distance
        return codes, error

    @property
    def sha256(self) -> str:
        """Digest of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(rows: DataFrame, *, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks that start as the parts of the first vectors by id, moved to the mean of their own parts in each round.

    ``rows`` has an ``id`` and a packed ``vector`` of whole numbers. Means are rounded down; an entry without parts stays.
    """
    first = rows.orderBy("id", "vector").limit(entries).toArrow()
    books = Codebooks(np.stack(np.split(unpack(first["vector"].combine_chunks(), "i8"), parts, axis=1)))
    width = books.entries.shape[2]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = unpack(b["vector"], "i8")
            if len(found):
                yield pa.record_batch([pa.array(np.tile(np.arange(parts, dtype="i4"), len(found))), pack(found.reshape(-1, width))],
                                      ["position", "part"])

    counted = rows.mapInArrow(split, "position int, part binary").groupBy("position", "part").agg(F.count("*").alias("rows"))
    sort = ["position", "part"]
    counted = staged(counted.repartitionByRange(*sort).sortWithinPartitions(*sort), "vector_parts")

    for _ in range(rounds):
        used = counted.mapInArrow(_sums(books), "position int, entry int, at int, total bigint, rows bigint")
        used = used.groupBy("position", "entry", "at").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).toArrow()
        position, entry, at, total, n = (used[c].to_numpy() for c in ("position", "entry", "at", "total", "rows"))
        moved = books.entries.copy()
        moved[position, entry, at] = total // n
        books = Codebooks(moved)
    return books


def _sums(books: Codebooks):
    """For each entry, the sums of the parts nearest to it and the number of rows that have them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, number, width = books.entries.shape
        totals, rows = np.zeros((count, number, width), "i8"), np.zeros((count, number), "i8")
        for b in batches:
            position, found, n = b["position"].to_numpy(), unpack(b["part"], "i8"), b["rows"].to_numpy()
            for p in np.unique(position):
                own, weight = found[position == p], n[position == p]
                nearest, _ = nearest_entries(own, books.entries[p])
                np.add.at(totals[p], nearest, own * weight[:, None])
                np.add.at(rows[p], nearest, weight)
        position, entry = np.nonzero(rows)
        at = np.tile(np.arange(width, dtype="i4"), len(entry))
        yield pa.record_batch([pa.array(np.repeat(position, width), pa.int32()), pa.array(np.repeat(entry, width), pa.int32()), pa.array(at),
                               pa.array(totals[position, entry].ravel()), pa.array(np.repeat(rows[position, entry], width))],
                              ["position", "entry", "at", "total", "rows"])
    return add


def compress_vectors(rows: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, Codebooks | None]:
    """Rows of complete vectors with ``code`` (an entry number for each part) and ``error`` (squared distance), and the codebooks.

    Components count in whole steps of 1/256, rounded down. Rows whose vector is null, empty, or holds a null or a
    number that isn't finite are left out; without any other there are no codebooks. The vector's column is left out, and
    input columns called code or error give way. Vectors must be of one length that ``parts`` divides.
    """
    vector = F.col(vector_column)

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield pack(np.floor(steps * matrix(vectors)).astype("i8"))

    whole = rows.where(is_complete(vector)).withColumn(WHOLE, F.arrow_udf(convert, "binary")(vector)).drop(vector_column)
    whole = staged(whole, "whole_vectors")
    first = whole.select(F.col(id_column).alias("id"), F.col(WHOLE).alias("vector"))
    books = None if whole.isEmpty() else fit_codebooks(first, parts=parts, entries=entries, rounds=rounds)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            codes, error = books.encode(unpack(vectors, "i8")) if len(vectors) else (np.empty((0, parts), "u1"), np.empty(0, "i8"))
            yield pa.StructArray.from_arrays([pack(codes), pa.array(error)], ["code", "error"])

    return add_results(whole, F.arrow_udf(encode, "code binary, error bigint")(WHOLE), ["code", "error"]).drop(WHOLE), books

"""Divide rows into shards of nearly equal bytes.

Every row has a 64-bit sort key: the leading bits come from its group, such as
the text, the rest from the row itself. The job counts the exact bytes and rows
between evenly spaced probes of the key. Where a range between two probes holds
more than the tolerance allows, finer probes are set inside it and counted,
until every range is small. The splitters then fall on probes, and each row's
shard follows from its key, so the rows are exchanged once, to be numbered.

Rows of one group are neighbours and share a shard, unless the group outweighs
the tolerance or a splitter falls on its edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_BITS = 40
PROBE_BITS = 12


def sort_key(group: Column, row: Column) -> Column:
    """64-bit key that puts rows of a group side by side: hashes of the group and of the row."""
    row_bits = 64 - GROUP_BITS
    high = F.shiftleft(F.xxhash64(group), row_bits)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), GROUP_BITS))


def _prefix(key: Column, depth: int) -> Column:
    """The key's first ``depth`` steps of probe bits, with the depth in front to tell ranges of different depth apart."""
    bits = min(64, depth * PROBE_BITS)
    return F.concat(F.lit(f"{depth}:"), F.hex(F.shiftrightunsigned(key, 64 - bits)))


def _count_ranges(rows: DataFrame, key: Column, size: Column, shards: int, tolerance: float) -> tuple[list, list[set[str]]]:
    """Key ranges in order with their bytes and rows, none above the tolerance if its key can be divided; heavy ranges by depth."""
    slim = rows.select(key.alias("key"), size.cast("bigint").alias("size"))
    light, heavy, limit = [], [], None
    depth = 1
    while True:
        inside = slim if depth == 1 else slim.where(_prefix(F.col("key"), depth - 1).isin(heavy[-1]))
        counted = (inside.groupBy(_prefix(F.col("key"), depth).alias("range"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("rows"),
                        F.min(F.shiftrightunsigned("key", 1)).alias("first")).collect())
        if limit is None:
            limit = tolerance * sum(r["size"] for r in counted) / shards
        over = {r["range"] for r in counted if r["size"] > limit and r["rows"] > 1} if depth * PROBE_BITS < 64 else set()
        light += [r for r in counted if r["range"] not in over]
        if not over:
            return sorted(light, key=lambda r: r["first"]), heavy
        heavy.append(over)
        depth += 1


def assign_shards(rows: DataFrame, *, shards: int, size: Column, group: Column, row: Column, tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, without gaps from 0).

    ``size`` is a row's weight in bytes, ``group`` names rows to keep together
    where sizes allow, ``row`` tells rows of one group apart. Shards differ from
    their equal share by at most ``tolerance`` of it, or by the largest row.
    Null sizes weigh nothing; rows equal in ``group`` and ``row`` cannot be
    parted. An empty input gives an empty result.
    """
    key = sort_key(group, row)
    ranges, heavy = _count_ranges(rows, key, F.coalesce(size, F.lit(0)), shards, tolerance)
    total = sum(r["size"] for r in ranges)
    placed, below, slot, last = [], 0, 0, 0
    for r in ranges:
        shard = min(shards - 1, max(last, int((below + r["size"] / 2) * shards // total))) if total else 0
        slot = slot if shard == last else 0
        placed.append((r["range"], shard, slot))
        below, slot, last = below + r["size"], slot + r["rows"], shard
    table = rows.sparkSession.createDataFrame(placed, "_range string, shard int, _slot bigint")
    found = _prefix(F.col("_key"), len(heavy) + 1)
    for depth in range(len(heavy), 0, -1):
        own = _prefix(F.col("_key"), depth)
        found = F.when(own.isin(heavy[depth - 1]), found).otherwise(own)
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    order = Window.partitionBy("_range").orderBy("_key", *[c for c in ("_row",)])
    return (rows.withColumns({"_key": key, "_row": row}).select(*kept, "_key", "_row")
            .withColumn("_range", found)
            .join(F.broadcast(table), "_range")
            .withColumn("slot", F.col("_slot") + F.row_number().over(order) - 1)
            .select(*kept, "shard", "slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of ``assign_shards`` as Parquet, one subfolder for each shard."""
    sharded.write.partitionBy("shard").parquet(folder)

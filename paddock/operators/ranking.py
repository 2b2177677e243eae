"""Exact global ranks and running sums without a single-partition window.

A window with no ``partitionBy`` pulls every row into one task. Both helpers
here split the order into buckets instead: per-bucket totals are a small
table (one row per bucket and group), their running sums give each bucket's
offset, and the exact rank or running sum inside a bucket is a window
partitioned by bucket. The result equals the global computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_positions(df: DataFrame, hash_col: str, tie_cols: list[str], groups: list[str] | None = None,
                   prefix_chars: int = 3) -> DataFrame:
    """Add ``_pos``: 0-based position by ``hash_col`` then ``tie_cols`` within ``groups``.

    ``hash_col`` must be a hex digest, so its first characters spread rows
    evenly over ``16 ** prefix_chars`` buckets.
    """
    groups = groups or []
    b = df.withColumn("_bucket", F.substring(hash_col, 1, prefix_chars))
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    lw = Window.partitionBy(*groups, "_bucket").orderBy(hash_col, *tie_cols)
    local = b.withColumn("_local", F.row_number().over(lw) - 1)
    out = local.join(offsets, [*groups, "_bucket"])
    return out.withColumn("_pos", (F.col("_off") + F.col("_local")).cast("bigint")).drop("_bucket", "_local", "_off")


def sums_below(df: DataFrame, groups: list[str], key: str, values: list[str], buckets: int = 1024,
               descending: bool = False) -> DataFrame:
    """Add ``below_<v>``: sum of ``v`` over rows of the group with a smaller ``key``.

    With ``descending`` the sums run over rows with a greater key. Rows must
    be unique per group and key (aggregate first). Buckets are cut at
    approximate quantiles of ``key``, so a skewed group is still spread
    over many tasks; the cut points are one small array.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(key, probs, 10000).alias("_cuts"))
    k = F.col(key)
    b = df.crossJoin(F.broadcast(cuts)).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: (c < k) if not descending else (c >= k)))).drop("_cuts")
    tot = b.groupBy(*groups, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(*groups, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}")
                                       for v in values])
    order = F.desc(key) if descending else F.asc(key)
    lw = Window.partitionBy(*groups, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    j = b.join(tot, [*groups, "_b"])
    for v in values:
        j = j.withColumn(f"below_{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(lw), F.lit(0)))
    return j.drop("_b", *[f"_o_{v}" for v in values])


def md5_key(seed: Column | int, *cols: str) -> Column:
    """Lowercase hex MD5 of ``<seed>|<c1>|<c2>|...``."""
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")]
    parts += [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))

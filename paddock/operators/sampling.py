"""Seeded, engine-independent sampling and encoding of labelled starts.

Rows are ordered by the MD5 of ``<seed>|<race_id>|<umaban>|<horse_id>``, a
hash any engine computes the same way, so splits and folds do not depend on
partitioning and can be reproduced in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .races import RESULT_COLUMNS, distinct_results
from .ranking import hash_positions, md5_key


def labelled(result: DataFrame) -> DataFrame:
    """Distinct runner rows with ``target = tyaku <= 3``."""
    r = distinct_results(result)
    return r.withColumn("target", F.when(F.col("tyaku") <= 3, 1).otherwise(0).cast("int"))


def assign_folds_df(rows: DataFrame, k: int = 5, seed: int = 1, tie_cols: list[str] | None = None,
                    groups: list[str] | None = None) -> DataFrame:
    """Add ``fold``: position in hash order, within ``groups`` if given, modulo ``k``."""
    h = rows.withColumn("_h", md5_key(seed, "race_id", "umaban", "horse_id"))
    p = hash_positions(h, "_h", tie_cols or [], groups)
    return p.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def stratified_split_df(rows: DataFrame, test_share: float = 0.2, seed: int = 1,
                        tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``split``: the first round(share * n) rows of each label are test."""
    h = rows.withColumn("_h", md5_key(seed, "race_id", "umaban", "horse_id"))
    p = hash_positions(h, "_h", tie_cols or [], groups=["target"])
    n = rows.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    p = p.join(F.broadcast(n), "target")
    cut = F.floor(F.col("_n") * test_share + 0.5)
    return p.withColumn("split", F.when(F.col("_pos") < cut, "test").otherwise("train")).drop("_h", "_pos", "_n")


def rebalance(rows: DataFrame, ratio: float = 0.8, seed: int = 1, tie_cols: list[str] | None = None) -> DataFrame:
    """Undersample the majority to floor(m / ratio), then redraw minority rows.

    The kept majority rows are the first in hash order; the extra minority
    rows are draws ``j = 0, 1, ...`` that each pick the minority row at
    position ``pmod(xxhash64(seed, j), m)``, so the sample is fixed by the
    seed and computed without collecting anything.
    """
    counts = rows.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    h = rows.withColumn("_h", md5_key(seed, "race_id", "umaban", "horse_id"))
    p = hash_positions(h, "_h", tie_cols or [], groups=["target"]).join(F.broadcast(counts), "target")
    stats = counts.agg(F.min_by("target", F.struct("_n", "target")).alias("minority"),
                       F.min("_n").alias("_m"), F.max("_n").alias("_big"))
    p = p.crossJoin(F.broadcast(stats))
    goal = F.floor(F.col("_m") / ratio)
    is_min = F.col("target") == F.col("minority")
    majority = p.filter(~is_min & (F.col("_pos") < F.least(goal, F.col("_big"))))
    minority = p.filter(is_min)
    # Draw j (0 <= j < x) is generated by the minority row at position j // r,
    # so the draws are spread over the minority rows instead of one task.
    x = F.greatest(goal - F.col("_m"), F.lit(0))
    r = F.greatest(F.ceil(x / F.col("_m")), F.lit(1))
    gen = minority.select("_pos", "_m", x.alias("_x"), r.alias("_r"))
    gen = gen.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("_r") - 1).cast("bigint"))).alias("_t"))
    gen = gen.select("_m", "_x", (F.col("_pos") * F.col("_r") + F.col("_t")).alias("j"))
    draws = gen.filter(F.col("j") < F.col("_x")).select(
        F.pmod(F.xxhash64(F.lit(seed), "j"), F.col("_m")).alias("_pos"))
    redrawn = minority.join(draws, "_pos")
    cols = rows.columns
    return majority.select(*cols).unionByName(minority.select(*cols)).unionByName(redrawn.select(*cols))


ONE_HOT_COLUMNS = ["horse_sex", "place", "kind", "condition", "race_rank1", "race_rank2"]


def one_hot_long(starts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sparse one-hot rows: (start, column, level) for levels after the first.

    The first level of each column (smallest by code point) is dropped; the
    levels are found with one small aggregation.
    """
    cols = cols or ONE_HOT_COLUMNS
    stacked = starts.select("race_id", "umaban", "horse_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_c"))
    stacked = stacked.select("race_id", "umaban", "horse_id", "_c.column", "_c.level").filter(F.col("level").isNotNull())
    first = stacked.groupBy("column").agg(F.min("level").alias("_first"))
    return stacked.join(F.broadcast(first), "column").filter(F.col("level") != F.col("_first")) \
        .select("race_id", "umaban", "horse_id", "column", "level")


STANDARDIZE_COLUMNS = ["kinryo", "horse_weight", "dif_horse_weight", "last3f"]


def standardize_df(starts: DataFrame, fit_rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``z_<col>`` with mean and population deviation fitted on ``fit_rows``."""
    cols = cols or STANDARDIZE_COLUMNS
    stats = fit_rows.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = starts.crossJoin(F.broadcast(stats))
    return j.select(*starts.columns, *[
        F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.nullif(F.col(f"_s_{c}"), F.lit(0.0))).alias(f"z_{c}")
        for c in cols])


__all__ = ["RESULT_COLUMNS", "labelled", "assign_folds_df", "stratified_split_df", "rebalance", "one_hot_long",
           "standardize_df"]

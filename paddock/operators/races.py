"""Race headers and the starts table.

``race_info`` may hold a race more than once: identical repeats of a dump and,
for a few races, a re-ingest that differs (usually in the going). Every job
that reads race columns uses one header per race: identical rows count once
and among differing rows the one with the smallest ``condition`` wins, NULL
last. The race's date is the smallest ``race_date`` among its rows.

Both come from a single aggregation keyed by ``race_id`` (partial aggregation
on the map side), which the join to runner rows can reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RACE_COLUMNS = [
    "race_num", "race_name", "race_date", "race_rank1", "race_rank2", "distance",
    "kind", "condition", "place", "horse_count", "lap_time",
    "conner1", "conner2", "conner3", "conner4",
]

RESULT_COLUMNS = [
    "race_id", "tyaku", "wakuban", "umaban", "horse_id", "horse_name", "horse_sex",
    "horse_year", "jockey", "kinryo", "odds", "popular", "time", "last3f",
    "p1", "p2", "p3", "p4", "horse_weight", "dif_horse_weight",
]


def race_headers(info: DataFrame) -> DataFrame:
    """One header row per race plus ``first_race_date`` (smallest race_date).

    The winning row is the minimum of a struct whose leading fields are
    ``condition IS NULL`` and ``condition``, so the smallest condition wins
    with NULL last; the remaining fields only break ties deterministically.
    """
    pick = F.struct(
        F.col("condition").isNull().alias("_cond_null"),
        *[F.col(c) for c in ["condition"] + [c for c in RACE_COLUMNS if c != "condition"]],
    )
    agg = info.groupBy("race_id").agg(
        F.min(pick).alias("_h"),
        F.min("race_date").alias("first_race_date"),
    )
    return agg.select("race_id", *[F.col(f"_h.{c}").alias(c) for c in RACE_COLUMNS], "first_race_date")


def race_dates(info: DataFrame) -> DataFrame:
    """``(race_id, race_date)``: the smallest race_date of each stored race."""
    return info.groupBy("race_id").agg(F.min("race_date").alias("race_date"))


def distinct_results(result: DataFrame) -> DataFrame:
    """Distinct runner rows, hash-partitioned by ``race_id``.

    Deduplicating after a ``race_id`` shuffle leaves the rows clustered by
    race, so later per-race windows and the join to race headers need no
    further exchange of the fact table.
    """
    return result.select(*RESULT_COLUMNS).repartition("race_id").dropDuplicates()


def starts(result: DataFrame, info: DataFrame, how: str = "inner") -> DataFrame:
    """Runner rows with their race header (the starts every feature reads).

    ``how='inner'`` keeps only runners of stored races; ``'left'`` keeps all
    runners with NULL race columns when the race has no header.
    """
    return distinct_results(result).join(race_headers(info), "race_id", how)


def join_result_info(result: DataFrame, info: DataFrame) -> DataFrame:
    """Each distinct runner row with its race's header columns (left join)."""
    return starts(result, info, "left").select(*RESULT_COLUMNS, *RACE_COLUMNS)


def field_size(result: DataFrame, info: DataFrame) -> DataFrame:
    """Runners counted per race against the stored field size."""
    counted = distinct_results(result).groupBy("race_id").agg(F.count(F.lit(1)).alias("horse_count"))
    stored = race_headers(info).select("race_id", F.col("horse_count").alias("stored_count"))
    out = counted.join(stored, "race_id", "left")
    return out.select(
        "race_id", "horse_count", "stored_count",
        F.when(F.col("stored_count").isNotNull(), F.col("horse_count") == F.col("stored_count")).alias("agrees"),
    )

"""Start-level and race-level features for training and serving.

All are native column expressions over the starts table; race-level values
(lap pace, last-three-furlong statistics) are computed per race once and
joined back by ``race_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import CODES, encode
from ..functions.text import NATIONAL_VENUES, normalize_kind
from .races import distinct_results, race_headers, starts

# Inclusive upper bounds of the distance buckets 0..6; longer races are 7.
DISTANCE_BOUNDS = [1200, 1400, 1600, 1800, 2000, 2200, 2400]


def distance_category(metres: Column) -> Column:
    """Bucket of a distance: 1200 gives 0, 1201 gives 1, 2401 and more give 7."""
    out = F.lit(len(DISTANCE_BOUNDS)).cast("bigint")
    for i, bound in reversed(list(enumerate(DISTANCE_BOUNDS))):
        out = F.when(metres <= bound, F.lit(i).cast("bigint")).otherwise(out)
    return F.when(metres.isNotNull(), out)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is NULL or 0."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def first_past(p1: Column, p2: Column, p3: Column, p4: Column, field: Column) -> Column:
    """First non-zero corner position over the field size; 0 when all are 0."""
    first = F.coalesce(F.nullif(p1, F.lit(0)), F.nullif(p2, F.lit(0)),
                       F.nullif(p3, F.lit(0)), F.nullif(p4, F.lit(0)), F.lit(0))
    return ratio(first, field)


def position_columns(tyaku: Column, p: list[Column], field: Column) -> dict[str, Column]:
    """dif_past, s1..s4, past_pg and dif_past2, with sentinels kept."""
    s = [ratio(x, field) for x in p]
    return {
        "dif_past": ratio(tyaku, p[3]),
        "s1": s[0], "s2": s[1], "s3": s[2], "s4": s[3],
        "past_pg": ratio(tyaku, field),
        "dif_past2": s[2] - s[3],
    }


def lap_list(lap_time: Column) -> Column:
    """Lap string ``12.4-11.0-...`` as an array of doubles (NULL for bad parts)."""
    return F.transform(F.split(lap_time, "-"), lambda x: F.trim(x).try_cast("double"))


def lap_features(info: DataFrame) -> DataFrame:
    """Per race: unscaled laps 1 to 3 and the last two laps."""
    h = race_headers(info)
    laps = lap_list(F.col("lap_time"))
    n = F.size(laps)

    def at(i: Column) -> Column:
        return F.when((i >= 1) & (i <= n), F.get(laps, (i - 1).cast("int")))

    return h.select(
        "race_id",
        at(F.lit(1)).alias("lapf1"), at(F.lit(2)).alias("lapf2"), at(F.lit(3)).alias("lapf3"),
        at(n - 1).alias("lapl2"), at(n).alias("lapl1"),
    )


def pace_columns(lap_time: Column, distance: Column, swap_laps: bool = False) -> dict[str, Column]:
    """Lap pace in seconds per metre; see ``pace_features``."""
    laps = lap_list(lap_time)
    n = F.size(laps)
    ok = (n >= 4) & F.forall(laps, lambda x: x.isNotNull()) & distance.isNotNull()
    first_div = F.when(distance % 200 != 0, F.lit(100.0)).otherwise(F.lit(200.0))

    def lap(i: Column) -> Column:
        v = F.get(laps, (i - 1).cast("int"))
        return F.when(ok, v / F.when(i == 1, first_div).otherwise(F.lit(200.0)))

    f1, f2, f3, f4 = (lap(F.lit(i)) for i in (1, 2, 3, 4))
    l3, l2, l1 = lap(n - 2), lap(n - 1), lap(n)
    if swap_laps:
        f4, l3 = l3, f4
    return {
        "lapf1": f1, "lapf2": f2, "lapf3": f3, "lapl3": l3, "lapl2": l2, "lapl1": l1,
        "race_first_3f": f1 + f2 + f3, "race_last_3f": l3 + l2 + l1,
        "race_dif_3f": (f1 + f2 + f3) - (l3 + l2 + l1),
        "dif_lap21": f2 - f1, "dif_lap32": f3 - f2, "dif_lap43": f4 - f3,
    }


def pace_features(info: DataFrame, swap_laps: bool = False) -> DataFrame:
    """Per race: opening and closing lap pace, three-furlong sums and changes."""
    h = race_headers(info)
    cols = pace_columns(F.col("lap_time"), F.col("distance"), swap_laps)
    return h.select("race_id", *[c.alias(k) for k, c in cols.items()])


def race_last3f_stats(result: DataFrame, exclude_non_finishers: bool = False) -> DataFrame:
    """Per race: count, mean and sample deviation of last3f."""
    r = distinct_results(result)
    if exclude_non_finishers:
        r = r.filter(F.col("tyaku").isNull() | (F.col("tyaku") != 99))
    n = F.count("last3f")
    return r.groupBy("race_id").agg(
        n.alias("runners"),
        F.avg("last3f").alias("mean_last3f"),
        F.when(n >= 2, F.stddev_samp("last3f")).alias("std_last3f"),
    )


def with_closing_speed(results: DataFrame) -> DataFrame:
    """Add ``h_last3f = 50 - 10 * (last3f - mean) / stdev`` within each race."""
    w = Window.partitionBy("race_id")
    m = F.avg("last3f").over(w)
    s = F.stddev_samp("last3f").over(w)
    return results.withColumn("h_last3f", F.lit(50.0) - F.lit(10.0) * ratio(F.col("last3f") - m, s))


def closing_speed_score(result: DataFrame) -> DataFrame:
    """Each runner's finishing speed scored against its own race."""
    return with_closing_speed(distinct_results(result)).select("race_id", "umaban", "horse_id", "last3f", "h_last3f")


def first_corner_position(result: DataFrame, info: DataFrame) -> DataFrame:
    """Position at the first recorded corner as a share of the field."""
    s = starts(result, info)
    return s.select("race_id", "horse_id", "umaban",
                    first_past(*[F.col(f"p{i}") for i in range(1, 5)], F.col("horse_count")).alias("first_past"))


def position_features(result: DataFrame, info: DataFrame) -> DataFrame:
    """Finishing and corner positions scaled by field size."""
    s = starts(result, info)
    cols = position_columns(F.col("tyaku"), [F.col(f"p{i}") for i in range(1, 5)], F.col("horse_count"))
    return s.select("race_id", "horse_id", "umaban", *[c.alias(k) for k, c in cols.items()])


def encode_categories(info: DataFrame) -> DataFrame:
    """Race text encoded with the fixed dictionaries; unknown gives NULL."""
    h = race_headers(info)
    return h.select(
        "race_id",
        encode(F.col("place"), CODES["place"]).alias("place_code"),
        encode(F.col("condition"), CODES["condition"]).alias("condition_code"),
        encode(F.col("race_rank1"), CODES["race_rank1"]).alias("rank1_code"),
        encode(F.col("race_rank2"), CODES["race_rank2"]).alias("rank2_code"),
        encode(F.col("kind"), CODES["kind"]).alias("kind_code"),
    )


def central_races(info: DataFrame) -> DataFrame:
    """Race headers with normalized kind and trimmed place, national turf or dirt."""
    h = race_headers(info).withColumn("kind", normalize_kind(F.col("kind"))).withColumn("place", F.trim("place"))
    return h.filter(F.col("place").isin(NATIONAL_VENUES) & F.col("kind").isin("芝", "ダ"))


def filter_central_races(info: DataFrame) -> DataFrame:
    """Races at the ten national venues on turf or dirt."""
    return central_races(info).select("race_id", "place", "kind")


def filter_training_scope(info: DataFrame, start: str = "2016-01-01", end: str = "2020-04-30",
                          ages: list[str] | None = None, classes: list[str] | None = None) -> DataFrame:
    """National turf and dirt races of 1200 to 2600 m within a date range."""
    h = central_races(info).filter(
        F.col("distance").between(1200, 2600)
        & F.col("race_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if ages is not None:
        h = h.filter(F.col("race_rank1").isin(ages))
    if classes is not None:
        h = h.filter(F.col("race_rank2").isin(classes))
    return h.select("race_id", "race_date", "place", "kind", "distance", "race_rank1", "race_rank2")


def label_top3(result: DataFrame) -> DataFrame:
    """``target`` 1 for a finish in the first three, else 0 (99 included)."""
    r = distinct_results(result)
    return r.select("race_id", "umaban", "horse_id", "tyaku",
                    F.when(F.col("tyaku").isin(1, 2, 3), 1).otherwise(0).cast("int").alias("target"))


ENTRY_COLUMNS = {
    "pred_race_id": "race_id", "horse_id": "horse_id", "horse_name": "horse_name",
    "pred_tyaku": "tyaku", "pred_wakuban": "wakuban", "pred_umaban": "umaban",
    "pred_horse_year": "horse_year", "pred_horse_sex": "horse_sex", "pred_race_date": "race_date",
    "pred_race_rank1": "race_rank1", "pred_race_rank2": "race_rank2", "pred_kind": "kind",
    "pred_distance": "distance", "pred_condition": "condition", "pred_place": "place",
    "pred_horse_weight": "horse_weight", "pred_dif_horse_weight": "dif_horse_weight",
}


def project_entries(result: DataFrame, info: DataFrame) -> DataFrame:
    """The seventeen-column entry view of finished races, ``pred_`` names."""
    s = starts(result, info)
    return s.select(*[F.col(src).alias(dst) for dst, src in ENTRY_COLUMNS.items()])


def pace_profile_by_course(info: DataFrame) -> DataFrame:
    """Per venue, surface and distance bucket: races with a full lap record and their mean pace.

    Opening and closing three-furlong pace (seconds per metre, summed over
    three laps) and their difference, averaged over the races of the course;
    a race's own pace can be compared with these norms. One aggregation with
    map-side partial sums; the group count is bounded by the venues. Lap
    paces are exact decimals, so they are summed as decimals.
    """
    h = race_headers(info)
    cols = pace_columns(F.col("lap_time"), F.col("distance"))
    p = h.select("place", normalize_kind(F.col("kind")).alias("kind"),
                 distance_category(F.col("distance")).alias("distance_cat"),
                 *[cols[c].alias(c) for c in ("race_first_3f", "race_last_3f", "race_dif_3f")])
    p = p.filter(F.col("race_first_3f").isNotNull())
    return p.groupBy("place", "kind", "distance_cat").agg(
        F.count(F.lit(1)).alias("races"),
        *[_exact_mean(c).alias(f"mean_{c[5:]}") for c in ("race_first_3f", "race_last_3f", "race_dif_3f")])


def _exact_mean(c: str) -> Column:
    """Mean of a pace column summed as decimals, so the result does not depend on summation order."""
    return F.avg(F.col(c).cast("decimal(18,8)")).cast("double")

"""Race cards: polled card snapshots, their runners and due races.

A snapshot row carries its whole field as an array of runner structs, so a
race's runners always travel together. Choosing a snapshot per race is a
``max_by``/``min_by`` aggregation keyed by ``race_id`` (map-side partial
aggregation, one shuffle), never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import body_weight, horse_sex, horse_year, weight_change
from ..functions.clock import day_key, local_day, local_start
from ..functions.text import clean_text

HEADER_COLUMNS = ["race_day", "start_time", "race_num", "race_name", "race_rank1", "race_rank2",
                  "place", "distance", "kind", "condition", "horse_count"]

CARD_COLUMNS = [
    "race_id", "race_num", "race_name", "wakuban", "umaban", "horse_id", "horse_name", "horse_year",
    "horse_sex", "kinryo", "horse_weight", "dif_horse_weight", "race_date", "race_rank1", "race_rank2",
    "place", "distance", "kind", "horse_count", "condition",
]


def distinct_snapshots(snaps: DataFrame) -> DataFrame:
    """One row per ``(race_id, snapshot_at)``; repeated polls are copies.

    Deduplicating after a ``race_id`` shuffle keeps snapshots clustered by
    race, so choosing a snapshot per race needs no second exchange.
    """
    return snaps.repartition("race_id").dropDuplicates(["race_id", "snapshot_at"]).withColumn(
        "start_at", local_start(F.col("race_day"), F.col("start_time")))


def _pick(snaps: DataFrame, order: Column, latest: bool) -> DataFrame:
    cols = [c for c in snaps.columns if c != "race_id"]
    fn = F.max_by if latest else F.min_by
    agg = snaps.groupBy("race_id").agg(fn(F.struct(*cols), order).alias("_s"))
    return agg.select("race_id", "_s.*")


def earliest_snapshots(snaps: DataFrame) -> DataFrame:
    """Each race's earliest snapshot."""
    return _pick(distinct_snapshots(snaps), F.col("snapshot_at"), latest=False)


def last_pre_start_snapshots(snaps: DataFrame, fallback_latest: bool = False) -> DataFrame:
    """Each race's latest snapshot strictly before its start.

    With ``fallback_latest`` a race with no earlier snapshot uses its latest
    snapshot instead of being dropped.
    """
    s = distinct_snapshots(snaps)
    before = F.col("snapshot_at") < F.col("start_at")
    if not fallback_latest:
        return _pick(s.filter(before), F.col("snapshot_at"), latest=True)
    # prefer pre-start snapshots, then the latest one
    order = F.struct(F.coalesce(before, F.lit(False)), F.col("snapshot_at"))
    return _pick(s, order, latest=True)


def runner_rows(snaps: DataFrame) -> DataFrame:
    """One row per runner of each snapshot, with typed cells."""
    keep = [c for c in snaps.columns if c != "runners"]
    r = snaps.select(*keep, F.posexplode("runners").alias("card_pos", "_r"))
    return r.select(
        *keep, "card_pos", "_r.wakuban", "_r.umaban", "_r.horse_id", "_r.horse_name",
        horse_year(F.col("_r.sex_age")).alias("horse_year"),
        horse_sex(F.col("_r.sex_age")).alias("horse_sex"),
        "_r.kinryo", F.col("_r.weight").alias("weight"),
        body_weight(F.col("_r.weight")).alias("horse_weight"),
        weight_change(F.col("_r.weight")).alias("dif_horse_weight"),
    )


def type_runner_cells(snaps: DataFrame) -> DataFrame:
    """Typed sex, age, body weight and change for every snapshot runner."""
    r = runner_rows(distinct_snapshots(snaps))
    return r.select("race_id", "snapshot_at", "umaban", "horse_id", "horse_sex", "horse_year",
                    "horse_weight", "dif_horse_weight")


def race_card(snaps: DataFrame) -> DataFrame:
    """The 20-column card from each race's last pre-start snapshot."""
    r = runner_rows(last_pre_start_snapshots(snaps))
    return r.withColumn("race_date", F.col("race_day")).select(*CARD_COLUMNS)


def extract_race_card(snaps: DataFrame) -> DataFrame:
    """Typed runner cells of each race's last pre-start card."""
    r = runner_rows(last_pre_start_snapshots(snaps))
    return r.select("race_id", "race_num", "race_name", "wakuban", "umaban", "horse_id", "horse_name",
                    "horse_year", "horse_sex", "kinryo", "horse_weight", "dif_horse_weight", "condition")


def weighed(runners: Column) -> Column:
    """Number of runners whose weight cell holds an ASCII digit."""
    return F.aggregate(runners, F.lit(0).cast("bigint"),
                       lambda acc, r: acc + F.when(F.coalesce(r["weight"].rlike("[0-9]"), F.lit(False)), 1).otherwise(0))


def filter_weighed_races(snaps: DataFrame) -> DataFrame:
    """Snapshots in which at least one runner's weight is published."""
    s = distinct_snapshots(snaps)
    out = s.select("race_id", "snapshot_at", F.size("runners").cast("bigint").alias("runners"),
                   weighed(F.col("runners")).alias("weighed"))
    return out.filter(F.col("weighed") > 0)


def normalize_dates(snaps: DataFrame) -> DataFrame:
    """Local race day, day key, start instant and minutes to the start."""
    s = distinct_snapshots(snaps)
    secs = F.unix_seconds(F.col("start_at")) - F.unix_seconds(F.col("snapshot_at"))
    mins = F.when(secs >= 0, F.floor(secs / 60)).otherwise(F.ceil(secs / 60)).cast("bigint")
    return s.select("race_id", "snapshot_at", local_day(F.col("snapshot_at")).alias("local_day"),
                    day_key(local_day(F.col("snapshot_at"))).alias("day_key"), "start_at",
                    mins.alias("minutes_to_start"))


def filter_due_races(snaps: DataFrame, as_of: str = "2020-05-09 05:00:00") -> DataFrame:
    """Races whose start is at most one hour after ``as_of`` (UTC) and not past."""
    e = earliest_snapshots(snaps)
    start = F.unix_seconds(F.col("start_at"))
    t = _utc_seconds(as_of)
    return e.filter((start - 3600 <= F.lit(t)) & (F.lit(t) < start)).select("race_id", "start_at")


def _utc_seconds(instant: str) -> int:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` read as UTC."""
    import datetime as _dt
    d = _dt.datetime.fromisoformat(instant.replace("Z", ""))
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp())


# Target races: distances in 200 m steps, eligible ages and classes.
TARGET_DISTANCES = [1200, 1400, 1600, 1800, 2000, 2200, 2400, 2600]
TARGET_AGES = ["3歳", "3歳以上", "4歳以上"]
TARGET_CLASSES = ["未勝利", "1勝クラス", "2勝クラス", "3勝クラス", "オープン"]


def target_condition() -> Column:
    """Whether a card header describes a race worth predicting."""
    dist = clean_text(F.col("distance").cast("string")).try_cast("bigint")
    return (dist.isin(TARGET_DISTANCES) & (F.col("horse_count") > 11)
            & clean_text(F.col("race_rank1")).isin(TARGET_AGES)
            & clean_text(F.col("race_rank2")).isin(TARGET_CLASSES))


def filter_target_races(snaps: DataFrame) -> DataFrame:
    """Carded races worth predicting, from each race's earliest snapshot."""
    e = earliest_snapshots(snaps)
    return e.filter(target_condition()).select("race_id", "race_day", "start_time")


def horse_url(horse_id: Column) -> Column:
    return F.format_string("https://db.keiba.example/horse/%d/", horse_id)


def horse_list(runners: Column) -> Column:
    """Card-ordered ``(horse_id, horse_url)`` of runners with a horse id."""
    with_id = F.filter(runners, lambda r: r["horse_id"].isNotNull())
    return F.transform(with_id, lambda r: F.struct(r["horse_id"].alias("horse_id"),
                                                   horse_url(r["horse_id"]).alias("horse_url")))


def extract_upcoming_races(snaps: DataFrame) -> DataFrame:
    """Each carded race once, from its earliest snapshot, with its horses."""
    e = earliest_snapshots(snaps)
    return e.select(
        "race_id", "race_day", F.col("start_time").alias("race_start_time"), "race_name", "race_num",
        "race_rank1", "race_rank2", "place", "distance", "kind", "horse_count",
        F.format_string("https://race.keiba.example/race/shutuba.html?race_id=%d", F.col("race_id")).alias("url"),
        horse_list(F.col("runners")).alias("horse_list"),
    )


def select_target_races(snaps: DataFrame) -> DataFrame:
    """Target races of the day with their horse lists."""
    e = earliest_snapshots(snaps).filter(target_condition())
    return e.select("race_id", "race_day", F.col("start_time").alias("race_start_time"), "place", "race_num",
                    horse_list(F.col("runners")).alias("horse_list"))


def extract_entrants(snaps: DataFrame) -> DataFrame:
    """One row per distinct carded ``(race_id, horse_id)`` with the horse page."""
    r = snaps.select("race_id", F.explode("runners").alias("_r")).select("race_id", F.col("_r.horse_id").alias("horse_id"))
    r = r.filter(F.col("horse_id").isNotNull()).dropDuplicates()
    return r.select("race_id", "horse_id", horse_url(F.col("horse_id")).alias("horse_url"))


def carded_horses(snaps: DataFrame) -> DataFrame:
    """Distinct carded horses with the latest race day they are carded on."""
    r = snaps.select("race_day", F.explode("runners").alias("_r")).select("race_day", F.col("_r.horse_id").alias("horse_id"))
    return r.filter(F.col("horse_id").isNotNull()).groupBy("horse_id").agg(F.max("race_day").alias("card_day"))

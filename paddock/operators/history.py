"""Point-in-time history: race gaps, recency and as-of pairs of starts.

Race-level values (gap to the winner, gaps to the neighbours) are computed on
all runners of a race before any pairing or filtering, so restricting to some
horses never changes them.

Pairing a start with earlier starts of the same horse is an as-of join. Two
plans are used:

* unlimited depth: an equi-join on ``horse_id`` whose output is quadratic in a
  horse's career by definition. Starts get their place in the career before the
  join, so the pairs are numbered by a subtraction and never sorted. Both sides
  read one exchange by horse.
* bounded depth: the starts of each horse-day are gathered into one row and a
  bounded row frame over the horse's days collects the previous ``depth``
  days. Because every day holds at least one start, the ``depth`` latest
  earlier starts always lie in those days. This is linear in the career and
  never materialises the quadratic pair set.

``latest_starts_before`` does the same for entries of another table, such as
race cards, which only carry a horse and a date.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .races import RESULT_COLUMNS, distinct_results, race_dates, race_headers

def _epoch():
    return F.lit("1970-01-01").cast("date")


def with_race_gaps(results: DataFrame) -> DataFrame:
    """Add ``dif_time``, ``dif_time1`` and ``dif_time2`` over each whole race.

    ``dif_time`` is time minus the race's smallest time. Runners with a time
    are ordered by time, tyaku and umaban: ``dif_time1`` is the gap to the
    runner ahead and ``dif_time2`` the gap to the runner behind. All three
    are rounded to 2 decimals and NULL for a NULL time or missing neighbour.
    """
    whole = Window.partitionBy("race_id")
    timed = Window.partitionBy("race_id", F.col("time").isNull()).orderBy("time", "tyaku", "umaban")
    t = F.col("time")
    return (
        results
        .withColumn("dif_time", F.round(t - F.min(t).over(whole), 2))
        .withColumn("dif_time1", F.when(t.isNotNull(), F.round(t - F.lag(t).over(timed), 2)))
        .withColumn("dif_time2", F.when(t.isNotNull(), F.round(F.lead(t).over(timed) - t, 2)))
    )


def gap_to_winner(result: DataFrame) -> DataFrame:
    """Each runner's time behind the fastest runner of its race."""
    g = with_race_gaps(distinct_results(result))
    return g.select("race_id", "umaban", "horse_id", "time", "dif_time")


def neighbour_gaps(result: DataFrame) -> DataFrame:
    """Each runner's gap to the runner just ahead and just behind."""
    g = with_race_gaps(distinct_results(result))
    return g.select("race_id", "umaban", "horse_id", "time", "dif_time1", "dif_time2")


def dated_starts(result: DataFrame, info: DataFrame, gaps: bool = True) -> DataFrame:
    """Distinct runner rows of stored races with the race date (and gaps)."""
    res = distinct_results(result)
    if gaps:
        res = with_race_gaps(res)
    return res.join(race_dates(info), "race_id")


def recency_rank(result: DataFrame, info: DataFrame, n: int | None = None) -> DataFrame:
    """Number each horse's races newest first; keep the first ``n`` if given.

    With ``n`` set, the filter on ``row_number`` is planned as a per-group
    limit (``WindowGroupLimit``) ahead of the window's shuffle.
    """
    runs = (result.select("horse_id", "race_id").dropDuplicates()
            .join(race_dates(info), "race_id"))
    w = Window.partitionBy("horse_id").orderBy(F.desc("race_date"), F.desc("race_id"))
    out = runs.withColumn("recency", F.row_number().over(w).cast("bigint"))
    if n is not None:
        out = out.filter(F.col("recency") <= n)
    return out.select("horse_id", "race_id", "race_date", "recency")


def as_of_pairs(starts: DataFrame, past_cols: list[str], depth: int | None = None,
                forward: bool = False, date_col: str = "race_date",
                keep_unpaired: bool = False, entry_cols: list[str] | None = None) -> DataFrame:
    """Pair every start with other starts of its horse on strictly earlier dates.

    ``starts`` needs ``horse_id``, ``race_id``, ``umaban`` and ``date_col``.
    Output: the entry's columns (all columns of ``starts`` unless ``entry_cols`` names some), ``past_<c>`` for
    each name in ``past_cols`` and ``past_race_num`` (1 = nearest). Earlier
    starts are ordered by date descending, race_id descending, umaban
    ascending; with ``forward=True`` later starts are paired instead, ordered
    by date, race_id and umaban ascending. Same-day starts never pair.
    With a ``depth`` and ``keep_unpaired=True`` an entry without such a start
    keeps one row with NULL ``past_*`` columns.
    """
    entry_cols = entry_cols or starts.columns
    sign = 1 if forward else -1
    payload = list(dict.fromkeys(["race_id", "umaban", date_col] + list(past_cols)))
    row = F.xxhash64(*starts.columns) if depth is not None else F.col("_row")
    order_key = F.struct(
        (F.lit(sign) * F.datediff(F.col(date_col), _epoch())).alias("_k1"),
        (F.lit(sign) * F.col("race_id")).alias("_k2"),
        F.col("umaban").alias("_k3"),
        row.alias("_k4"),
        *[F.col(c).alias(f"past_{c}") for c in payload],
    )
    if depth is not None:
        # Grouped by horse first, so that days and the window over them share one exchange.
        days = starts.repartition("horse_id").groupBy("horse_id", date_col).agg(
            F.collect_list(F.struct(*[F.col(c) for c in entry_cols if c not in ("horse_id", date_col)])).alias("_entries"),
            F.collect_list(order_key).alias("_day"),
        )
        frame = (1, depth) if forward else (-depth, -1)
        w = Window.partitionBy("horse_id").orderBy(date_col).rowsBetween(*frame)
        near = F.slice(F.array_sort(F.flatten(F.collect_list("_day").over(w))), 1, depth)
        days = days.select("horse_id", date_col, "_entries", near.alias("_near"))
        out = (days
               .select("horse_id", date_col, F.explode("_entries").alias("_e"), "_near")
               .select("horse_id", date_col, "_e.*", (F.posexplode_outer if keep_unpaired else F.posexplode)("_near").alias("_pos", "_p")))
        out = out.withColumn("past_race_num", (F.col("_pos") + 1).cast("bigint"))
        return out.select(*entry_cols, *[F.col(f"_p.past_{c}").alias(f"past_{c}") for c in payload],
                          "past_race_num")
    # Both sides read places, whose last key reads all columns, so they share one exchange by horse.
    dated = starts.where(F.col("horse_id").isNotNull() & F.col(date_col).isNotNull()).repartition("horse_id").withColumn("_row", F.xxhash64(*starts.columns))
    career = Window.partitionBy("horse_id")
    placed = dated.withColumn("_p", order_key).withColumn("_place", F.row_number().over(career.orderBy("_p")))
    # The place of the last start of the same day: those after it are paired.
    placed = placed.withColumn("_day_end", F.max("_place").over(career.orderBy("_p._k1")))
    e = placed.select("_day_end", *entry_cols).alias("e")
    p = placed.select(F.col("horse_id").alias("_horse"), "_place", *[F.col(c).alias(f"past_{c}") for c in payload]).alias("p")
    joined = e.join(p, (F.col("horse_id") == F.col("_horse")) & (F.col("_place") > F.col("_day_end")))
    return joined.select(*[F.col(f"e.{c}") for c in entry_cols], *[f"p.past_{c}" for c in payload],
                         (F.col("_place") - F.col("_day_end")).cast("bigint").alias("past_race_num"))


def latest_starts_before(entries: DataFrame, date_col: str, starts: DataFrame, depth: int) -> DataFrame:
    """Add to each entry its horse's ``depth`` latest starts on days strictly before the entry's own date.

    ``entries`` has ``horse_id`` and ``date_col``; ``starts`` has ``horse_id``, ``race_date``, ``race_id``, ``umaban``
    and any others. Each pair has the entry's columns, the start as the struct ``past`` and ``past_race_num``
    (1 = latest); both are NULL in the one row of an entry without such a start. Starts are ordered by date descending,
    race_id descending, umaban ascending.

    Each race day of a horse carries its latest starts up to then, and an entry takes those of the last
    day before its own: one pass over each horse's days, without a join.
    """
    order = F.struct((-F.datediff("race_date", _epoch())).alias("k1"), (-F.col("race_id")).alias("k2"), F.col("umaban").alias("k3"),
                     F.struct(*starts.columns).alias("past"))
    wanted = entries.select("horse_id").where(F.col("horse_id").isNotNull()).dropDuplicates()
    days = starts.join(wanted, "horse_id", "left_semi").groupBy("horse_id", F.col("race_date").alias("_day")).agg(F.collect_list(order).alias("_starts"))
    lately = Window.partitionBy("horse_id").orderBy("_day").rowsBetween(1 - depth, 0)
    latest = F.slice(F.array_sort(F.flatten(F.collect_list("_starts").over(lately))), 1, depth)
    days = days.select("horse_id", "_day", F.lit(True).alias("_run"), latest.alias("_latest"), F.lit(None).alias("_entry"))
    asked = entries.select("horse_id", F.col(date_col).alias("_day"), F.lit(False).alias("_run"), F.lit(None).alias("_latest"),
                           F.struct(*entries.columns).alias("_entry"))
    # On its own day an entry comes before the horse's starts.
    before = Window.partitionBy("horse_id").orderBy("_day", "_run").rowsBetween(Window.unboundedPreceding, -1)
    known = days.unionByName(asked).withColumn("_latest", F.last("_latest", ignorenulls=True).over(before)).where(~F.col("_run"))
    found = known.select("_entry.*", F.posexplode_outer("_latest").alias("_n", "_start"))
    return found.select(*entries.columns, F.col("_start.past").alias("past"), (F.col("_n") + 1).cast("bigint").alias("past_race_num"))


def past_start_pairs(result: DataFrame, info: DataFrame, depth: int | None = None) -> DataFrame:
    """Each start with every strictly earlier start of its horse, newest first."""
    s = dated_starts(result, info, gaps=False)
    out = as_of_pairs(s, ["umaban"], depth)
    return out.select(F.col("race_id").alias("pred_race_id"), F.col("umaban").alias("pred_umaban"),
                      "horse_id", "past_race_id", "past_umaban", "past_race_num")


def future_start_pairs(result: DataFrame, info: DataFrame, depth: int | None = None) -> DataFrame:
    """Each start with every strictly later start of its horse, soonest first."""
    s = dated_starts(result, info, gaps=False)
    out = as_of_pairs(s, ["umaban"], depth, forward=True)
    return out.select(F.col("race_id").alias("pred_race_id"), F.col("umaban").alias("pred_umaban"),
                      "horse_id", F.col("past_race_id").alias("next_race_id"),
                      F.col("past_umaban").alias("next_umaban"), F.col("past_race_num").alias("next_race_num"))


def slice_history(result: DataFrame, info: DataFrame, n: int = 1) -> DataFrame:
    """For every entry, only its n-th latest earlier start."""
    pairs = past_start_pairs(result, info, depth=n)
    return pairs.filter(F.col("past_race_num") == n).drop("past_race_num")


def last_two_starts(result: DataFrame, info: DataFrame) -> DataFrame:
    """Every runner's last two earlier starts, gap to the winner and rest days."""
    s = dated_starts(result, info).select("race_id", "umaban", "horse_id", "race_date", "tyaku", "dif_time")
    out = as_of_pairs(s, ["tyaku", "dif_time"], depth=2)
    return out.select(
        F.col("race_id").alias("pred_race_id"), F.col("umaban").alias("pred_umaban"), "horse_id",
        F.col("race_date").alias("pred_race_date"), "past_race_num", "past_race_id", "past_race_date",
        "past_tyaku", "past_dif_time",
        F.datediff("race_date", "past_race_date").cast("bigint").alias("lotation"),
    )


def rest_days(result: DataFrame, info: DataFrame) -> DataFrame:
    """Days since each start's previous start of the same horse."""
    s = dated_starts(result, info, gaps=False).select(*RESULT_COLUMNS, "race_date")
    prev = as_of_pairs(s, [], depth=1, keep_unpaired=True)
    return prev.select("race_id", "umaban", "horse_id", "race_date",
                       F.col("past_race_id").alias("prev_race_id"),
                       F.datediff("race_date", "past_race_date").cast("bigint").alias("lotation"))


def last_n_starts(result: DataFrame, info: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` latest starts of every horse."""
    return recency_rank(result, info, n)


HISTORY_PAIR_COLUMNS = [
    "pred_race_id", "past_race_id", "horse_id", "horse_name", "past_race_num",
    "pred_tyaku", "pred_wakuban", "pred_umaban", "pred_horse_year", "pred_horse_sex", "pred_race_date",
    "pred_race_rank1", "pred_race_rank2", "pred_kind", "pred_distance", "pred_condition", "pred_place",
    "pred_horse_weight", "pred_dif_horse_weight",
    "past_tyaku", "past_wakuban", "past_umaban", "past_horse_sex", "past_horse_year", "past_kinryo",
    "past_time", "past_last3f", "past_p1", "past_p2", "past_p3", "past_p4", "past_horse_weight",
    "past_dif_horse_weight", "past_race_date", "past_race_rank1", "past_race_rank2", "past_distance",
    "past_kind", "past_condition", "past_place", "past_horse_count", "past_lap_time",
    "past_dif_time", "past_dif_time1", "past_dif_time2",
]

_PAST_FROM_START = ["tyaku", "wakuban", "umaban", "horse_sex", "horse_year", "kinryo", "time", "last3f",
                    "p1", "p2", "p3", "p4", "horse_weight", "dif_horse_weight", "race_date",
                    "race_rank1", "race_rank2", "distance", "kind", "condition", "place",
                    "horse_count", "lap_time", "dif_time", "dif_time1", "dif_time2"]


def history_starts(result: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct runner rows of stored races with header, race date and gaps.

    All race columns, the date included, are those of the race's one header.
    """
    gaps = with_race_gaps(distinct_results(result))
    return gaps.join(race_headers(info).drop("first_race_date"), "race_id")


def build_history_pairs(result: DataFrame, info: DataFrame, depth: int | None = None) -> DataFrame:
    """The 45-column history table: each start with each earlier start."""
    s = history_starts(result, info)
    pairs = as_of_pairs(s, _PAST_FROM_START, depth)
    pred = {
        "pred_race_id": "race_id", "pred_tyaku": "tyaku", "pred_wakuban": "wakuban",
        "pred_umaban": "umaban", "pred_horse_year": "horse_year", "pred_horse_sex": "horse_sex",
        "pred_race_date": "race_date", "pred_race_rank1": "race_rank1", "pred_race_rank2": "race_rank2",
        "pred_kind": "kind", "pred_distance": "distance", "pred_condition": "condition",
        "pred_place": "place", "pred_horse_weight": "horse_weight",
        "pred_dif_horse_weight": "dif_horse_weight",
    }
    cols = []
    for c in HISTORY_PAIR_COLUMNS:
        if c in pred:
            cols.append(F.col(pred[c]).alias(c))
        else:
            cols.append(F.col(c))
    return pairs.select(*cols)


#: Races whose entries share a file of the history table, so that a file's pairs are sorted in memory.
RACES_PER_FILE = 5_000


def write_history_pairs(pairs: DataFrame, race_ids: DataFrame, path: str) -> str:
    """Write the pairs table in export order as Parquet and return the path.

    The order is by entry race, runner number and past date descending. Files hold ranges of entry races, in the order of
    their names; the ranges are read off the small table of ``race_ids``, so that the pairs are worked out once.
    """
    races = race_ids.agg(F.approx_count_distinct("race_id")).first()[0]
    parts = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), races // RACES_PER_FILE, 2)
    bounds = race_ids.agg(F.percentile_approx("race_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or [0]
    ranges = Bucketizer(splits=[float("-inf"), *sorted({float(b) for b in bounds}), float("inf")], inputCol="pred_race_id", outputCol="_file")
    keys = [F.col("pred_race_id"), F.col("pred_umaban"), F.desc("past_race_date"), F.col("past_race_num")]
    dealt = ranges.transform(pairs).repartitionById(parts, F.col("_file").cast("int")).drop("_file")
    dealt.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return path


def starts_for_horses(result: DataFrame, info: DataFrame, horses: DataFrame) -> DataFrame:
    """Starts of the given horses with gaps computed over the full field first."""
    gaps = with_race_gaps(distinct_results(result))
    ids = horses.select("horse_id").where(F.col("horse_id").isNotNull()).dropDuplicates()
    kept = gaps.join(ids, "horse_id", "left_semi")
    return kept.join(race_dates(info), "race_id", "left").select(
        "race_id", "umaban", "horse_id", "race_date", "time", "dif_time")


def jockey_form(result: DataFrame, info: DataFrame) -> DataFrame:
    """Per start: the jockey's starts, wins and top-three finishes on strictly earlier days, and rates.

    A busy jockey rides a large share of all runners, so the running sums are
    not taken over starts: starts are first counted per jockey and race day
    (a map-side partial aggregation), the running window runs over those day
    rows, whose number per jockey is bounded by the calendar, and the day
    totals are joined back on (jockey, race_date). No task ever holds one
    jockey's whole career of starts. Starts without a jockey get NULLs.
    """
    s = dated_starts(result, info, gaps=False).select("race_id", "umaban", "horse_id", "jockey", "race_date", "tyaku")
    days = s.filter(F.col("jockey").isNotNull()).groupBy("jockey", "race_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("tyaku") == 1).alias("_w"),
        F.count_if(F.col("tyaku") <= 3).alias("_t"))
    before = Window.partitionBy("jockey").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("jockey", "race_date",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("prior_starts"),
                       F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("prior_wins"),
                       F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("prior_top3"))
    j = s.join(days, ["jockey", "race_date"], "left")
    n = F.col("prior_starts")
    return j.select("race_id", "umaban", "horse_id", "jockey", "race_date",
                    n.cast("bigint").alias("prior_starts"), F.col("prior_wins").cast("bigint").alias("prior_wins"),
                    F.col("prior_top3").cast("bigint").alias("prior_top3"),
                    F.try_divide(F.col("prior_wins").cast("double"), F.nullif(n, F.lit(0))).alias("win_rate"),
                    F.try_divide(F.col("prior_top3").cast("double"), F.nullif(n, F.lit(0))).alias("top3_rate"))


def horse_career_summary(result: DataFrame, info: DataFrame) -> DataFrame:
    """Per horse and race day: starts, wins and top-three finishes on earlier days, and the mean gap.

    The gap to the winner is taken over each whole race first. Starts are
    summed per horse-day, then a running window over the horse's days (not
    its starts) adds up what came strictly before; the mean gap ignores
    starts without a time.
    """
    s = dated_starts(result, info)
    days = s.groupBy("horse_id", "race_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("tyaku") == 1).alias("_w"),
        F.count_if(F.col("tyaku") <= 3).alias("_t"), F.sum("dif_time").alias("_g"),
        F.count("dif_time").alias("_gn"))
    before = Window.partitionBy("horse_id").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)

    def prior(c: str):
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    out = days.select("horse_id", "race_date", prior("_n").alias("prior_starts"), prior("_w").alias("prior_wins"),
                      prior("_t").alias("prior_top3"), F.sum("_g").over(before).alias("_gs"),
                      prior("_gn").alias("_gc"))
    return out.select("horse_id", "race_date", F.col("prior_starts").cast("bigint").alias("prior_starts"),
                      F.col("prior_wins").cast("bigint").alias("prior_wins"),
                      F.col("prior_top3").cast("bigint").alias("prior_top3"),
                      F.round(F.try_divide(F.col("_gs"), F.nullif(F.col("_gc"), F.lit(0)).cast("double")), 6)
                      .alias("mean_gap"))

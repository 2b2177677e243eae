"""Scores and picks: model vectors per runner, composite scores, seven picks.

Everything per race is an array expression over one row per race (a race's
field is at most eighteen runners), so picking is a single aggregation keyed
by ``race_id`` followed by a fold over seven steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cards import last_pre_start_snapshots

# Default vectors for a runner whose base model gave no output.
DEFAULT_FIVE_CLASS = [0.0, 0.0, 0.0, 0.005, 0.995]
DEFAULT_TOP3 = [0.1]

# Marks printed before picks 1 to 7.
PICK_MARKS = ["◎", "○", "▲", "△", "△", "△", "☆"]

PICK_COLUMNS = [f"no{i}" for i in range(1, 8)]


def _double_array(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def latest_model_rows(outputs: DataFrame, by: str = "umaban") -> DataFrame:
    """The latest model row of each runner number of a race, or of each horse with ``by="horse_id"``."""
    cols = [c for c in outputs.columns if c not in ("race_id", by)]
    agg = outputs.groupBy("race_id", by).agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", F.xxhash64(*cols))).alias("_m"))
    return agg.select("race_id", by, "_m.*")


def scoring_snapshots(snaps: DataFrame, outputs: DataFrame) -> DataFrame:
    """For each scored race: its latest pre-start snapshot, else its latest one."""
    races = outputs.select("race_id").dropDuplicates()
    return last_pre_start_snapshots(snaps.join(races, "race_id", "left_semi"), fallback_latest=True)


def roster_runners(snaps: DataFrame, outputs: DataFrame) -> DataFrame:
    """Runners of each scored race's roster snapshot."""
    s = scoring_snapshots(snaps, outputs)
    r = s.select("race_id", "race_day", F.posexplode("runners").alias("card_pos", "_r"))
    return r.select("race_id", "race_day", "card_pos", "_r.umaban", "_r.horse_id", "_r.horse_name")


def align_model_outputs(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Every roster runner with four model vectors, defaults for gaps."""
    roster = roster_runners(snaps, outputs)
    m = latest_model_rows(outputs.dropDuplicates()).select(
        "race_id", "umaban", "pred_model_1", "pred_model_2", "pred_model_3", "pred_model_4")
    j = roster.join(m, ["race_id", "umaban"], "left")
    return j.select(
        "race_id", "umaban", "horse_id",
        F.coalesce("pred_model_1", _double_array(DEFAULT_FIVE_CLASS)).alias("m1"),
        F.coalesce("pred_model_2", _double_array(DEFAULT_FIVE_CLASS)).alias("m2"),
        F.coalesce("pred_model_3", _double_array(DEFAULT_TOP3)).alias("m3"),
        F.col("pred_model_4").alias("stacked"),
    )


def composite_columns(a: Column, b: Column, c: Column, j: Column) -> dict[str, Column]:
    """The seven composite scores from the four vectors (zero-based indexes)."""
    def g(v: Column, i: int) -> Column:
        return F.try_element_at(v, F.lit(i + 1))

    a0, a1, a2, a3, a4 = (g(a, i) for i in range(5))
    b0, b1, b2, b3, b4 = (g(b, i) for i in range(5))
    c0 = g(c, 0)
    j0, j1, j2 = (g(j, i) for i in range(3))
    out = {
        "result1": 1.5 * j0 + a0 + a1 + b0 + b1 + c0,
        "result2": 1.5 * j1 + a0 + a1 + a2 + b0 + b1 + b2 + c0,
        "result3": j0 + j1,
        "result4": (a3 + a4 + j2) / 3,
        "result5": (b3 + b4 + j2) / 3,
        "result6": ((1 - c0) + j2) / 2,
        "result7": a3 + a4 + b3 + b4 + (1 - c0) + j2,
    }
    return {k: F.when(j.isNotNull(), v) for k, v in out.items()}


def with_composite_scores(aligned: DataFrame) -> DataFrame:
    cols = composite_columns(F.col("m1"), F.col("m2"), F.col("m3"), F.col("stacked"))
    return aligned.select("*", *[v.alias(k) for k, v in cols.items()])


def composite_scores(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Seven composite scores for every roster runner."""
    s = with_composite_scores(align_model_outputs(outputs, snaps))
    return s.select("race_id", "umaban", "horse_id", *[f"result{i}" for i in range(1, 8)])


def pick_sequence(field: Column) -> Column:
    """Seven picks from an array of ``struct(umaban, scores)``.

    Step i takes, among runners not yet picked with a non-NULL score i, the
    maximum for steps 1 to 3 and the minimum for steps 4 to 7. Comparing
    ``struct(score, umaban)`` gives the greater umaban on a tie for a maximum
    and the smaller one for a minimum. A step with no runner left is NULL.
    """
    start = F.struct(field.alias("rem"), F.array().cast("array<bigint>").alias("picks"))

    def step(acc: Column, i: Column) -> Column:
        cand = F.filter(F.transform(acc["rem"], lambda r: F.struct(F.element_at(r["scores"], i).alias("s"),
                                                                    r["umaban"].alias("u"))),
                        lambda x: x["s"].isNotNull())
        best = F.when(i <= 3, F.array_max(cand)).otherwise(F.array_min(cand))

        def without(pick: Column) -> Column:
            rem = F.filter(acc["rem"], lambda r: ~F.coalesce(r["umaban"] == pick, F.lit(False)))
            return F.struct(rem.alias("rem"), F.concat(acc["picks"], F.array(pick)).alias("picks"))

        # As the element of an array, the pick is found once and not again for each runner.
        return F.get(F.transform(F.array(best["u"]), without), 0)

    return F.aggregate(F.sequence(F.lit(1), F.lit(7)), start, step)["picks"]


def picks_from_scores(scores: DataFrame) -> DataFrame:
    """One row per race with ``no1..no7`` from per-runner ``result1..7``."""
    runner = F.struct(F.col("umaban").alias("umaban"),
                      F.array(*[F.col(f"result{i}") for i in range(1, 8)]).alias("scores"))
    per_race = scores.groupBy("race_id").agg(F.collect_list(runner).alias("_field"))
    p = per_race.select("race_id", pick_sequence(F.col("_field")).alias("_p"))
    return p.select("race_id", *[F.get("_p", i).alias(f"no{i + 1}") for i in range(7)])


def select_picks(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Seven distinct picks per scored race."""
    return picks_from_scores(composite_scores(outputs, snaps))


def race_roster(snaps: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per scored race: header and sorted distinct runners of the roster snapshot."""
    s = scoring_snapshots(snaps, outputs)
    runners = F.sort_array(F.array_distinct(F.transform(
        "runners", lambda r: F.struct(r["umaban"].alias("umaban"), r["horse_id"].alias("horse_id"),
                                      r["horse_name"].alias("horse_name")))))
    return s.select("race_id", "race_day", "race_num", "race_name", "place", runners.alias("runners"))


def pick_message(day: Column, place: Column, race_num: Column, race_name: Column,
                 picks: list[Column], runners: Column) -> Column:
    """Header line and one ``<mark> <umaban>:<horse_name>`` line per pick."""
    header = F.concat(F.date_format(day, "yyyy/MM/dd"), F.lit("::"), F.coalesce(place, F.lit("")), F.lit(" "),
                      F.coalesce(race_num.cast("string"), F.lit("")), F.lit("R "),
                      F.coalesce(race_name, F.lit("")), F.lit("\n"))
    lines = []
    for mark, p in zip(PICK_MARKS, picks):
        name = F.filter(runners, lambda r: r["umaban"] == p)[0]["horse_name"]
        line = F.concat(F.lit(f"{mark} "), p.cast("string"), F.lit(":"), F.coalesce(name, F.lit("")), F.lit("\n"))
        lines.append(F.when(p.isNotNull(), line).otherwise(F.lit("")))
    return F.concat(header, *lines)


def picks_with_roster(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Picks joined to the roster header and runners (one row per race)."""
    return select_picks(outputs, snaps).join(race_roster(snaps, outputs), "race_id")


def pick_messages(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    """The published text of each race's seven picks."""
    j = picks_with_roster(outputs, snaps)
    msg = pick_message(F.col("race_day"), F.col("place"), F.col("race_num"), F.col("race_name"),
                       [F.col(c) for c in PICK_COLUMNS], F.col("runners"))
    return j.select("race_id", msg.alias("message"))


def pick_array() -> Column:
    return F.array(*[F.col(c) for c in PICK_COLUMNS])


def quinella_ticket_array(picks: Column) -> Column:
    """Distinct sorted pairs of picks that hold one of the first three."""
    tops = F.slice(picks, 1, 3)
    pairs = F.flatten(F.transform(tops, lambda x: F.transform(picks, lambda y: F.array_sort(F.array(x, y)))))
    ok = F.filter(pairs, lambda p: p[0].isNotNull() & p[1].isNotNull() & (p[0] != p[1]))
    return F.array_distinct(ok)


# Index triples (0-based) of all 35 ways to choose three of seven picks.
_TRIPLES = [(i, j, k) for i in range(7) for j in range(i + 1, 7) for k in range(j + 1, 7)]


def trio_ticket_array(picks: Column) -> Column:
    """Distinct sorted triples of different picks that hold the first or second."""
    triples = F.array(*[F.array(F.get(picks, i), F.get(picks, j), F.get(picks, k)) for i, j, k in _TRIPLES])
    first2 = F.slice(picks, 1, 2)
    ok = F.filter(triples, lambda t: F.forall(t, lambda x: x.isNotNull())
                  & (t[0] != t[1]) & (t[0] != t[2]) & (t[1] != t[2])
                  & F.exists(t, lambda x: F.array_contains(first2, x)))
    return F.array_distinct(F.transform(ok, lambda t: F.array_sort(t)))


def quinella_tickets(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    p = select_picks(outputs, snaps)
    t = p.select("race_id", F.explode(quinella_ticket_array(pick_array())).alias("_t"))
    return t.select("race_id", F.col("_t")[0].alias("horse_a"), F.col("_t")[1].alias("horse_b"))


def trio_tickets(outputs: DataFrame, snaps: DataFrame) -> DataFrame:
    p = select_picks(outputs, snaps)
    t = p.select("race_id", F.explode(trio_ticket_array(pick_array())).alias("_t"))
    return t.select("race_id", F.col("_t")[0].alias("horse_a"), F.col("_t")[1].alias("horse_b"),
                    F.col("_t")[2].alias("horse_c"))

"""Settlement of picks against payouts and the hit-and-return report.

Payout rows are gathered into one row per race (a race pays a handful of
lines), joined once to the picks by ``race_id``, and every bet is settled
with array expressions on that row. Combinations compare as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .picks import PICK_COLUMNS, pick_array, quinella_ticket_array, trio_ticket_array

# Bet types settled by the report, with the runners per winning combination.
BET_GROUP_SIZES = {"tan": 1, "fuku": 1, "umaren": 2, "wide": 2, "umatan": 2, "sanrenfuku": 3, "sanrentan": 3}

SETTLEMENT_COLUMNS = [f"{b}_{s}" for b in BET_GROUP_SIZES for s in ("u", "p")]


def _line_key(h: str) -> Column:
    return F.struct(F.col(h).isNull().alias("n"), F.col(h).alias("v"))


def settlement_arrays(pay: DataFrame) -> DataFrame:
    """Per race: flat winner and payout arrays for the seven bet types.

    Lines are ordered by horse_1, horse_2, horse_3 ascending with NULL last;
    an absent bet type gives empty arrays.
    """
    p = pay.dropDuplicates()
    line = F.struct(_line_key("horse_1").alias("k1"), _line_key("horse_2").alias("k2"),
                    _line_key("horse_3").alias("k3"), F.col("pay").alias("pay"),
                    F.array("horse_1", "horse_2", "horse_3").alias("h"))
    aggs = [F.sort_array(F.collect_list(F.when(F.col("indicator") == b, line))).alias(b) for b in BET_GROUP_SIZES]
    g = p.groupBy("race_id").agg(*aggs)
    cols = []
    for b in BET_GROUP_SIZES:
        cols.append(F.flatten(F.transform(b, lambda ln: F.filter(ln["h"], lambda x: x.isNotNull()))).alias(f"{b}_u"))
        cols.append(F.transform(b, lambda ln: ln["pay"]).alias(f"{b}_p"))
    return g.select("race_id", *cols)


def complete_lines(pay: DataFrame) -> DataFrame:
    """Payout lines that name exactly as many runners as their bet type needs, from the first slot on.

    One incomplete line would shift all later combinations of its race.
    """
    runners = F.try_element_at(F.create_map(*(F.lit(x) for pair in BET_GROUP_SIZES.items() for x in pair)), F.col("indicator"))
    slots = [F.col(f"horse_{i}").isNotNull() == (runners >= i) for i in (1, 2, 3)]
    return pay.where(slots[0] & slots[1] & slots[2])


def unnest_payouts(settled: DataFrame) -> DataFrame:
    """Flat arrays back to one payout row per winning combination."""
    def lines(bet: str, size: int) -> Column:
        return F.transform(f"{bet}_p", lambda pay, i: F.struct(
            F.lit(bet).alias("indicator"), F.slice(f"{bet}_u", i * size + 1, F.lit(size)).alias("h"), pay.alias("pay")))

    line = F.explode(F.concat(*(lines(bet, size) for bet, size in BET_GROUP_SIZES.items()))).alias("line")
    return settled.select("race_id", line).select(
        "race_id", "line.indicator", *(F.get("line.h", F.lit(i)).alias(f"horse_{i + 1}") for i in range(3)), "line.pay")


def payouts_of(races: DataFrame, pay: DataFrame) -> DataFrame:
    """The payout rows of some races. Most stored races have no picks, so their payouts need not be gathered to settle any."""
    return pay.join(races.select("race_id").dropDuplicates(), "race_id", "left_semi")


def payout_summary(pay: DataFrame) -> DataFrame:
    """Per race: distinct win, quinella and trio lines for settling."""
    p = pay.dropDuplicates()

    def lines(ind: str, horses: list[str]) -> Column:
        combo = F.array_sort(F.array(*horses)) if len(horses) > 1 else F.array(*horses)
        return F.collect_list(F.when(F.col("indicator") == ind, F.struct(combo.alias("c"), F.col("pay").alias("pay"))))

    return p.groupBy("race_id").agg(
        lines("tan", ["horse_1"]).alias("tan_lines"),
        lines("umaren", ["horse_1", "horse_2"]).alias("umaren_lines"),
        F.collect_list(F.when(F.col("indicator") == "umaren", F.array("horse_1", "horse_2"))).alias("umaren_raw"),
        lines("sanrenfuku", ["horse_1", "horse_2", "horse_3"]).alias("trio_lines"),
    )


def _sum_pay(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["pay"], F.lit(0)))


def settle(picks: DataFrame, pay: DataFrame) -> DataFrame:
    """Every bet of every settled race (a picked race with payout rows)."""
    tickets = {"_quinellas": quinella_ticket_array(pick_array()), "_trios": trio_ticket_array(pick_array())}
    j = picks.join(payout_summary(pay), "race_id").withColumns(tickets)
    no1 = F.col("no1")
    win_lines = F.filter("tan_lines", lambda x: x["c"][0] == no1)
    q_tickets, t_tickets = F.col("_quinellas"), F.col("_trios")

    def held(lines: Column, tickets: Column) -> Column:
        return F.filter(lines, lambda x: F.coalesce(F.array_contains(tickets, x["c"]), F.lit(False)))

    def ren(p: Column) -> Column:
        return F.coalesce(F.exists("umaren_raw", lambda x: (x[0] == p) | (x[1] == p)), F.lit(False))

    return j.select(
        *[c for c in picks.columns],
        (F.size(win_lines) > 0).alias("win_hit"),
        _sum_pay(win_lines).alias("win_return"),
        ren(F.col("no1")).alias("ren1"), ren(F.col("no2")).alias("ren2"), ren(F.col("no3")).alias("ren3"),
        F.size(q_tickets).cast("bigint").alias("q_tickets"),
        _sum_pay(held(F.col("umaren_lines"), q_tickets)).alias("q_payout"),
        F.size(t_tickets).cast("bigint").alias("t_tickets"),
        _sum_pay(held(F.col("trio_lines"), t_tickets)).alias("t_payout"),
    )


def _rate(x: Column) -> Column:
    return F.round(x, 2)


def report(settled: DataFrame, by: list[str]) -> DataFrame:
    """Races, hit rates and return rates per group, rounded to 2 decimals."""
    n = F.count(F.lit(1))

    def share(flag: str) -> Column:
        return _rate(100.0 * F.count_if(F.col(flag)) / n)

    q_stake = F.sum(F.col("q_tickets") * 100)
    t_stake = F.sum(F.col("t_tickets") * 100)
    return settled.groupBy(*by).agg(
        n.alias("races"),
        share("win_hit").alias("win_rate"),
        share("ren1").alias("ren1_rate"), share("ren2").alias("ren2_rate"), share("ren3").alias("ren3_rate"),
        _rate(100.0 * F.sum("win_return") / (100.0 * n)).alias("win_return_rate"),
        _rate(F.try_divide(100.0 * F.sum("q_payout"), F.nullif(q_stake, F.lit(0)).cast("double"))).alias("quinella_return_rate"),
        _rate(F.try_divide(100.0 * F.sum("t_payout"), F.nullif(t_stake, F.lit(0)).cast("double"))).alias("trio_return_rate"),
    )


def _fmt_rate(c: Column) -> Column:
    """Shortest decimal of a rounded rate with at least one decimal; NULL is ``None``."""
    s = F.regexp_replace(F.format_number(c, 2).cast("string"), ",", "")
    s = F.regexp_replace(s, "0$", "")
    s = F.regexp_replace(s, r"\.$", ".0")
    return F.coalesce(s, F.lit("None"))


def report_message(day: Column, races: Column, rates: dict[str, Column]) -> Column:
    """The eight-line daily summary text."""
    sp = "　"
    return F.concat_ws(
        "\n",
        F.concat(F.date_format(day, "yyyy/MM/dd"), F.lit("::対象レース数:"), races.cast("string"), F.lit("R")),
        F.lit("1着内率"),
        F.concat(F.lit("◎:"), _fmt_rate(rates["win_rate"]), F.lit("%")),
        F.lit("連対率"),
        F.concat(F.lit("◎:"), _fmt_rate(rates["ren1_rate"]), F.lit(f"%{sp}○:"), _fmt_rate(rates["ren2_rate"]),
                 F.lit(f"%{sp}▲:"), _fmt_rate(rates["ren3_rate"]), F.lit("%")),
        F.concat(F.lit("単勝回収率 "), _fmt_rate(rates["win_return_rate"]), F.lit("%")),
        F.concat(F.lit("馬連回収率 "), _fmt_rate(rates["quinella_return_rate"]), F.lit("%")),
        F.concat(F.lit("三連複回収率 "), _fmt_rate(rates["trio_return_rate"]), F.lit("%")),
    )


REPORT_COLUMNS = ["races", "win_rate", "ren1_rate", "ren2_rate", "ren3_rate",
                  "win_return_rate", "quinella_return_rate", "trio_return_rate"]

__all__ = ["PICK_COLUMNS", "settlement_arrays", "unnest_payouts", "settle", "report", "report_message"]

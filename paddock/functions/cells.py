"""Typing of printed runner cells: sex and age, body weight, time, corners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Horse sexes as printed: colt/horse, filly/mare, gelding.
SEXES = ["牡", "牝", "セ"]

_WEIGHT = r"^\s*(\d+)\s*\(\s*([+-]?\d+)\s*\)\s*$"


def horse_sex(sex_age: Column) -> Column:
    """First of 牡 牝 セ in the sex-and-age cell; NULL if none."""
    return F.nullif(F.regexp_extract(sex_age, "(牡|牝|セ)", 1), F.lit(""))


def horse_year(sex_age: Column) -> Column:
    """Age: the digit run of the sex-and-age cell."""
    return F.nullif(F.regexp_extract(sex_age, r"(\d+)", 1), F.lit("")).try_cast("bigint")


def body_weight(cell: Column) -> Column:
    """``480(+4)`` gives 480; anything without a bracketed change gives NULL."""
    return F.nullif(F.regexp_extract(cell, _WEIGHT, 1), F.lit("")).try_cast("bigint")


def weight_change(cell: Column) -> Column:
    """``480(+4)`` gives 4, ``480(0)`` gives 0; otherwise NULL."""
    return F.nullif(F.regexp_extract(cell, _WEIGHT, 2), F.lit("")).try_cast("bigint")


def race_time_seconds(cell: Column) -> Column:
    """``m:ss.f`` as seconds; NULL without a colon."""
    m = F.regexp_extract(cell, r"^\s*(\d+):(\d+(?:\.\d+)?)\s*$", 1)
    s = F.regexp_extract(cell, r"^\s*(\d+):(\d+(?:\.\d+)?)\s*$", 2)
    return F.when(m != "", m.try_cast("double") * 60 + s.try_cast("double"))


def corner_positions(cell: Column) -> list[Column]:
    """Printed corners ``a-b-c`` right-aligned into four BIGINT columns.

    With k parts (1 to 4) they fill corners 5-k to 4 and the leading ones are 0.
    An empty or NULL cell, more than four parts or a non-numeric part gives
    all four 0.
    """
    parts = F.split(F.trim(cell), "-")
    n = F.size(parts)
    ok = (F.trim(cell) != "") & (n >= 1) & (n <= 4) & F.forall(parts, lambda p: p.rlike(r"^\d+$"))
    ok = F.coalesce(ok, F.lit(False))
    out = []
    for i in range(1, 5):
        # corner i takes part (i - (4 - n)), 1-based
        idx = F.lit(i) - (F.lit(4) - n)
        v = F.when(idx >= 1, F.try_element_at(parts, idx.cast("int")).try_cast("bigint"))
        out.append(F.when(ok, F.coalesce(v, F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")))
    return out

"""Column expressions that clean race text.

All are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten national (JRA) venues, in the order of their category codes.
NATIONAL_VENUES = ["東京", "中山", "阪神", "京都", "小倉", "新潟", "福島", "中京", "札幌", "函館"]

# Age conditions; longer names first so that the longer one wins at a position.
AGE_CONDITIONS = ["3歳以上", "4歳以上", "2歳", "3歳"]

# Race classes as printed, old names (before 2019-06) and new names.
RACE_CLASSES = [
    "新馬", "未勝利", "500万下", "1000万下", "1600万下",
    "1勝クラス", "2勝クラス", "3勝クラス", "オープン",
]

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Any white space: ASCII, no-break space, full-width space and other separators.
WHITE_SPACE = r"[\s\p{Z}]"


def strip_all_space(c: Column) -> Column:
    """Remove every white-space character, no-break and full-width included."""
    return F.regexp_replace(c, WHITE_SPACE, "")


def fold_digits(c: Column) -> Column:
    """Turn full-width digits into ASCII digits."""
    return F.translate(c, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def clean_text(c: Column) -> Column:
    """White space removed and digits folded: the form text is compared in."""
    return fold_digits(strip_all_space(c))


def first_of(c: Column, words: list[str]) -> Column:
    """The first (leftmost) of ``words`` found in ``c``; NULL when none is."""
    pattern = "(" + "|".join(words) + ")"
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def normalize_kind(c: Column) -> Column:
    """Surface without white space, ``ダート`` folded to ``ダ``; empty gives NULL."""
    k = F.regexp_replace(strip_all_space(c), "ダート", "ダ")
    return F.nullif(k, F.lit(""))


def decode_entities(c: Column) -> Column:
    """Decode the HTML entities that race pages use."""
    out = c
    for ent, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"),
                    ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def strip_tags(c: Column) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded."""
    return decode_entities(F.regexp_replace(c, "<[^>]*>", ""))


def digits_of(c: Column) -> Column:
    """The first run of ASCII digits as a BIGINT, NULL when there is none."""
    return F.nullif(F.regexp_extract(c, r"(\d+)", 1), F.lit("")).try_cast("bigint")

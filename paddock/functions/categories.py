"""The fixed category dictionaries that turn race text into model codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_all_space

# Category codes; synonyms share a code. Any other value encodes to NULL.
SEX_CODES = {"牝": 0, "牡": 1, "セ": 2}
PLACE_CODES = {"東京": 0, "中山": 1, "阪神": 2, "京都": 3, "小倉": 4,
               "新潟": 5, "福島": 6, "中京": 7, "札幌": 8, "函館": 9}
CONDITION_CODES = {"良": 0, "稍重": 1, "稍": 1, "重": 2, "不良": 3, "不": 3}
RANK1_CODES = {"2歳": 0, "3歳": 1, "3歳以上": 2, "4歳以上": 3}
RANK2_CODES = {"新馬": 0, "未勝利": 1, "500万下": 2, "1勝クラス": 2,
               "1000万下": 3, "2勝クラス": 3, "1600万下": 4, "3勝クラス": 4, "オープン": 5}
KIND_CODES = {"芝": 0, "ダ": 1, "ダート": 1}

CODES = {
    "horse_sex": SEX_CODES,
    "place": PLACE_CODES,
    "condition": CONDITION_CODES,
    "race_rank1": RANK1_CODES,
    "race_rank2": RANK2_CODES,
    "kind": KIND_CODES,
}


def encode(c: Column, codes: dict[str, int]) -> Column:
    """Code of ``c`` (white space removed) in ``codes``; NULL when unknown."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.try_element_at(m, strip_all_space(c))


def decode_place(code: Column) -> Column:
    """Venue name of a place code."""
    m = F.create_map(*[x for k, v in PLACE_CODES.items() for x in (F.lit(v).cast("bigint"), F.lit(k))])
    return F.try_element_at(m, code)

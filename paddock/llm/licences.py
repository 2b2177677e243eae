"""Find licence statements in documents.

Documents and licence templates are reduced to their lower-cased words. A run of
words, which may lie inside a line or cross several, is compared with a template
by Dice's coefficient of the sets of neighbouring word pairs: twice the shared
pairs over the pairs of both. A run can only reach a coefficient if it is of
fitting size and has enough of the template's pairs, so only places where these
lie close together are compared. Of overlapping runs the closest counts.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.licence_texts import TEMPLATES

DICE = 0.8
FOUND = "array<struct<line: int, licence: string, dice: double>>"


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words of a template; a single word makes one by itself."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({" ".join(words[i:i + 2]) for i in range(max(1, len(words) - 1))} - {""})


def _words(text: Column) -> Column:
    """All words of a text in order, each with its line's number from 1."""
    def of_line(line: Column, at: Column) -> Column:
        return F.transform(F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
                           lambda w: F.struct(w.alias("word"), (at + 1).alias("line")))

    return F.flatten(F.transform(F.split(text, "\n"), of_line))


def _known_pairs(words: Column, known: set[str]) -> Column:
    """The pairs that some template has: ``pair``, the place ``at`` of its first word, and that word's ``line``."""
    def found(text) -> Column:
        pairs = F.transform(words, lambda w, i: F.struct(text(w, i).alias("pair"), i.alias("at"), w["line"].alias("line")))
        return F.filter(pairs, lambda p: p["pair"].isin(sorted(known)))

    pairs = found(lambda w, i: F.concat(w["word"], F.lit(" "), F.get(words, i + 1)["word"]))
    return F.concat(pairs, found(lambda w, i: w["word"])) if any(" " not in k for k in known) else pairs


def _runs(pairs: Column, order: int, licence: str, own: list[str], dice: float) -> Column:
    """For each place where a run close enough to a template may begin, the closest run from there.

    A further pair of the template right beside a run never lowers its coefficient.
    So runs begin and end where unbroken stretches of such pairs do.
    """
    least, most_others = math.ceil(len(own) * dice / (2 - dice) - 1e-9), int(2 * len(own) * (1 - dice) / dice + 1e-9)

    def place(hits: Column, i: Column) -> Column:
        return F.get(hits, i)["at"]

    def others(hits: Column, first: Column, last: Column) -> Column:
        """Pairs between two of the template's that it lacks."""
        return place(hits, last) - place(hits, first) - (last - first)

    def run(hits: Column, first: Column, last: Column) -> Column:
        shared = F.size(F.array_distinct(F.transform(F.slice(hits, first + 1, last - first + 1), lambda h: h["pair"])))
        return _let(shared, lambda n: F.struct(
            (2 * n / (others(hits, first, last) + n + len(own))).alias("dice"), n.alias("shared"), F.lit(-order).alias("order"),
            place(hits, first).alias("first"), place(hits, last).alias("last"), F.get(hits, first)["line"].alias("line"), F.lit(licence).alias("licence")))

    def compare(hits: Column, firsts: Column, lasts: Column) -> Column:
        def closest_from(first: Column, i: Column) -> Column:
            near = F.filter(F.slice(lasts, i + 1, most_others + 1), lambda e: (e - first + 1 >= least) & (others(hits, first, e) <= most_others))
            return F.array_max(F.transform(near, lambda e: run(hits, first, e)))

        def closest(first: Column, i: Column) -> Column:
            return F.when(others(hits, first, first + least - 1) <= most_others, closest_from(first, i))

        return F.filter(F.transform(firsts, closest), lambda r: r["dice"] >= dice)

    def search(hits: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hits) - 1)
        firsts = F.filter(places, lambda k: (k == 0) | (place(hits, k) - place(hits, k - 1) > 1))
        lasts = F.filter(places, lambda k: (k == F.size(hits) - 1) | (place(hits, k + 1) - place(hits, k) > 1))
        return F.when(F.size(hits) >= least, _let(firsts, lambda a: _let(lasts, lambda b: compare(hits, a, b))))

    return F.coalesce(_let(F.filter(pairs, lambda p: p["pair"].isin(own)), search), F.array())


def _apart(runs: Column) -> Column:
    """The closest runs that don't overlap."""
    kind = "array<struct<dice: double, shared: int, order: int, first: int, last: int, line: int, licence: string>>"
    return F.aggregate(F.sort_array(runs.cast(kind), asc=False), F.array().cast(kind), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["first"] <= r["last"]) & (r["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(r))))


def find_licences(documents: DataFrame, *, text_column: str = "text", templates: dict[str, str | list[str]] | None = None,
                  dice: float = DICE) -> DataFrame:
    """Add ``licences``: for each statement of one, the line from 1 where it begins, the closest licence and the coefficient.

    A licence may have several templates. Of licences equally close, the one with
    more shared pairs counts, then the first by name. Texts that are null, empty
    or without a statement have an empty array.
    """
    named = sorted((TEMPLATES if templates is None else templates).items())
    known = [(name, template_pairs(text)) for name, texts in named for text in ([texts] if isinstance(texts, str) else texts)]
    known = [(name, pairs) for name, pairs in known if pairs]
    kept = [c for c in documents.columns if c.lower() != "licences"]
    if not known:
        return documents.select(*kept, F.array().cast(FOUND).alias("licences"))

    def search(pairs: Column) -> Column:
        runs = F.flatten(F.array(*(_runs(pairs, i, name, own, dice) for i, (name, own) in enumerate(known))))
        return F.when(F.size(pairs) > 0, _apart(runs))

    everything = {p for _, pairs in known for p in pairs}
    found = _let(_words(F.coalesce(F.col(text_column), F.lit(""))), lambda words: _let(_known_pairs(words, everything), search))
    statements = F.transform(F.array_sort(F.transform(F.coalesce(found, F.array()), lambda r: F.struct(r["first"], r["line"], r["licence"], r["dice"]))),
                             lambda r: F.struct(r["line"].alias("line"), r["licence"].alias("licence"), r["dice"].alias("dice")))
    return documents.select(*kept, statements.cast(FOUND).alias("licences"))

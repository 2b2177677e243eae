"""Find and mask personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns and their checks give the certain spans. Looser patterns offer
more candidates, such as a phone number written right before a card number. On
every candidate four labelers vote: a format, a check of its digits, a gazetteer
of prefixes and endings, and the words before it. None is right every time, and
no span has a label, so expectation-maximisation estimates from the votes' counts
how reliable each labeler is. These reliabilities are the weights of the linear
classifier that accepts or rejects each further span.

All text work is native expressions; the driver sees only the counts of the
sixteen vote patterns of each kind.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results

VOTES = ["format", "digits", "gazetteer", "context"]
CONTEXT_CHARS = 40
#: Matches whose places are added up at once; a text of n of them takes n * PLACED + n^2 / PLACED^2 steps.
PLACED = 256
#: In this encoding every character has four bytes, so that cutting out a few takes no search for them.
WIDE = "UTF-32"


@dataclass(frozen=True)
class Kind:
    """What tells one kind of personal data: patterns as Java writes them, and a hint that a text may hold any."""

    name: str
    hint: str
    pattern: str
    further: str
    format: str
    gazetteer: str
    context: str


KINDS = [
    Kind("email", "@|\\bat\\b",
         r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"(?i)\b[a-z0-9._%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?: ?[\[(]dot[\])] ?[a-z0-9-]+)+",
         r"^[^@]+@[^@]+$", r"(?i)[.\])] ?(com|org|net|edu|gov|de|fr|es|uk|it|jp|io|info)$", r"(?i)mail|contact|write|reach"),
    Kind("ip", "[0-9]",
         r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         r"(?<![0-9.])[0-9]{1,3}(?: ?\[?\.\]? ?[0-9]{1,3}){3}(?![0-9.])",
         r"^[0-9.]+$", r"^(?!0|127|2[4-5][0-9])", r"(?i)\bip\b|server|host|address|login"),
    Kind("card", "[0-9]",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
         r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
         r"^[0-9]{16}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", r"^(4|5[1-5]|2[2-7]|3[47]|6)", r"(?i)card|visa|credit|pay"),
    Kind("phone", "\\+[0-9]|\\)",
         r"\+[0-9][ ().0-9-]+[0-9]",
         r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
         r"^\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}$", r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
         r"(?i)phone|tel|call|mobile|fax|contact"),
]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_valid(kind: str, text: Column) -> Column:
    """The check that a match of the kind must pass."""
    if kind == "ip":
        return F.forall(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it stands in there."""
    return F.transform(F.array(value), use)[0]


def _cut(wide: Column, start: Column, stop: Column) -> Column:
    """Characters from start to stop of a text in the wide encoding."""
    return F.decode(F.substring(wide, 4 * start + 1, 4 * (stop - start)), WIDE)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place in the text, from the lengths of what lies between matches.

    Places are added up within blocks of matches, from where each block begins.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, stop: int, text: string>>")

    def end(at: Column, pair: Column) -> Column:
        return at + F.length(pair["gap"]) + F.length(pair["text"])

    def step(done: Column, pair: Column) -> Column:
        stop = end(done["at"], pair)
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(F.struct(
            (stop - F.length(pair["text"])).alias("start"), stop.alias("stop"), pair["text"].alias("text")))).alias("spans"))

    def placed(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(PLACED)), lambda first: F.slice(pairs, first, PLACED))
        return _with(blocks, lambda known: F.flatten(F.zip_with(known, begins(known), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), none.alias("spans")), step, lambda r: r["spans"]))))

    def begins(blocks: Column) -> Column:
        lengths = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: F.aggregate(block, F.lit(0), end))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("text")))
    return F.when(F.size(found) == 0, none).otherwise(_with(pairs, placed))


def _votes(kind: Kind, wide: Column, span: Column) -> list[Column]:
    before = _cut(wide, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
    return [span["text"].rlike(kind.format), is_valid(kind.name, span["text"]), span["text"].rlike(kind.gazetteer), before.rlike(kind.context)]


def _candidates(text: Column) -> Column:
    """Spans of every kind: certain ones, and others with the votes on them."""
    none = F.array().cast(f"array<struct<kind: string, start: int, stop: int, certain: boolean, {', '.join(f'{v}: boolean' for v in VOTES)}>>")

    def voted(kind: Kind, pattern: str, certain: bool) -> Column:
        def each(spans: Column) -> Column:
            return _with(F.encode(text, WIDE), lambda wide: F.transform(spans, lambda s: _candidate(
                kind, wide, s, is_valid(kind.name, s["text"]) if certain else F.lit(False))))
        return _with(_matches(text, pattern), lambda spans: F.when(F.size(spans) > 0, each(spans)).otherwise(none))

    def of(kind: Kind) -> Column:
        return F.when(text.rlike(kind.hint), F.concat(voted(kind, kind.pattern, True), voted(kind, kind.further, False)))

    return F.concat(*(F.coalesce(of(kind), none) for kind in KINDS))


def _candidate(kind: Kind, wide: Column, span: Column, certain: Column) -> Column:
    return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"), certain.alias("certain"),
                    *(v.alias(n) for n, v in zip(VOTES, _votes(kind, wide, span), strict=True)))


def estimate_reliability(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> list[float]:
    """Weights of a linear classifier from how often each pattern of votes occurs: the bias, then what a yes and a no of each labeler add.

    Expectation-maximisation for two unseen classes whose labelers err independently, with a few imagined votes so that none is beyond doubt.
    """
    n = len(VOTES)
    share, yes = 0.5, [[0.2] * n, [0.8] * n]
    for _ in range(rounds):
        weight = [1.0, 1.0]
        votes = [[0.4] * n, [1.6] * n]
        for pattern, count in patterns:
            chance = [1 - share, share]
            for c in (0, 1):
                for i, v in enumerate(pattern):
                    chance[c] *= yes[c][i] if v else 1 - yes[c][i]
            true = chance[1] / sum(chance)
            for c, p in ((0, 1 - true), (1, true)):
                weight[c] += count * p
                for i, v in enumerate(pattern):
                    votes[c][i] += count * p * v
        share = weight[1] / sum(weight)
        yes = [[v / (weight[c] + 1) for v in votes[c]] for c in (0, 1)]
    return [math.log(share / (1 - share)), *(math.log(t / f) for i in range(n) for t, f in (
        (yes[1][i], yes[0][i]), (1 - yes[1][i], 1 - yes[0][i])))]


def find_personal_data(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add ``certain_spans`` and ``spans``: kind, start and stop of personal data in every whole text.

    Places count code points from 0, the stop excluded; spans are in order of
    kind (email, ip, card, phone), then place. ``spans`` has the certain ones
    and those that the classifier accepts; of these none overlaps a certain one of its kind. A null text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.select(F.explode(_candidates(text)).alias("c")).groupBy("c.kind", *(f"c.{v}" for v in VOTES)).count().collect()
    accepted = {k.name: F.lit(0.0) for k in KINDS}
    weights = {k.name: estimate_reliability([(tuple(r[v] for v in VOTES), r["count"]) for r in found if r["kind"] == k.name]) for k in KINDS}

    def accepts(c: Column) -> Column:
        verdict = F.lit(False)
        for kind in KINDS:
            bias, *parts = weights[kind.name]
            score = F.lit(bias)
            for i, v in enumerate(VOTES):
                score = score + F.when(c[v], parts[2 * i]).otherwise(parts[2 * i + 1])
            verdict = F.when(c["kind"] == kind.name, c["digits"] & (score > 0)).otherwise(verdict)
        return verdict

    def places(candidates: Column) -> Column:
        """Each span as one number: kind, start and stop in bits of their own, in the order of the result."""
        return F.transform(candidates, lambda c: F.shiftleft(number[c["kind"]], 60) + F.shiftleft(c["start"].cast("bigint"), 30) + c["stop"])

    def spans(found: Column) -> Column:
        return F.transform(F.array_sort(found), lambda p: F.struct(
            names[F.shiftright(p, 60).cast("int")].alias("kind"), start(p).alias("start"), p.bitwiseAND(2**30 - 1).cast("int").alias("stop")))

    def start(place: Column) -> Column:
        return F.shiftright(place, 30).bitwiseAND(2**30 - 1).cast("int")

    def apart(place: Column, certain: Column) -> Column:
        """Whether a span overlaps no certain one of its kind."""
        return ~F.exists(certain, lambda b: (F.shiftright(b, 60) == F.shiftright(place, 60)) & (start(b) < place.bitwiseAND(2**30 - 1))
                         & (start(place) < b.bitwiseAND(2**30 - 1)))

    number = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i))).cast("map<string, bigint>")
    names = F.array(*(F.lit(k.name) for k in KINDS))
    rows = documents.withColumn("_candidates", _candidates(text))
    rows = rows.withColumn("_certain", places(F.filter("_candidates", lambda c: c["certain"])))
    more = F.array_except(places(F.filter("_candidates", lambda c: ~c["certain"] & accepts(c))), "_certain")
    more = F.filter(more, lambda p: apart(p, F.col("_certain")))
    result = F.struct(spans(F.col("_certain")).alias("certain_spans"), spans(F.concat("_certain", more)).alias("spans"))
    return add_results(rows, result, ["certain_spans", "spans"]).drop("_candidates", "_certain")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:stop, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def mask_personal_data(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets; where spans overlap, by the first."""
    found = find_personal_data(documents, text_column=text_column)
    text = F.col(text_column)
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from: int, start: int, kind: string>>").alias("cuts"))

    def step(done: Column, s: Column) -> Column:
        """Cut out the span and note where the text before it begins, unless an earlier span reaches into it."""
        cut = F.array(F.struct(done["at"].alias("from"), s["start"].alias("start"), s["kind"].alias("kind")))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["cuts"], cut)).otherwise(done["cuts"]).alias("cuts"))

    def masked(cut: Column) -> Column:
        return _with(F.encode(text, WIDE), lambda wide: F.concat(
            F.array_join(F.transform(cut["cuts"], lambda c: F.concat(_cut(wide, c["from"], c["start"]), F.lit("<"), c["kind"], F.lit(">"))), ""),
            _cut(wide, cut["at"], F.length(text))))

    return found.withColumn(text_column, F.when(F.size("spans") > 0, _with(F.aggregate(by_place, first, step), masked)).otherwise(text)).select(*documents.columns)

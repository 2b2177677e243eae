"""Keep documents whose form is ordinary for their language and source.

Fixed cutoffs suit one kind of text and fail another. Here each language and
source has thresholds of its own, read from quantile sketches of the documents'
measures. Sketches merge, so a source with few documents takes the thresholds
of its language, and a small language those of the whole corpus, without a
second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results
from paddock.llm.words import SPACED, blocks, find_words, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 5
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Suspect when high: numerator, denominator, and a distance from the median that is always ordinary.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars", 0.02),
    "duplicate_line_share": ("n_dup_lines", "n_words", 0.05),
    "repeat_share": ("n_repeat_words", "n_words", 0.05),
    "word_length": ("word_chars", "n_words", 1.0),
}
#: Up to this many groups, their limits are sent to every task instead of joined by a shuffle.
SENT_GROUPS = 100_000


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``size`` words that occur more than once."""
    runs = windows(hashes, size)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    edges = np.zeros(len(hashes) + 1, np.int32)
    first = np.flatnonzero(twice[at] == runs)
    edges[first] += 1
    np.subtract.at(edges, first + size, 1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        rows: list[tuple[int, ...]] = []
        for data, offsets in blocks(column):
            words = find_words(data, offsets, SPACED)
            chars = SPACED.inside[data] & ((data & 0xC0) != 0x80)
            symbols = SYMBOLS[data]
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                own = words.hash[words.bounds[i]:words.bounds[i + 1]]
                rows.append((len(own), np.count_nonzero(chars[a:b]), np.count_nonzero(symbols[a:b]),
                             _duplicate_lines(data[a:b].tobytes()), repeated_words(own)))
        table = np.array(rows, np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(MEASURES))], MEASURES)


def measure_texts(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add the counts in ``MEASURES`` for every whole text; a null text counts as empty.

    ``n_words`` between white space, ``word_chars`` in them, ``n_symbols`` of
    ``#*$%&|<>``, ``n_dup_lines`` equal to an earlier line of the text, and
    ``n_repeat_words`` in five-word windows that the text has twice or more.
    """
    kind = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">"
    return add_results(documents, F.arrow_udf(_measure, kind)(text_column), MEASURES)


def _ratio(name: str) -> Column:
    above, below, _ = RATIOS[name]
    return F.col(above) / F.greatest(F.col(below), F.lit(1))


def _group(columns: list[str]) -> Column:
    """One value for each combination of the columns' values, null included."""
    return F.concat_ws("|", F.lit(""), *(F.coalesce(F.hex(F.col(c).cast("string")), F.lit("-")) for c in columns))


def learn_limits(measured: DataFrame, *, group_columns: list[str], least: int = 1000, spread: float = 6.0) -> DataFrame:
    """The highest ordinary value of each ratio, for each combination of ``group_columns``.

    The limit is the median plus ``spread`` times the distance from there to the
    value that nine documents of ten keep to. The small distances in ``RATIOS`` only
    stop a group of nearly equal documents from rejecting its slightest exceptions. A combination of fewer than ``least`` documents uses the merged
    sketch of all that agree in all but its last column, and so on up to the
    whole table. Result: ``group`` and a column for each ratio.
    """
    names, depth = list(RATIOS), len(group_columns)
    found = measured.groupBy(*(_group(group_columns[:k]).alias(f"group{k}") for k in range(depth + 1))).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_ratio(r)).alias(r) for r in names))
    for k in reversed(range(depth)):
        wider = found.groupBy(f"group{k}").agg(F.sum("n").alias("all"), *(F.kll_merge_agg_double(r).alias(f"all_{r}") for r in names))
        small = F.col("n") < least
        found = found.join(wider, f"group{k}").withColumns(
            {r: F.when(small, F.col(f"all_{r}")).otherwise(F.col(r)) for r in names} | {"n": F.when(small, F.col("all")).otherwise(F.col("n"))})
        found = found.select(*(f"group{i}" for i in range(depth + 1)), "n", *names)

    def limit(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.9))
        return (middle + F.greatest(spread * (upper - middle), F.lit(RATIOS[name][2]))).alias(name)

    return found.select(F.col(f"group{depth}").alias("group"), *map(limit, names))


def judge(measured: DataFrame, limits: DataFrame, *, group_columns: list[str]) -> DataFrame:
    """Add ``ordinary``: whether no ratio of the document exceeds its group's limit."""
    few = limits.limit(SENT_GROUPS + 1).count() <= SENT_GROUPS
    limits = limits.select(F.col("group").alias("_group"), *(F.col(r).alias(f"_{r}") for r in RATIOS))
    fine = F.lit(True)
    for r in RATIOS:
        fine = fine & (_ratio(r) <= F.col(f"_{r}"))
    kept = [c for c in measured.columns if c.lower() != "ordinary"]
    return (measured.withColumn("_group", _group(group_columns)).join(F.broadcast(limits) if few else limits, "_group", "left")
            .withColumn("ordinary", F.coalesce(fine, F.lit(True))).select(*kept, "ordinary"))

"""Find and remove passages of benchmark items in training documents.

Words are lower-cased runs of letters and digits. Each benchmark item gives its
windows of consecutive words; the hashes of all windows go to every task, which
slides the same windows over its documents. A window whose hash is known is
then compared word by word, so a chance agreement of hashes never counts.

The benchmark is sent in parts of bounded size. A large benchmark takes more
than one pass over the documents, with the passes' findings in shared storage
between them, and never more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results
from paddock.llm.words import ALPHANUMERIC_LOWER, blocks, column_bytes, find_words, windows
from paddock.session import new_run_dir

WINDOW_WORDS = 13
#: Text of benchmark items that is sent to the tasks at once.
PART_BYTES = 16 << 20
FILTER_BITS = 22

PASSAGE = "struct<first_word: bigint, end_word: bigint, start: bigint, stop: bigint>"
FOUND = f"struct<n_words: bigint, passages: array<{PASSAGE}>, items: array<string>>"
_PASSAGE = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "stop")])
_FOUND = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE)), ("items", pa.list_(pa.string()))])
FOUND_NAMES = ["n_words", "passages", "items"]


class ItemWindows:
    """The windows of some benchmark items, found by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.ids = [i for i, _ in items]
        self.data, offsets = column_bytes(pa.array([t for _, t in items], pa.string()))
        self.words = find_words(self.data, offsets, ALPHANUMERIC_LOWER)
        counts = np.diff(self.words.bounds)
        by_size: dict[int, list[np.ndarray]] = {}
        for item, n in enumerate(counts):
            if n:
                k = min(size, int(n))
                first = self.words.bounds[item]
                by_size.setdefault(k, []).append(np.arange(first, first + n - k + 1))
        self.by_size = {}
        for k, firsts in by_size.items():
            first = np.concatenate(firsts)
            hashes = windows(self.words.hash, k)[first]
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_size[k] = (hashes[order], first[order], seen)

    def item_of(self, word: int) -> int:
        return int(np.searchsorted(self.words.bounds, word, "right")) - 1

    def matches(self, data: np.ndarray, words, size: int) -> Iterator[tuple[int, list[int]]]:
        """First word of each window of a block that some item has, with the items."""
        known, first, seen = self.by_size[size]
        hashes = windows(words.hash, size)
        for at in np.flatnonzero(seen[hashes >> np.uint64(64 - FILTER_BITS)]):
            i = int(np.searchsorted(known, hashes[at]))
            own = None
            items = []
            while i < len(known) and known[i] == hashes[at]:
                own = own or _written(data, words, at, size)
                if own == _written(self.data, self.words, first[i], size):
                    items.append(self.item_of(first[i]))
                i += 1
            if items:
                yield int(at), items


def _written(data: np.ndarray, words, first: int, size: int) -> bytes:
    spans = zip(words.start[first:first + size], words.end[first:first + size], strict=True)
    return b" ".join(data[a:b].tobytes().lower() for a, b in spans)


def _scan_block(data: np.ndarray, offsets: np.ndarray, items: ItemWindows) -> list[dict]:
    words = find_words(data, offsets, ALPHANUMERIC_LOWER)
    covered: dict[int, list[tuple[int, int]]] = {}
    named: dict[int, set[int]] = {}
    for size in items.by_size:
        for at, found in items.matches(data, words, size):
            row = int(np.searchsorted(words.bounds, at, "right")) - 1
            if at + size <= words.bounds[row + 1]:
                covered.setdefault(row, []).append((at, at + size))
                named.setdefault(row, set()).update(found)
    out = [{"n_words": int(n), "passages": [], "items": []} for n in np.diff(words.bounds)]
    for row, runs in covered.items():
        first = words.bounds[row]
        out[row]["passages"] = [
            {"first_word": int(a - first), "end_word": int(b - first),
             "start": int(words.start[a] - offsets[row]), "stop": int(words.end[b - 1] - offsets[row])}
            for a, b in merged(runs)]
        out[row]["items"] = sorted({items.ids[i] for i in named[row]} - {None})
    return out


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open runs with those that overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scanner(shared):
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = shared.value
        for column in batches:
            rows = [row for data, offsets in blocks(column) for row in _scan_block(data, offsets, items)]
            yield pa.array(rows, _FOUND)

    return F.arrow_udf(scan, FOUND)


def _parts(benchmark: DataFrame, id_column: str, text_column: str, part_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in parts of about ``part_bytes`` of text."""
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / part_bytes))
    for part in range(n):
        own = items if n == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == part)
        yield [(r["id"], r["text"]) for r in own.collect()]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text",
                            window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    New columns: ``n_words``; ``passages``, the parts of the text inside windows
    that an item has, overlapping windows joined, as half-open ranges of words
    and of UTF-8 bytes; ``items``, the sorted distinct ids of those items as
    strings. An item of fewer than ``window_words`` words is one window.
    Documents without text have no words; items without words match nothing; an
    item without an id marks passages but isn't listed.
    """
    spark = documents.sparkSession
    rows, folder = documents, None
    for i, part in enumerate(_parts(benchmark, item_id_column, item_text_column, part_bytes)):
        found = _scanner(spark.sparkContext.broadcast(ItemWindows(part, window_words)))(F.col(text_column))
        if i:
            folder = folder or new_run_dir(spark, "benchmark_passages")
            rows.write.parquet(f"{folder}/{i}")
            rows = spark.read.parquet(f"{folder}/{i}")
            found = F.struct(F.col("n_words").alias("n_words"),
                             _joined(F.concat("passages", found["passages"])).alias("passages"),
                             F.array_sort(F.array_union("items", found["items"])).alias("items"))
        rows = add_results(rows, found, FOUND_NAMES)
    return rows


def _joined(passages: Column) -> Column:
    """Passages in order, those that overlap made one."""
    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], new["end_word"]).alias("end_word"),
                         last["start"].alias("start"), F.greatest(last["stop"], new["stop"]).alias("stop"))
        overlap = (F.size(done) > 0) & (new["first_word"] < F.try_element_at(done, F.lit(-1))["end_word"])
        return F.when(overlap, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(F.array_sort(passages), F.array().cast(f"array<{PASSAGE}>"), add)


def n_hit_words(passages: Column) -> Column:
    """Number of words that lie in passages."""
    return F.aggregate(passages, F.lit(0).cast("bigint"), lambda n, p: n + p["end_word"] - p["first_word"])


def is_contaminated(share: float = 0.05) -> Column:
    """Whether passages make up at least ``share`` of the words of a row of ``find_benchmark_passages``."""
    hit = n_hit_words(F.col("passages"))
    return (hit > 0) & (hit >= F.lit(share) * F.col("n_words"))


def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    def cut(text: str, spans: list[dict]) -> str:
        data, at, kept = text.encode(), 0, []
        for span in spans:
            kept.append(data[at:span["start"]])
            at = span["stop"]
        return b"".join([*kept, data[at:]]).decode()

    return pa.array([None if t is None else cut(t, s) if s else t
                     for t, s in zip(texts.to_pylist(), passages.to_pylist(), strict=True)], pa.string())


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options) -> DataFrame:
    """The documents with every passage that a benchmark item has cut out of its text; takes the options of ``find_benchmark_passages``."""
    found = find_benchmark_passages(documents, benchmark, text_column=text_column, **options)
    return found.withColumn(text_column, F.arrow_udf(_without, "string")(text_column, "passages")).select(*documents.columns)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, share: float = 0.05, **options) -> DataFrame:
    """The documents of which benchmark passages make up less than ``share`` of the words; takes the options of ``find_benchmark_passages``."""
    return find_benchmark_passages(documents, benchmark, **options).where(~is_contaminated(share)).select(*documents.columns)

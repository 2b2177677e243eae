"""Group documents whose sets of word shingles overlap by three quarters or more.

Every distinct set gets a row of minwise tokens. In each of several independent
trees, sets branch by one of these tokens, so that sets in a node agree on it.
A node with many sets branches again by two further tokens, until all are small;
a small one is compared exhaustively, token by token. Sets of similarity 0.75
agree on three tokens of four. However deep the trees are, two thirds of them
keep such a pair together, so all twelve miss it about once in 500,000 times. Only
sets that agree on half of all tokens are compared in full, which about one pair
in 19,000 at that similarity does not.

What agrees forms candidate groups. The texts of each group then meet in one
task, which takes their full sets and keeps the links that hold exactly. A group
too large for a task is cut into parts, each with the group's best connected set
as a guest; sets that this leaves on their own visit all parts. Exact copies are
one set from the start, and no step lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.staging import staged
from paddock.llm.words import SPACED_LOWER, Words, blocks, find_words, mixed, windows

SHINGLE_WORDS = 5
#: Percent of the union of two sets that they share at least.
SIMILAR = 75
TREES = 12
TOKENS = 48
#: A node of more sets branches again.
NODE_SETS = 400
#: Shingles of candidates that meet in one task.
PART_SHINGLES = 1_000_000
#: Up to this many candidates, their ids go to where the texts are; of more, both are exchanged.
SENT_SETS = 1_000_000
FACTORS = np.random.default_rng(75).integers(1, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each row's distinct shingles in order; a row of fewer words has its whole sequence as one, an empty row none."""
    runs = windows(words.hash, size)
    for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - first >= size:
            yield np.unique(runs[first:end - size + 1])
        else:
            yield windows(words.hash[first:end], int(end - first)) if end > first else runs[:0]


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``TOKENS`` hash functions."""
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i:i + 4096, None] * FACTORS) >> np.uint64(32)).min(axis=0), out=least)
    return least.astype("<u4")


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        size, low, high, tokens = [], [], [], []
        for data, offsets in blocks(column):
            for shingles in shingle_sets(find_words(data, offsets, SPACED_LOWER)):
                size.append(len(shingles))
                low.append(shingles.sum(dtype=np.uint64))
                high.append(mixed(shingles).sum(dtype=np.uint64))
                tokens.append(minwise_tokens(shingles).tobytes() if len(shingles) else None)
        longs = [pa.array(np.array(v, np.uint64).view(np.int64)) for v in (size, low, high)]
        yield pa.StructArray.from_arrays([*longs, pa.array(tokens, pa.binary())], ["size", "low", "high", "tokens"])


def _token(at: Column) -> Column:
    return F.substring(F.col("tokens"), 4 * at + 1, F.lit(4))


def _agreement(tokens: str, others: str) -> Column:
    """On how many tokens two sets agree."""
    def part(column: str, i: Column) -> Column:
        return F.substring(F.col(column), 4 * i + 1, F.lit(4))

    return F.size(F.filter(F.sequence(F.lit(0), F.lit(TOKENS - 1)), lambda i: part(tokens, i) == part(others, i)))


def _tree_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small nodes of all trees with their sets (``node``, ``id``, ``tokens``), and candidate links from large ones.

    In a large node, every set is first compared with one of them, the host.
    Sets of at least half its tokens need not branch on: whatever is similar to them
    has a quarter of the host's tokens at least, and so is linked to the host as well.
    As the host itself never branches on, every node becomes small in the end.
    """
    done, links = [], []
    rows = sets.select("id", F.explode(F.array(*(F.xxhash64(F.lit(t), _token(F.lit(t))) for t in range(TREES)))).alias("node"))
    while True:
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("host")).where("n > 1")
        rows = staged(rows.join(sizes, "node").join(sets.select("id", "tokens"), "id"), "tree_nodes")
        done.append(rows.where(F.col("n") <= NODE_SETS).select("node", "id", "tokens"))
        large = rows.where(F.col("n") > NODE_SETS)
        if large.isEmpty():
            break
        hosts = large.where("id = host").select("node", F.col("tokens").alias("host_tokens"))
        large = staged(large.join(hosts, "node").withColumn("agreed", _agreement("tokens", "host_tokens")).drop("host_tokens"), "large_nodes")
        links.append(large.where((4 * F.col("agreed") >= TOKENS) & (F.col("id") != F.col("host"))).select(F.col("id").alias("a"), F.col("host").alias("b")))
        large = large.where(2 * F.col("agreed") < TOKENS)
        further = TOKENS - TREES
        first = F.pmod(F.xxhash64("node", F.lit(0)), F.lit(further))
        second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(1)), F.lit(further - 1)), F.lit(further))
        rows = large.select("id", "tokens", "node", F.explode(F.array(*((TREES + at).cast("int") for at in (first, second)))).alias("at")).select(
            "id", F.xxhash64("node", "at", _token(F.col("at"))).alias("node")).distinct()
    return reduce(DataFrame.union, done), reduce(DataFrame.union, links, sets.select("id", "id").toDF("a", "b").limit(0))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[:, a])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _agreeing(tokens: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (tokens == others).sum(axis=-1) * 2 >= TOKENS


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each node, join every set that agrees with another on half of their tokens to the best connected one of them."""
    a: list[int] = []
    b: list[int] = []
    for group in _groups(batches, ["node"]):
        ids = group["id"].to_numpy()
        tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), "<u4").reshape(len(ids), TOKENS)
        if len(ids) == 2:
            if _agreeing(tokens[0], tokens[1]):
                a.append(ids[0])
                b.append(ids[1])
        else:
            near = np.stack([_agreeing(row, tokens) for row in tokens])
            degree = near.sum(axis=1)
            left = degree > 1
            while left.any():
                centre = int(np.argmax(degree * left))
                reached, edge = near[centre].copy(), near[centre]
                while edge.any():
                    edge = near[edge].any(axis=0) & ~reached
                    reached |= edge
                a.extend(ids[reached & left])
                b.extend([ids[centre]] * int((reached & left).sum()))
                left &= ~reached
        if len(a) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def exact_links(sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """For each set, the index of a set that stands for all that it reaches by links of at least ``similar`` percent."""
    tokens = np.stack([minwise_tokens(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    shared = sum((np.unique(c, return_inverse=True, return_counts=True) for c in tokens.T), ())
    agreement = sum(shared[i + 2][shared[i + 1]] for i in range(0, len(shared), 3))
    root = np.arange(len(sets))
    for i in np.argsort(-agreement, kind="stable"):
        possible = (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= similar * np.maximum(sizes, sizes[i]))
        if not possible.any():
            continue
        for j in np.flatnonzero(possible & _agreeing(tokens, tokens[i])):
            if root[j] == root[i]:
                continue
            small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
            if 100 * both >= similar * (sizes[i] + sizes[j] - both):
                root[root == root[j]] = root[i]
    return root


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact components of each part of a candidate group: each id with the smallest one that it reaches there."""
    for group in _groups(batches, ["candidate", "part", "visit"]):
        ids = group["id"].to_numpy()
        sets = [s for column in group["text"].chunks for data, offsets in blocks(column)
                for s in shingle_sets(find_words(data, offsets, SPACED_LOWER))]
        root = exact_links(sets)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, root, ids)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[root])], ["a", "b"])


def _meet(members: DataFrame, guests: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the members of each part of a candidate group with each other and with the group's guests."""
    rows = staged(members.unionByName(guests), "meetings")
    few = rows.limit(SENT_SETS + 1).count() <= SENT_SETS
    met = texts.join(F.broadcast(rows) if few else rows, "id").repartition("candidate", "part", "visit").sortWithinPartitions("candidate", "part", "visit")
    return met.select("candidate", "part", "visit", "id", "text").mapInArrow(_confirm, "a bigint, b bigint")


def _confirmed(links: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Components by exact similarity inside the groups that candidate links form: ``id``, ``component``. Sets without a link may be missing."""
    groups = connected_components(links).withColumnRenamed("component", "candidate")
    degree = links.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("degree"))
    groups = staged(groups.join(sets.select("id", "size"), "id").join(degree, "id", "left"), "candidates")
    totals = groups.groupBy("candidate").agg(
        F.ceil(F.sum("size") / PART_SHINGLES).cast("int").alias("parts"),
        F.max_by("id", F.struct(F.coalesce("degree", F.lit(0)), "id")).alias("guest"))
    groups = staged(groups.join(totals, "candidate").select(
        "candidate", "id", "parts", "guest", "size", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")), "candidates")
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    one_visit = F.lit(0).alias("visit")
    hosts = groups.where("id = guest and parts > 1").select("candidate", "id", all_parts, one_visit, F.col("part").alias("own"))
    found = staged(_meet(groups.select("candidate", "id", "part", one_visit),
                         hosts.where("part <> own").drop("own"), texts), "confirmed")
    large = groups.where("parts > 1")
    if large.isEmpty():
        return found.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    reached = connected_components(found)
    reached = staged(large.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")), "reached")
    main = reached.where("id = guest").select("candidate", F.col("component").alias("main"))
    alone = reached.join(main, "candidate").where("component <> main")
    visits = alone.groupBy("candidate").agg(F.ceil(F.sum("size") / PART_SHINGLES).cast("int").alias("visits"))
    visit = F.pmod(F.xxhash64("id", F.lit(1)), F.col("visits")).cast("int").alias("visit")
    visitors = alone.join(visits, "candidate").select("candidate", "id", all_parts, visit)
    hosts = large.join(visits, "candidate").select(
        "candidate", "id", "part", F.explode(F.sequence(F.lit(0), F.col("visits") - 1)).alias("visit"))
    more = _meet(hosts, visitors.join(hosts, ["candidate", "id", "part", "visit"], "left_anti"), texts)
    return connected_components(found.union(more))


def find_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's group of near duplicates: the id column, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles share at least
    75 percent of their union; words are lower-cased and lie between white space.
    ``component_id`` is the smallest id reachable by links, and the document of
    that id is ``kept``. Texts without words are linked with nothing. Ids are
    integers; rows that repeat an id count as one document, and a row without an id stands
    alone, kept, with a null component.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = staged(texts.select("id", F.arrow_udf(_sketch, "struct<size: bigint, low: bigint, high: bigint, tokens: binary>")("text")
                                   .alias("s")).select("id", "s.*"), "sketches")
    sets = staged(sketches.where("size > 0 and id is not null").groupBy("size", "low", "high")
                  .agg(F.min("id").alias("id"), F.min("tokens").alias("tokens")), "sets")
    nodes, links = _tree_nodes(sets)
    nodes = nodes.repartition("node").sortWithinPartitions("node")
    links = staged(nodes.select("node", "id", "tokens").mapInArrow(_compare_nodes, "a bigint, b bigint")
                   .union(links).where("a <> b").distinct(), "candidate_links")
    found = _confirmed(links, sets, texts)
    named = sets.select("size", "low", "high", "id").join(found, "id", "left").select(
        "size", "low", "high", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.when(F.col("id").isNotNull(), F.col("component_id")))
    return (sketches.drop("tokens").join(named, ["size", "low", "high"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that ``find_near_duplicates`` does not keep."""
    dropped = find_near_duplicates(documents, id_column=id_column, text_column=text_column).where("not kept").select(id_column)
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)

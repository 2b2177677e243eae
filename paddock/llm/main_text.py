"""Extract the main text of web pages.

Every page becomes a tree of blocks. Gradient-boosted trees, trained on made-up
pages of many layouts, give each node the chance that it belongs to the article.
The final choice is made for the whole tree at once: of all choices in which
nothing inside a rejected block is kept, the likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.dom import FEATURES, measure, parse
from paddock.llm.sample_pages import labelled_nodes

TRAINING_PAGES = 400
ROWS_AT_ONCE = 5000


def fit_node_classifier(spark: SparkSession, pages: int = TRAINING_PAGES) -> PipelineModel:
    """Boosted trees that tell article nodes from others, fitted on the nodes of ``pages`` made-up pages."""
    nodes = spark.createDataFrame(labelled_nodes(pages), ", ".join(f"{f} double" for f in [*FEATURES, "label"])).coalesce(1)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=9, maxMemoryInMB=64).fit(vectors.transform(nodes))
    return PipelineModel([vectors, trees])


def choose(parents: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes without one below a node that isn't in it; parents come before their children."""
    yes = np.log(np.clip(chances, 1e-6, 1 - 1e-6)).tolist()
    no = np.log(np.clip(1 - chances, 1e-6, 1 - 1e-6)).tolist()
    kept = [False] * len(yes)
    above = parents.tolist()
    for i in range(len(yes) - 1, 0, -1):
        yes[above[i]] += max(yes[i], no[i])
        no[above[i]] += no[i]
    for i, p in enumerate(above):
        kept[i] = i == 0 or (kept[p] and yes[i] > no[i])
    return np.array(kept)


def extract_main_text(pages: DataFrame, *, html_column: str = "html", classifier: PipelineModel | None = None) -> DataFrame:
    """The pages with ``text``, their main text, in place of the html column.

    Blocks come in page order with an empty line between them; white space
    inside a block is one space, and character references are decoded. A null or
    empty page has an empty text.
    """
    classifier = classifier or fit_node_classifier(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    page = T.StructType([pages.schema[c] for c in kept])
    node_schema = T.StructType([
        T.StructField("_page", page), T.StructField("_first", T.BooleanType()), T.StructField("_parent", T.IntegerType()),
        T.StructField("_text", T.StringType()), *(T.StructField(f, T.DoubleType()) for f in FEATURES)])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, htmls = batch.column(0), batch.column(1)
            at, rows, values = [], [], []
            for i in range(batch.num_rows):
                nodes = parse(htmls[i].as_py() or "")
                at += [i, *[None] * (len(nodes) - 1)]
                rows += [(n.parent, n.text) for n in nodes]
                values += measure(nodes)
                if len(rows) >= ROWS_AT_ONCE or i == batch.num_rows - 1:
                    table = np.array(values)
                    yield pa.RecordBatch.from_arrays([
                        held.take(pa.array(at, pa.int32())), pa.array([a is not None for a in at]), pa.array([r[0] for r in rows], pa.int32()),
                        pa.array([r[1] for r in rows], pa.string()), *(pa.array(table[:, k]) for k in range(len(FEATURES)))],
                        ["_page", "_first", "_parent", "_text", *FEATURES])
                    at, rows, values = [], [], []

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            first = np.flatnonzero(table["_first"].to_numpy())
            yield from finished(table.slice(0, first[-1]), first)
            rest = table.slice(first[-1])
        if rest is not None and rest.num_rows:
            yield from finished(rest, np.array([0, rest.num_rows]))

    def finished(table: pa.Table, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        parents, chances, texts = table["_parent"].to_numpy(), table["_chance"].to_numpy(), table["_text"].to_pylist()
        done = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            chosen = choose(parents[a:b], chances[a:b])
            done.append("\n\n".join(t for t, k in zip(texts[a:b], chosen, strict=True) if k and t))
        held = table["_page"].take(pa.array(first[:-1])).combine_chunks()
        yield pa.RecordBatch.from_arrays([held, pa.array(done, pa.string())], ["_page", "text"])

    nodes = pages.select(F.struct(*kept).alias("_page") if kept else F.struct(F.lit(1)).alias("_page"), html_column).mapInArrow(split, node_schema)
    scored = classifier.transform(nodes).select("_page", "_first", "_parent", "_text", vector_to_array("probability")[1].alias("_chance"))
    texts = scored.mapInArrow(join, T.StructType([node_schema["_page"], T.StructField("text", T.StringType())]))
    return texts.select("_page.*", "text")

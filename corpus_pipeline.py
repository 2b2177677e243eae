"""Turn stored documents into token ids for training.

Toxic documents go first, then near duplicates and documents with benchmark
passages. Personal data is masked in the rest, which is then encoded. ``run``
writes each stage's result before the next one reads it, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_pairs, contamination, near_duplicates, personal_data, toxicity
from paddock.llm.labels import held_out
from paddock.llm.staging import staged
from paddock.session import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below ``TOXIC``."""
    letters = toxicity.learn_letters(docs)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")), letters)
    return toxicity.score_texts(docs, letters, lexicon).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their packed token ids and the number of them."""
    return byte_pairs.encode_texts(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass all stages, encoded."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs

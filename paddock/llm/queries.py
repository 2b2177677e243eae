"""Corpus jobs over stored tables: each function takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (byte_pairs, contamination, licences, main_text, near_duplicates, nearest_vectors, personal_data, quality,
                         toxicity, vector_codes, whitening)
from paddock.llm import shards as sharding
from paddock.llm import token_counts as lengths
from paddock.llm.labels import held_out
from paddock.llm.staging import staged
from paddock.session import read_table


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items, and whether it counts as contaminated.

    One row per document: doc_id, n_words, n_hit (words in shared passages),
    n_items, items_sha256 (of the item ids, sorted and comma-joined) and
    contaminated (shared passages make up at least a twentieth of the words).
    """
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(documents, read_table(spark, table_dir, "benchmark"))
    hit = contamination.n_hit_words(F.col("passages"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048: doc_id, n_bytes, n_tokens, over_limit."""
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    counted = lengths.count_tokens(documents)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    done = byte_pairs.encode_texts(documents, decoded=True)
    return done.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_plan(spark: SparkSession, table_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    A document weighs its text's UTF-8 bytes and 8 more. Copies of a text lie side by side.
    """
    documents = read_table(spark, table_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = sharding.assign_shards(documents, shards=shards, size=F.col("size"), group=F.col("text_hash"), row=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measures of every document's form and whether it is kept.

    Fails outright: fewer than ten words, or over a fifth of them in repeated
    five-word windows. The others are judged by the limits of their language and source.
    """
    documents = read_table(spark, table_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = staged(quality.measure_texts(documents).drop("text"), "quality_measures")
    groups = ["lang", "source"]
    judged = quality.judge(measured, quality.learn_limits(measured, group_columns=groups), group_columns=groups)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, failed.alias("base_failed"), (~failed & F.col("ordinary")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near duplicates: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.find_near_duplicates(read_table(spark, table_dir, "documents"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (not learned from), score, predicted (1 from a score of 0.7 on)."""
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    letters = toxicity.learn_letters(documents)
    lexicon = toxicity.learn_lexicon(documents, read_table(spark, table_dir, "labels").where(~held_out("doc_id")), letters)
    scored = toxicity.score_texts(documents, letters, lexicon)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def licence_statements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences that every document states, each with its line and similarity: doc_id, n_licences, licences."""
    found = licences.find_licences(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("bigint").alias("n_licences"), "licences")


def personal_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document: doc_id, certain spans by kind, their digest, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, table_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(k.name) for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("certain_spans")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    texts = main_text.extract_main_text(read_table(spark, table_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding: query_id, rank, vec_id, score (inner product)."""
    embeddings = read_table(spark, table_dir, "embeddings")
    found = nearest_vectors.find_nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding in 16 bytes: vec_id, code, error, label_error (of all with its label), codebooks_sha256."""
    coded, books = vector_codes.compress_vectors(read_table(spark, table_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = staged(coded, "embedding_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.sha256 if books else None).cast("string").alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four main whitened components of every embedding, fitted on each different one once."""
    white = whitening.whiten_vectors(read_table(spark, table_dir, "embeddings").select("vec_id", "embedding"))
    return white.withColumnRenamed("id", "vec_id")

"""One job per operator over the tables of a folder; each takes (session, folder) and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm import (
    bpe,
    decontamination,
    html_text,
    line_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from logstats.llm.tables import read_columns


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, in hexadecimal, and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text they decode to."""
    tokens = bpe.add_tokens(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many of them stand in passages repeated in the corpus, and a digest of the rest."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_judged_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether the rules keep it."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "divergence")


def _held_out() -> Column:
    """A quarter of the documents, by their ids, never to learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from labelled documents that are not held out."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").filter(~_held_out())
    return _scored(quality_model.score_quality(read_columns(spark, data_dir, "documents", "doc_id", "text"), labels), 0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from labelled documents that are not held out."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").filter(~_held_out())
    return _scored(toxicity.score_toxicity(read_columns(spark, data_dir, "documents", "doc_id", "text"), labels), 0.3)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines common on its source, with the number of lines before and removed."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "source")
    return line_dedup.remove_boilerplate_lines(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many of them stand in passages of the benchmark, and the items they come from.

    ``near_items`` has the items with passages that stand there with a few words changed or added, exact ones included.
    """
    found = decontamination.find_passages(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                                          read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("row.doc_id", "n_words", "n_hit", F.array_size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page without what stands around it."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    return html_text.add_main_text(pages).select("page_id", "url", "text", "n_chars")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known kind, a digest of their places, and all places."""
    found = secret_scan.add_secrets(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    base = F.filter("secrets", lambda s: ~s.startswith(secret_scan.LEARNT + ":"))

    def number_of(kind: str) -> Column:
        return F.array_size(F.filter("secrets", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join("secrets", ",").alias("spans"))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight runs of the documents in order of their ids, equal in bytes, with each document's place in its shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).alias("size"))
    placed = sharding.assign_shards(docs, 8, ["doc_id", "size", "text_crc32"], size="size")
    return placed.select("row.doc_id", F.col("row.size").cast("long").alias("size"), "row.text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""From raw documents to token ids: the stages that prepare a corpus for training a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from logstats.llm.arrow_rows import whole_rows
from logstats.session import stored


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    references = quality_rules.language_references(docs)
    judged = quality_rules.judge_documents(whole_rows(docs), F.col("row.text"), references, lang=F.col("row.lang"))
    return judged.filter("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the lines common on a source out of its documents."""
    cut = line_dedup.remove_boilerplate_lines(docs)
    row = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.char_length("kept").cast("long"))
    return cut.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark in ``data_dir``."""
    tests = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_passages(docs, tests, near_too=False).filter("n_hit = 0").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and the text that they decode to."""
    return bpe.add_tokens(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each is written to the shared folder for the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

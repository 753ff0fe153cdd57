"""From raw documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.line_chunks import deduplicated_lines
from rowgate.llm.mixing import few_symbols, mixed_documents, repeating_weights
from rowgate.llm.near_duplicates import without_near_duplicates
from rowgate.llm.packing import pack_documents
from rowgate.llm.quality import keep_good
from rowgate.llm.staging import read_documents
from rowgate.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of several lines that stand in an earlier one."""
    return deduplicated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of 150 % of the words takes them, sources weighing 3, 1, 2 in turn."""
    return mixed_documents(docs, repeating_weights(docs, (3, 1, 2)), quality=few_symbols())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

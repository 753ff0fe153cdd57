"""Corpus operators applied to the ``documents`` table of a folder.

Each function takes a session and the folder; tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.licenses import PHRASES, find_licenses, labels
from rowgate.llm.line_chunks import without_repeated_lines
from rowgate.llm.mixing import few_symbols, mix_sources, repeating_weights
from rowgate.llm.near_duplicates import near_duplicates
from rowgate.llm.packing import pack_documents
from rowgate.llm.passages import repeated_passages
from rowgate.llm.quality import POLICIES, ledger, passes, rule_bits
from rowgate.llm.secret_scan import find_secrets
from rowgate.llm.staging import read_documents
from rowgate.llm.token_files import read_token_files, write_token_files
from rowgate.session import new_work_dir


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, folder),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as read back from the token files: its place, length and a checksum of its ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measured on each document, its failed rules and whether it is kept."""
    base = F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES["v1"])).cast("long")) != 0
    return ledger(read_documents(spark, folder)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), passes("v2").alias("kept"), "failed_rules")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, sources weighing 3, 1, 2 in turn."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, repeating_weights(docs, (3, 1, 2)), quality=few_symbols()).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_documents(spark, folder))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near duplicates by two-word shingles, and whether it stays."""
    return near_duplicates(read_documents(spark, folder), width=2).select(
        "row.doc_id", "n_shingles", "component_id", "kept")


def deduplicated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the chunks of lines that an earlier document has."""
    return without_repeated_lines(read_documents(spark, folder)).select(
        "row.doc_id", "text", "removed_chunks", "removed_chars")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of each document, and where each is kept."""
    return repeated_passages(read_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document: where the plain phrases stand, all labels, and the best agreement."""
    licenses = F.col("licenses")
    phrases = F.filter(licenses, lambda f: f["notice"] < len(PHRASES))
    return find_licenses(read_documents(spark, folder)).select(
        "row.doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).cast("long").alias("first_word"), F.array_max(phrases["start"]).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(licenses).alias("labels"),
        F.coalesce(F.array_max(licenses["share"]), F.lit(0.0)).alias("score"))

"""Corpus preparation in stages: documents in, packed training sequences out.

Each stage reads what the one before it kept. All stages but the last return
documents with the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.benchmark_overlap import remove_overlapping
from txrisk.llm.language import keep_known_languages
from txrisk.llm.near_duplicates import keep_one_of_each_group
from txrisk.llm.packing import pack_documents
from txrisk.llm.pii import redact_documents
from txrisk.llm.tokens import tokenizer_spec
from txrisk.sources.tables import read_table, scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no recognisable language."""
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_of_each_group(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_overlapping(spark, docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into power-of-two sequences."""
    return pack_documents(docs, tokenizer_spec("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlap", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the
    shared folder and read back. Returns the packed sequences."""
    current = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, current, tables_dir).write.parquet(path)
        current = spark.read.parquet(path)
    return current

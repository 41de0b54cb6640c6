"""Ingestion jobs: CSV export lines to a typed table, the CSV round trip of
payments, and synthetic labels for ingested or raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.labels import probability_label, rule_cascade_label
from txrisk.schema import PAYMENTS_SCHEMA
from txrisk.sources.ledger import parse_ledger_lines, read_csv, write_csv
from txrisk.sources.tables import read_table, scratch_path, write_parquet


def ingest_csv_lines(
    spark: SparkSession, lines: DataFrame, output: str, rejects_output: str, show: bool = True
) -> DataFrame:
    """Parse export lines, write rejects (file_id, line_no, reason, line) and
    the typed table (replacing earlier output), show schema and preview."""
    records, rejects = parse_ledger_lines(lines)
    write_parquet(rejects, rejects_output)
    write_parquet(records, output)
    typed = spark.read.parquet(output)
    if show:
        typed.printSchema()
        typed.orderBy("file_id", "line_no").show(5, truncate=False)
    return typed


def ingest_csv_transactions_table(
    spark: SparkSession, tables_dir: str, output: str | None = None, rejects_output: str | None = None
) -> DataFrame:
    lines = read_table(spark, tables_dir, "ledger_csv_lines")
    return ingest_csv_lines(
        spark,
        lines,
        output or scratch_path(spark, "ledger-records"),
        rejects_output or scratch_path(spark, "ledger-rejects"),
    )


def csv_roundtrip_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write payments as CSV part files with a header and read them back with
    the payments column types."""
    folder = folder or scratch_path(spark, "payments-csv")
    write_csv(read_table(spark, tables_dir, "payments"), folder)
    return read_csv(spark, folder, PAYMENTS_SCHEMA)


def label_by_rules_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    labelled = rule_cascade_label(read_table(spark, tables_dir, "payments"), seed)
    return labelled.select("transaction_id", "rule_label")


def label_by_probability_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    records, _ = parse_ledger_lines(read_table(spark, tables_dir, "ledger_csv_lines"))
    return probability_label(records, seed).select("file_id", "line_no", "drawn_label")


# Reference SQL (DuckDB dialect): the round trip returns payments unchanged.
CSV_ROUNDTRIP_SQL = "SELECT * FROM payments"

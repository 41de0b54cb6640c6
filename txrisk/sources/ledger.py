"""CSV transaction exports delivered as text lines, and CSV files of payments.

`parse_ledger_lines` ingests lines of CSV export files (one row per line,
with file and line number) into a typed table and a table of rejected lines.
It is a projection and a filter: every line is parsed on its own, so the job
scales with the number of lines and keeps each line's provenance.

`write_csv` / `read_csv` write and read folders of CSV part files that keep
NULLs, empty text, padding and full timestamp precision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.numbers import is_decimal_text
from txrisk.functions.time import epoch_seconds_from_text
from txrisk.schema import CSV_HEADER, PAYMENTS_SCHEMA

HEADER_LINE = ",".join(CSV_HEADER)
# Commas outside double quotes: an even number of quotes follows to the end.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_BOM = "\ufeff"


def _amount(text: Column) -> Column:
    """Decimal number with optional grouping commas (`1,234.50` is 1234.5)."""
    plain = F.regexp_replace(text, ",", "")
    grouped_ok = text.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})*(\.[0-9]*)?$") | ~text.contains(",")
    return F.when(grouped_ok & is_decimal_text(plain), plain.try_cast("double"))


def parse_ledger_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) from lines with columns file_id, line_no, line.

    One trailing carriage return per line and a byte-order mark before a header
    are dropped;
    empty lines and header lines (also repeated mid-file) are skipped. Fields
    split on commas outside double quotes and lose their quotes. A line
    without exactly 8 fields is rejected with a reason. Otherwise strings stay
    as written, numbers parse strictly, timestamps must be valid
    `yyyy-MM-dd HH:mm:ss` text (UTC); an empty or unparseable field is NULL
    and the line is kept."""
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    staged = lines.select("file_id", "line_no", no_cr.alias("__l"))
    clean = F.when(F.col("__l") == _BOM + HEADER_LINE, F.lit(HEADER_LINE)).otherwise(F.col("__l"))
    staged = staged.select("file_id", "line_no", clean.alias("text"))
    data = staged.where((F.col("text") != "") & (F.col("text") != HEADER_LINE))
    fields = F.split(F.col("text"), _SPLIT_OUTSIDE_QUOTES, -1)
    data = data.select("file_id", "line_no", "text", fields.alias("f"))
    n = F.size("f")
    rejects = data.where(n != len(CSV_HEADER)).select(
        "file_id",
        "line_no",
        F.concat(F.lit("expected 8 fields, found "), n.cast("string")).alias("reason"),
        F.col("text").alias("line"),
    )

    def field(i: int) -> Column:
        raw = F.regexp_replace(F.col("f")[i], '"', "")
        return F.when(raw != "", raw)

    def integer(text: Column, kind: str) -> Column:
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))

    seconds = epoch_seconds_from_text(field(6))
    records = data.where(n == len(CSV_HEADER)).select(
        F.col("file_id").cast("long").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        integer(field(0), "long").alias("transaction_id"),
        field(1).alias("user_id"),
        field(2).alias("merchant_id"),
        _amount(field(3)).alias("amount"),
        field(4).alias("country"),
        field(5).alias("device_type"),
        F.when(seconds.isNotNull(), F.timestamp_seconds(seconds)).alias("timestamp"),
        integer(field(7), "int").alias("is_fraud"),
    )
    return records, rejects


# NULL is written as the conventional `\N` marker so that it stays distinct
# from empty text, which is written quoted (""). Text that starts with a
# backslash gets one more, so that the text `\N` stays distinct as well.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def _change_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """`df` with `change` applied to its text columns."""
    return df.select(
        *[change(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else df[f.name] for f in df.schema]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files with a header, replacing `path`."""

    def marked(text: Column) -> Column:
        return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)

    _change_text(df, marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = PAYMENTS_SCHEMA) -> DataFrame:
    """Read CSV files with a header; by `schema`, or inferring types if None."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")

    def unmarked(text: Column) -> Column:
        return F.when(text.startswith("\\"), F.substr(text, F.lit(2))).otherwise(text)

    return _change_text(reader.csv(path), unmarked)

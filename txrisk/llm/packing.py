"""Packing tokenised documents into power-of-two sequences.

A document of n tokens is cut by the binary digits of n: as many pieces of
`max_length` as fit, then one piece for each set bit of the rest, longest
first. Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding. Sequences of equal length form one bucket: their ids
fill one range of `sequence_id`, and `write_buckets` stores one folder each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tokens import ID_TYPE, tokenizer_spec, worker_encoder
from txrisk.sources.tables import read_table

MAX_LENGTH = 2048
_BUCKET_SHIFT = 57  # sequence_id = bucket number << 57 | row number within the job


def binary_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Piece lengths of a document of n tokens; `max_length` is a power of two."""
    rest = n % max_length
    bits = [1 << b for b in range(max_length.bit_length() - 2, -1, -1)]
    return [max_length] * (n // max_length) + [b for b in bits if rest & b]


def _pieces_udf(spec: str, end_id: int, max_length: int):
    @F.pandas_udf("array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(spec)
        end = np.asarray([end_id], dtype=ID_TYPE).tobytes()
        size = ID_TYPE.itemsize
        for texts in batches:
            out = []
            for found in encoder.encode(texts):
                ids = found + end
                total = len(ids) // size
                rows, start = [], 0
                for length in binary_lengths(total, max_length):
                    piece = ids[start * size : (start + length) * size]
                    rows.append({"start": start, "length": length, "ids": piece, "doc_tokens": total})
                    start += length
                out.append(rows)
            yield pd.Series(out, dtype=object)

    return pieces


def pack_documents(docs: DataFrame, spec: str, end_id: int, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset.

    `docs` needs doc_id and text; other columns are ignored. Each row is a
    document of its own, also when rows or ids repeat or doc_id is NULL. A NULL
    or empty text is a document of the end id alone. An empty table gives no
    rows."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    # explode_outer: a plain explode makes the optimizer test the array in a
    # filter of its own, which would encode every text twice.
    pieces = _pieces_udf(spec, end_id, max_length)(F.col("text"))
    rows = docs.select("doc_id", F.explode_outer(pieces).alias("piece"))
    bucket = F.round(F.log2(F.col("piece.length"))).cast("long")
    return rows.select(
        "doc_id",
        F.col("piece.start").alias("start"),
        F.col("piece.length").alias("length"),
        F.col("piece.ids").alias("ids"),
        F.col("piece.doc_tokens").alias("doc_tokens"),
        (F.shiftleft(bucket, _BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store the sequences as Parquet, one folder per sequence length."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").mode("overwrite").parquet(path)


def packed_documents_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents with the byte-level tokenizer and end id 1; each
    piece is described by the CRC-32 of its ids."""
    spec = tokenizer_spec("byte_bpe_50k.json", tokenizer_dir)
    packed = pack_documents(read_table(spark, tables_dir, "documents"), spec, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

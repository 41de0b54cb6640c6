"""Token-id datasets: all documents in ascending doc_id order, tokenised and
stored as Re-Pair compressed shards.

A dataset is a folder of Parquet files written and committed by Spark. Each
row is one shard of about `shard_tokens` ids with its own grammar: rule pairs,
expansion lengths and compressed sequence as little-endian unsigned 32-bit
integers, plus the doc_ids and token counts of its documents in order. A shard
holds whole documents, so any document or token range is read from one row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.grammar import Grammar, compress, decode, symbol_ends
from txrisk.llm.staging import small_side, staged
from txrisk.llm.tokens import ID_TYPE, tokenizer_spec, worker_encoder
from txrisk.sources.tables import read_table, scratch_path

SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
    "first_rule bigint, rules binary, expansion_lengths binary, sequence binary"
)


def _shard_writer(spec: str, end_id: int, first_rule: int, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec)
        end = np.asarray([end_id], dtype=ID_TYPE).tobytes()
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held, shard, part = 0, 0, 0

        def flush() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), dtype=ID_TYPE)
            g = compress(tokens, first_rule)
            sizes = [len(i) // ID_TYPE.itemsize for i in ids]
            row = [part, shard, list(doc_ids), sizes, len(tokens), first_rule]
            row += [a.astype(ID_TYPE).tobytes() for a in (g.rules, g.expansion_lengths, g.sequence)]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            columns = [pa.array([v], type=t) for v, t in zip(row, types + [pa.binary()] * 3)]
            names = [f.split()[0] for f in SHARD_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                ids.append(found + end)
                held += len(ids[-1]) // ID_TYPE.itemsize
                if held >= shard_tokens:
                    yield flush()
                    doc_ids, ids, held, shard = [], [], 0, shard + 1
        if ids:
            yield flush()

    return write


def write_token_dataset(
    docs: DataFrame, path: str, spec: str, end_id: int, first_rule: int = 1 << 20, shard_tokens: int = 1_000_000
) -> None:
    """Tokenise `docs` (doc_id, text; other columns are ignored) into `path`,
    which must not exist yet.

    Every document ends with `end_id`; a NULL or empty text has only that id.
    Rows are ordered by doc_id, NULL first, and rows of equal doc_id by their
    text's hash; each is a document of its own. `first_rule` must exceed every
    token id. An empty table gives an empty dataset."""
    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    shards = ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        _shard_writer(spec, end_id, first_rule, shard_tokens), SHARD_SCHEMA
    )
    shards.write.parquet(path)


def _shard_starts(shards: DataFrame) -> DataFrame:
    """(part, shard, start): ids in front of each shard. The running total over
    parts sees one row per Spark partition of the writing job."""
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    )
    return sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "shard", (F.col("before") + F.coalesce(inside, F.lit(0))).alias("start")
    )


def read_grammar(row) -> Grammar:
    """The grammar of one shard row (a Row or dict of the dataset's columns)."""
    rules, lengths, sequence = (
        np.frombuffer(row[c], dtype=ID_TYPE) for c in ("rules", "expansion_lengths", "sequence")
    )
    return Grammar(int(row["first_rule"]), rules.reshape(-1, 2), lengths, sequence)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            grammar = read_grammar(row)
            ends = symbol_ends(grammar)
            sizes = np.asarray(row["doc_tokens"], dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            # About a million ids at a time, so that Arrow batches stay small.
            for group in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(starts // 1_000_000)) + 1):
                first = int(starts[group[0]])
                ids = decode(grammar, first, int(starts[group[-1]] + sizes[group[-1]]), ends).astype(ID_TYPE)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_ids"][k] for k in group], type=pa.int64()),
                        pa.array(starts[group] + row["start"], type=pa.int64()),
                        pa.array(sizes[group], type=pa.int64()),
                        pa.array([ids[starts[k] - first :][: sizes[k]].tobytes() for k in group], type=pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )


def read_token_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Shards of one part may lie in several files, so rows are matched by number.
    starts = small_side(staged(spark, _shard_starts(shards), "shard-starts"))
    placed = shards.join(starts, ["part", "shard"])
    return placed.mapInArrow(_decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_dataset_table(
    spark: SparkSession, tables_dir: str, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as a token dataset (word-level tokenizer, end id 2),
    read it back and describe each document by the CRC-32 of its ids."""
    output = output or os.path.join(scratch_path(spark, "tokens"), "shards")
    docs = read_table(spark, tables_dir, "documents")
    write_token_dataset(docs, output, tokenizer_spec("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return read_token_dataset(spark, output).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

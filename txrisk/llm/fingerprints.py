"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; each is the majority of that bit in the hashes of
the text's word shingles. Texts whose fingerprints differ in at most 4 bits are
linked.

Partners are found by equal keys. A fingerprint is cut into three segments of at
most 23 bits, the length of the perfect binary Golay code, and each segment is
decoded to the codewords within 4 bits of it (one or six). Two segments that
differ in at most 2 bits have such a codeword in common: the one nearest to a
word half-way between them. Four errors leave two cases:

* a segment without an error. One of the other two then has at most 2, so the
  exact segment and a codeword of another are a common key;
* an error in every segment. None has more than 2 then, so a codeword of each
  make up a common key.

Keys have over 30 bits, so fingerprints that are not alike rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.llm.staging import small_side, staged
from txrisk.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the binary Golay code

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None) -> int:
    """Fingerprint of a text. A-Z are lower-cased and words end at ASCII white
    space; repeated shingles count each time. Fewer than 4 words are one
    shingle; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), dtype=np.uint8).reshape(-1, 8)
    ones = [np.bincount(column, minlength=256) @ _BYTE_BITS for column in hashes.T]
    return int.from_bytes(np.packbits(2 * np.concatenate(ones) > len(hashes)).tobytes(), "big")


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t) for t in batch.column(1).to_pylist()], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs`; the bits of the fingerprint
    are those of the long."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _fingerprint_rows, "doc_id bigint, fingerprint bigint"
    )


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; codewords have none."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_patterns() -> np.ndarray:
    """For each remainder the one or six patterns of at most 4 bits that have
    it, -1 where there are fewer."""
    table = np.full((2048, 6), -1, dtype=np.int64)
    used = np.zeros(2048, dtype=np.int64)
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    for pattern, rest in zip(patterns, _remainder(patterns)):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


_PATTERNS = _error_patterns()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the codewords within 4 bits of each 23-bit word, six
    columns, -1 where there is none."""
    errors = _PATTERNS[_remainder(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of all keys of an array of fingerprints."""
    unsigned = fingerprints.view(np.uint64)
    segments = [((unsigned >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
    codes = [near_codewords(s) for s in segments]
    a, b, c = codes[0][:, :, None, None], codes[1][:, None, :, None], codes[2][:, None, None, :]
    triples = np.where((a < 0) | (b < 0) | (c < 0), -1, (a << 24) | (b << 12) | c).reshape(len(fingerprints), -1)
    found = [triples]
    for kind, (exact, near) in enumerate(permutations(range(3), 2), start=1):
        pair = (kind << 36) | (segments[exact][:, None] << 12) | codes[near]
        found.append(np.where(codes[near] < 0, -1, pair))
    table = np.concatenate(found, axis=1)
    rows, columns = np.nonzero(table >= 0)
    return rows, table[rows, columns]


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            rows, found = keys(part.column(0).to_numpy(zero_copy_only=False))
            columns = [pa.array(found), *(c.take(pa.array(rows)) for c in part.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "id", "component"])


def _keyed(labelled: DataFrame) -> DataFrame:
    """All keys of (fingerprint, component). One stored file of fingerprints makes
    a great many keys, so the rows are first dealt out to all tasks."""
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = labelled.select("fingerprint", "component").repartition(parts, "fingerprint")
    return dealt.mapInArrow(_key_rows, "key bigint, id bigint, component bigint")


def _alike(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def link_fingerprints(spark: SparkSession, fingerprints: DataFrame) -> DataFrame:
    """(node, component) of the fingerprints that have a partner within 4 bits,
    from a stored table of distinct ones (fingerprint).

    First only the smallest and the largest member of every key are compared,
    which joins most of a large group of like fingerprints. Keys whose members
    all lie in one component are then done. In the others, members of different
    components meet each other, so no group is ever paired in full."""
    rows = _keyed(fingerprints.withColumn("component", F.col("fingerprint")))
    ends = (F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    shared = staged(spark, rows.groupBy("key").agg(*ends).where("n > 1"), "shared-keys")
    links = shared.where(_alike("low", "high")).select(F.col("low").alias("src"), F.col("high").alias("dst")).distinct()
    links = staged(spark, links, "fingerprint-links")
    known = staged(spark, connected_components(spark, links), "fingerprint-components")

    def labelled(ids: DataFrame, name: str) -> DataFrame:
        found = ids.join(small_side(known.withColumnRenamed("node", name), 1_000_000), name, "left")
        return found.withColumn("component", F.coalesce("component", name))

    rows = _keyed(staged(spark, labelled(fingerprints.select("fingerprint"), "fingerprint"), "labelled-fingerprints"))
    homes = labelled(shared.where("n > 2").select("key", "low"), "low").select("key", F.col("component").alias("home"))
    homes = small_side(staged(spark, homes, "crowded-keys"), 1_000_000)
    mixed = rows.join(homes, (rows["key"] == homes["key"]) & (F.col("component") != F.col("home"))).select(rows["key"])
    mixed = staged(spark, mixed.distinct(), "mixed-keys")
    members = staged(spark, rows.join(small_side(mixed, 1_000_000), "key"), "mixed-members")
    others = members.select("key", F.col("id").alias("other"), F.col("component").alias("other_component"))
    late = members.join(others, "key").where((F.col("component") < F.col("other_component")) & _alike("id", "other"))
    late = staged(spark, late.select(F.col("id").alias("src"), F.col("other").alias("dst")).distinct(), "late-links")
    return connected_components(spark, links.union(late)) if late.count() else known


def group_by_fingerprint(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: component_id is the
    smallest doc_id that can be reached over links, itself included.

    `docs` needs doc_id and text; other columns are ignored and repeated rows
    all come back. Texts that are NULL or have no words share fingerprint 0 and
    are linked like any others. A NULL doc_id is never a component_id unless
    its whole component has none. An empty table gives no rows."""
    found = staged(spark, fingerprint_documents(docs), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct = staged(spark, distinct, "distinct-fingerprints")
    linked = link_fingerprints(spark, distinct)
    groups = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = staged(spark, groups.where("component IS NOT NULL OR copies > 1").withColumn(
        "component", F.coalesce("component", "fingerprint")
    ), "fingerprint-groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = staged(spark, groups.select("fingerprint", "component").join(smallest, "component"), "fingerprint-labels")
    labels = small_side(labels.select("fingerprint", "component_id", F.lit(True).alias("grouped")), 2_000_000)
    return found.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def fingerprint_groups_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    groups = group_by_fingerprint(spark, read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")

"""Near-duplicate documents: an exact Jaccard join on word shingles with
adaptive multi-match prefixes.

1. Documents with the same shingle set form a class; one text stands for it.
2. If two sets of which the larger has n shingles reach similarity t, they
   share at least ceil(t n), so in any common order their first
   n - ceil(t n) + k shingles share at least k. A first look takes hash order
   and k = n / 10: classes that have fewer shingles there in common with any
   others than their smallest possible partner's k are done.
3. For the rest Spark counts every shingle exactly and orders rare ones first.
   Every class picks its own k: a longer prefix that must match more often
   where the counts promise fewer candidates that way.
4. Classes that share prefix shingles are compared on their sets. Large groups
   would give far too many pairs, so in each round a class is compared with one
   partner only, the one with most shared shingles among one member of each
   shingle's group. Then only pairs whose classes are still in different
   components are left, and all of those with enough shared prefix shingles are
   compared. Set sizes and the places of shared shingles rule out most pairs
   before any set is read.

Components are therefore those of the complete similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from txrisk.llm.components import connected_components
from txrisk.llm.staging import small_side, staged
from txrisk.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MAX_MATCHES = 4
_MIX = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles of a text. A-Z are
    lower-cased and words end at ASCII white space. A text of fewer words is one
    shingle; one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = min(len(ids), SHINGLE_WORDS)
    total = np.full(len(ids) - n + 1, n, dtype=np.uint64) * _MIX[-1]
    for i in range(n):
        total += ids[i : len(ids) - n + 1 + i] * _MIX[i]
    return np.unique(total)


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILARITY_PERCENT) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least `percent`."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def prefix(tokens: np.ndarray, frequency: np.ndarray, percent: int = SIMILARITY_PERCENT) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its shingles a partner must share.
    `frequency` holds the number of classes with each shingle. Of 1 to `MAX_MATCHES`
    required matches the one with the fewest expected candidates is taken."""
    order = np.lexsort((tokens, frequency))
    needed = -(-percent * len(tokens) // 100)
    choices = np.arange(1, min(MAX_MATCHES, needed) + 1)
    lengths = len(tokens) - needed + choices
    # Every shingle costs its own row besides the candidates it brings.
    cost = np.cumsum(frequency[order] - 1.0)[lengths - 1] / choices + lengths
    matches = int(choices[np.argmin(cost)])
    return tokens[order[: len(tokens) - needed + matches]], matches


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_set(t, hashes) for t in batch.column(2).to_pylist()]
        ids = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
        columns = [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_shingles", "set_id"])


def first_prefix(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For set sizes, how many of a set's first shingles in hash order to look
    at, and how many of them others must have. A partner may be smaller, down
    to the required overlap, and then promises fewer matches."""
    overlap = -(-SIMILARITY_PERCENT * sizes // 100)
    return sizes - overlap + -(-sizes // 10), -(-overlap // 10)


def _first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_set(t, hashes) for t in batch.column(1).to_pylist()]
        if sets:
            lengths, matches = first_prefix(np.array([len(s) for s in sets], dtype=np.int64))
            # Sets are sorted by hash.
            columns = [np.concatenate([s[:m] for s, m in zip(sets, lengths)]).view(np.int64)]
            columns += [np.repeat(c, lengths) for c in (batch.column(0).to_numpy(zero_copy_only=False), matches)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "id", "k"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_set(t, hashes).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "tokens"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(t, dtype=np.int64) for t in batch.column(1).to_pylist()]
        if sets:
            sizes = np.array([len(s) for s in sets])
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            columns = [np.concatenate(sets), np.repeat(ids, sizes), np.repeat(sizes, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "id", "n"])


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes from (id, n, tokens, counts), where tokens are the shingles that
    other classes have too. All others come first in the order."""
    for batch in batches:
        rows = []
        for id_, n, tokens, counts in zip(*(c.to_pylist() for c in batch.columns)):
            alone = n - len(tokens)
            frequency = np.concatenate([np.ones(alone), np.array(counts, dtype=np.float64)])
            order = np.concatenate([np.zeros(alone, dtype=np.int64), np.array(tokens, dtype=np.int64)])
            chosen, k = prefix(order, frequency)
            place = np.arange(alone + 1, len(chosen) + 1)
            rows.append((chosen[alone:], *(np.full(len(place), v, dtype=np.int64) for v in (id_, n, k)), place))
        if rows:
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "id", "n", "k", "place"])


def _candidate_sets(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(id, tokens) of the classes that pass the first look."""
    first = staged(spark, texts.select("id", "text").mapInArrow(_first_look, "token bigint, id bigint, k bigint"), "first-look")
    shared = first.groupBy("token").count().where("count > 1").select("token")
    enough = first.join(shared, "token", "left_semi").groupBy("id", "k").count().where("count >= k").select("id")
    chosen = small_side(staged(spark, enough, "candidates"), 2_000_000)
    return staged(spark, texts.join(chosen, "id").select("id", "text").mapInArrow(_full_sets, "id bigint, tokens binary"), "sets")


def _prefixes(sets: DataFrame) -> DataFrame:
    """(token, id, n, k, place) of the prefix shingles that several classes have."""
    rows = sets.mapInArrow(_set_rows, "token bigint, id bigint, n bigint")
    counts = rows.groupBy("token").count().where("count > 1")
    # One list is as long as its own text at most.
    shared = rows.join(counts, "token").groupBy("id", "n").agg(F.collect_list(F.struct("token", "count")).alias("shared"))
    possible = shared.where(100 * F.size("shared") >= SIMILARITY_PERCENT * F.col("n"))
    return possible.select("id", "n", "shared.token", "shared.count").mapInArrow(
        _prefix_rows, "token bigint, id bigint, n bigint, k bigint, place bigint"
    )


@F.pandas_udf(BooleanType())
def _sets_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = zip(left, right)
    return pd.Series([similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs], dtype=bool)


def _possible(other: str):
    """Whether two sets can be similar, given their sizes and the places of one
    shared shingle: they share no more than lies before it in both and after it
    in both."""
    n, place, other_n, other_place = F.col("n"), F.col("place"), F.col(f"{other}n"), F.col(f"{other}place")
    most = F.least(place, other_place) + F.least(n - place, other_n - other_place)
    return (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (n + other_n)


def _verified(spark: SparkSession, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """The pairs (src, dst) whose sets are similar."""
    pairs = staged(spark, pairs.select("src", "dst"), f"{name}-pairs")
    targets = staged(spark, pairs.select(F.col("dst").alias("id")).distinct(), f"{name}-targets")
    left = sets.select(F.col("id").alias("src"), F.col("tokens").alias("left")).join(small_side(pairs, 1_000_000), "src")
    right = sets.join(small_side(targets, 2_000_000), "id").select(F.col("id").alias("dst"), F.col("tokens").alias("right"))
    found = left.join(right, "dst").where(_sets_similar("left", "right")).select("src", "dst")
    return staged(spark, found, f"{name}-links")


def _labelled(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Prefix rows with the current component of their class."""
    known = components.select(F.col("node").alias("id"), "component")
    return prefixes.join(small_side(known, 1_000_000), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _open_pairs(rows: DataFrame) -> int:
    """Number of (shingle, pair) combinations across components."""
    sizes = rows.groupBy("token", "component").agg(F.count("*").cast("double").alias("m"))
    totals = sizes.groupBy("token").agg((F.sum("m") * F.sum("m") - F.sum(F.col("m") * F.col("m"))).alias("open"))
    return int(totals.agg(F.sum("open")).first()[0] or 0) // 2


def similar_classes(spark: SparkSession, texts: DataFrame, pairs_per_row: int = 4) -> DataFrame:
    """(node, component) of the classes that have a similar partner, from
    `texts` (id, text), one text with at least one word per class. Rounds with
    one partner per class go on while each at least halves the open pairs and
    more than `pairs_per_row` of them per prefix row are left; the last step
    always compares every open pair."""
    sets = _candidate_sets(spark, texts)
    prefixes = staged(spark, _prefixes(sets), "prefixes")
    size = prefixes.count()

    links = spark.createDataFrame([], "src bigint, dst bigint")
    components = spark.createDataFrame([], "node bigint, component bigint")
    labelled = _labelled(prefixes, components)
    seed, before, now = 0, float("inf"), _open_pairs(labelled)
    while not seed or (now > pairs_per_row * size and 2 * now < before):
        hub = F.min(F.struct(F.xxhash64("component", F.lit(seed)).alias("draw"), "id", "n", "place", "component")).alias("hub")
        partner = F.max(F.struct("shared", "dst")).alias("best")
        pairs = (
            labelled.join(labelled.groupBy("token").agg(hub), "token")
            .where((F.col("component") != F.col("hub.component")) & _possible("hub."))
            .groupBy(F.col("id").alias("src"), F.col("hub.id").alias("dst"))
            .agg(F.count("*").alias("shared"))
            .groupBy("src")
            .agg(partner)
            .select("src", "best.dst")
        )
        found = _verified(spark, pairs, sets, "group")
        seed += 1
        if not found.count():
            break
        links = links.union(found)
        components = staged(spark, connected_components(spark, links), "group-components")
        labelled = staged(spark, _labelled(prefixes, components), "labelled-prefixes")
        before, now = now, _open_pairs(labelled)

    # Of each shingle's group, members outside its largest component meet all
    # members of other components.
    largest = (
        labelled.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components"))
        .where("components > 1")
        .select("token", F.col("top.component").alias("largest"))
    )
    mixed = staged(spark, labelled.join(largest, "token"), "mixed-shingles")
    few = mixed.where("component <> largest").select(
        "token", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "k", "place", "component"))
    )
    pairs = (
        mixed.join(few, "token")
        .where(
            (F.col("component") != F.col("other_component"))
            & ((F.col("component") == F.col("largest")) | (F.col("id") < F.col("other_id")))
            & _possible("other_")
        )
        .groupBy(F.least("id", "other_id").alias("src"), F.greatest("id", "other_id").alias("dst"))
        .agg(F.count("*").alias("shared"), F.min(F.least("k", "other_k")).alias("needed"))
        .where("shared >= needed")
    )
    found = _verified(spark, pairs, sets, "open")
    return connected_components(spark, links.union(found)) if found.count() else components


def group_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, row, n_shingles, group, component_id) of every document: `group`
    is equal for documents joined by links and NULL for those without words,
    component_id the smallest doc_id of the group, and `row` the hash of doc_id
    and text.

    `docs` needs doc_id and text; other columns are ignored and repeated rows
    all come back. A text without words, or NULL, is alone, with its own doc_id
    as component_id. An empty table gives no rows."""
    row = F.xxhash64("doc_id", "text")
    described = staged(
        spark,
        docs.select("doc_id", row.alias("row"), "text").mapInArrow(
            _describe, "doc_id bigint, row bigint, n_shingles bigint, set_id bigint"
        ),
        "shingle-sets",
    )
    sets = staged(
        spark,
        described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id")),
        "set-classes",
    )
    chosen = sets.select("row", F.col("set_id").alias("id"))
    texts = docs.select(row.alias("row"), "text").join(small_side(chosen, 2_000_000), "row").select("id", "text")
    linked = staged(spark, similar_classes(spark, texts), "similar-classes")
    groups = sets.join(linked, sets["set_id"] == linked["node"], "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("group")
    )
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = staged(spark, groups.select("set_id", "group").join(smallest, "group"), "set-groups")
    return described.join(small_side(labels, 2_000_000), "set_id", "left").select(
        "doc_id",
        "row",
        "n_shingles",
        "group",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with all its columns, reduced to the document with the smallest
    doc_id of every group. Documents without words all stay; a kept document
    whose row repeats stays once."""
    groups = staged(spark, group_documents(spark, docs), "document-groups")
    rank = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row")
    first = groups.where("group IS NOT NULL").groupBy("group").agg(F.min(rank).alias("first"))
    alone = groups.where("group IS NULL").select("row", F.lit(False).alias("once"))
    kept = staged(spark, first.select("first.row", F.lit(True).alias("once")).union(alone.distinct()), "kept-documents")
    repeated = staged(
        spark,
        groups.where("group IS NOT NULL").groupBy("row").count().where("count > 1").select("row").join(kept, "row").select("row"),
        "repeated-rows",
    )
    names = set(docs.columns)
    key = next(n for n in ("row_key", *(f"row_key_{i}" for i in range(len(names) + 1))) if n not in names)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    stay = keyed.join(small_side(kept.select(F.col("row").alias(key)), 2_000_000), key, "left_semi")
    again = small_side(repeated.select(F.col("row").alias(key)), 2_000_000)
    once = stay.join(again, key, "left_anti")
    return once.unionByName(stay.join(again, key, "left_semi").dropDuplicates([key])).select(docs.columns)


def near_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return group_documents(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )

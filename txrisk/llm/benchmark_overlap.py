"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of `window` consecutive words (a
shorter item is one window). A document that holds a window holds all its word
shingles, so one shingle per window is enough to find every candidate: the one
that is rarest in the documents. The position of that shingle fixes where the
window would have to start; starts outside the document are dropped and the
rest compared word by word. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.staging import small_side, staged
from txrisk.sources.tables import read_table

WINDOW = 10
SHINGLE = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased; NULL has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _shingles(words: Column, n: int) -> Column:
    """Hash of the n words from each position on."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, n))))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, passage, size): the windows of every item, words joined by blanks."""
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - window + 1))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice(words, s, window))).alias("part"))
        .select("item_id", F.array_join("part", " ").alias("passage"), F.size("part").alias("size"))
        .distinct()
    )


def _candidates(spark: SparkSession, docs: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """(key, start, passage, size): places where a window may start, from its
    rarest shingle of n words."""
    parts = windows.select(
        "passage", "size", F.posexplode(_shingles(F.split("passage", " "), n)).alias("at", "shingle")
    ).where(F.col("at") <= F.col("size") - n)
    parts = staged(spark, parts, "window-shingles")
    wanted = staged(spark, parts.select("shingle").distinct(), "wanted-shingles")
    words = words_of(F.col("text"))
    found = (
        docs.select(text_key(F.col("text")).alias("key"), words.alias("words"))
        .select("key", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), n)).alias("pos", "shingle"))
        .join(small_side(wanted), "shingle")
    )
    found = staged(spark, found, "shingle-places")
    counts = found.groupBy("shingle").count()
    rarest = (
        parts.join(counts, "shingle")
        .groupBy("passage", "size")
        .agg(F.min(F.struct("count", "shingle", "at")).alias("rarest"), F.countDistinct("at").alias("present"))
        .where(F.col("present") == F.col("size") - n + 1)  # a window with an absent shingle occurs nowhere
        .select("passage", "size", "rarest.shingle", "rarest.at")
    )
    start = F.col("pos") - F.col("at")
    return (
        found.join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select("key", start.alias("start"), "passage", "size")
        .distinct()
    )


def find_overlap(
    spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE
) -> DataFrame:
    """(key, n_hit, item_ids) of every text that holds a window of an item:
    `key` is the SHA-256 of the text, n_hit the number of its words inside any
    window, item_ids the sorted ids of the items found, as strings.

    `docs` needs text, `items` item_id and text; other columns are ignored.
    Texts without words match nothing. Items that share an id count as one;
    those without id still hit but are not listed."""
    windows = staged(spark, item_windows(items, window), "benchmark-windows")
    lengths = [r[0] for r in windows.select(F.least("size", F.lit(shingle)).alias("n")).distinct().collect()]
    passages = windows.select("passage", "size").distinct()
    parts = [_candidates(spark, docs, passages.where(F.least("size", F.lit(shingle)) == n), n) for n in sorted(lengths)]
    if not parts:
        return spark.createDataFrame([], "key binary, n_hit bigint, item_ids array<string>")
    places = staged(spark, reduce(DataFrame.union, parts), "window-places")

    # Texts with candidates are read once more, each once, to compare the words.
    keys = staged(spark, places.select("key").distinct(), "candidate-texts")
    texts = (
        docs.select(text_key(F.col("text")).alias("key"), "text")
        .join(small_side(keys), "key")
        .groupBy("key")
        .agg(F.first("text").alias("text"))
    )
    per_text = places.groupBy("key").agg(F.collect_list(F.struct("start", "passage", "size")).alias("places"))
    words = F.col("words")
    real = F.filter(
        "places", lambda p: F.array_join(F.slice(words, p["start"] + 1, p["size"]), " ") == p["passage"]
    )
    hits = staged(
        spark,
        texts.select("key", words_of(F.col("text")).alias("words"))
        .join(per_text, "key")
        .select("key", F.explode(real).alias("p"))
        .select("key", "p.start", "p.passage", "p.size"),
        "window-hits",
    )

    # Words covered by the union of the hit stretches.
    end = F.col("start") + F.col("size")
    ordered = Window.partitionBy("key").orderBy("start", "size")
    before = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))))
    covered = (
        hits.select("key", "start", "size").distinct().withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    )
    found = (
        hits.select("key", "passage")
        .join(windows.select("passage", "item_id"), "passage")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return covered.join(found, "key")


def remove_overlapping(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    found = staged(spark, find_overlap(spark, docs, items).select("key"), "contaminated-texts")
    return docs.join(small_side(found), text_key(docs["text"]) == found["key"], "left_anti")


def benchmark_overlap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = staged(spark, find_overlap(spark, docs, read_table(spark, tables_dir, "benchmark")), "benchmark-overlap")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", text_key(F.col("text")).alias("key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(small_side(found), "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )

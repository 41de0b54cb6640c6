"""Removal of passages that repeat within or across documents.

Texts are cut into units: the whole text, its paragraphs, lines, and sentences
within lines. Normalised units are hashed and counted over all documents. Of
each repeated unit the occurrence in the document with the smallest doc_id,
earliest in its text, stays. The others are removed: lines and larger units from
`min_block_words` words on, and sentences inside otherwise new lines where they
make up a stretch of at least `min_words` words, so that short phrases that
recur by chance stay in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.staging import small_side, staged
from txrisk.sources.tables import read_table

MIN_WORDS = 25
MIN_BLOCK_WORDS = 5
_CUT = re.compile(r"\n+|(?<=[.!?]) +|(?<=[。！？]) *")
# Scripts without spaces: about two characters a word in Chinese and Japanese,
# about four in Thai, Lao, Burmese and Khmer.
_HAN = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_THAI = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_HAN}{_THAI}]")
_WORD = re.compile(f"[{_HAN}]{{1,2}}|[{_THAI}]{{1,4}}|[^\\s{_HAN}{_THAI}]+")
_SPANS = "array<struct<start: bigint, end: bigint>>"


def count_words(text: str) -> int:
    return len(_WORD.findall(text) if _UNSPACED.search(text) else text.split())


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of the sentences of a text, in order, end exclusive. A line
    end also ends a sentence; blank ones are left out."""
    out, at = [], 0
    for cut in _CUT.finditer(text):
        out.append((at, cut.start()))
        at = cut.end()
    return [(a, b) for a, b in [*out, (at, len(text))] if text[a:b].strip()]


def units(text: str, places: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """(first, last, is a line or more) of all units of a text as ranges of its
    sentences `places`, last exclusive, in text order."""
    count = len(places)
    ends = [text.count("\n", a[1], b[0]) for a, b in zip(places, places[1:])]
    blocks = {(0, count)} if places else set()
    for least in (1, 2):  # lines, then paragraphs
        cuts = [0, *(i for i, n in enumerate(ends, 1) if n >= least), count]
        blocks.update(zip(cuts[:-1], cuts[1:]) if places else ())
    return sorted([(*b, True) for b in blocks] + [(i, i + 1, False) for i in range(count) if (i, i + 1) not in blocks])


def _hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, doc_id, text) to one row per unit: unit hash, position, word count.
    Case and amount of white space do not matter."""
    for batch in batches:
        rows, ids, texts = batch.columns
        owner, at, sizes, digests = [], [], [], []
        for n, text in enumerate(texts.to_pylist()):
            places = sentences(text)
            plain = [" ".join(text[a:b].lower().split()) for a, b in places]
            words = [count_words(p) for p in plain]
            for i, (first, last, _) in enumerate(units(text, places)):
                owner.append(n)
                at.append(i)
                sizes.append(sum(words[first:last]))
                digests.append(xxhash.xxh3_64_intdigest(" ".join(plain[first:last])) - (1 << 63))
        owner = pa.array(owner, type=pa.int64())
        columns = [rows.take(owner), ids.take(owner), pa.array(at, pa.int32()), pa.array(sizes, pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(digests, pa.int64())], names=["row", "doc_id", "unit", "n_words", "digest"]
        )


def repeated_spans(text: str, repeated: list[int], min_words: int, min_block_words: int) -> list[tuple[int, int]]:
    """Stretches to remove, given the numbers of the repeated units: lines and
    larger units of at least `min_block_words` words, and any consecutive
    repeated sentences with at least `min_words` words."""
    places = sentences(text)
    words = [count_words(text[a:b]) for a, b in places]
    found, whole = units(text, places), set()
    marked: set[int] = set()
    for first, last, block in (found[i] for i in repeated):
        marked.update(range(first, last))
        if block and sum(words[first:last]) >= min_block_words:
            whole.update(range(first, last))
    for first, last, block in found:
        # A line put together from repeated sentences is not new either.
        if block and all(i in marked and words[i] >= min_block_words for i in range(first, last)):
            whole.update(range(first, last))
    for first, last in _stretches(marked):
        if sum(words[first:last]) >= min_words:
            whole.update(range(first, last))
    return [(places[first][0], places[last - 1][1]) for first, last in _stretches(whole)]


def _stretches(numbers: set[int]) -> list[tuple[int, int]]:
    """(first, last) of runs of consecutive numbers, last exclusive."""
    firsts = sorted(i for i in numbers if i - 1 not in numbers)
    return list(zip(firsts, sorted(i + 1 for i in numbers if i + 1 not in numbers)))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans and the white space behind each."""
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at:start])
        at = end
        while at < len(text) and text[at] in " \n":
            at += 1
    return "".join([*parts, text[at:]])


def _removal_udf(min_words: int, min_block_words: int):
    @F.pandas_udf(f"struct<text: string, removed: {_SPANS}>")
    def remove(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, marks in zip(texts, repeated):
            some = text and marks is not None
            spans = repeated_spans(text, list(marks), min_words, min_block_words) if some else []
            kept.append(cut_spans(text, spans) if spans else text)
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"text": kept, "removed": removed})

    return remove


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS, min_block_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, and the
    removed (start, end) offsets in the original text.

    `docs` needs doc_id and text; other columns are ignored. NULL and empty
    texts stay as they are. Rows equal in doc_id and text count as one document
    and come back alike. A NULL doc_id ranks after all others. Unit hashes have
    64 bits. An empty table gives no rows."""
    row = F.xxhash64("doc_id", "text")
    hashed = (
        docs.where(F.length("text") > 0)
        .select(row.alias("row"), "doc_id", "text")
        .mapInArrow(_hash_units, "row bigint, doc_id bigint, unit int, n_words int, digest bigint")
    )
    frequent = staged(
        spark, hashed.groupBy("digest").count().where("count > 1").select("digest"), "repeated-units"
    )
    places = staged(spark, hashed.join(small_side(frequent, 4_000_000), "digest"), "unit-places")
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row", "unit")
    first = places.groupBy("digest").agg(F.min(order).alias("first"))
    later = (
        places.distinct()
        .join(first, "digest")
        .where((F.col("row") != F.col("first.row")) | (F.col("unit") != F.col("first.unit")))
        .groupBy("row")
        .agg(F.collect_list("unit").alias("repeated"), F.sum("n_words").alias("n"))
        .where(F.col("n") >= min(min_words, min_block_words))
        .select("row", "repeated")
    )
    marked = staged(spark, later, "repeated-by-document")
    return (
        docs.select("doc_id", "text", row.alias("row"))
        .join(marked, "row", "left")
        .select("doc_id", _removal_udf(min_words, min_block_words)("text", "repeated").alias("done"))
        .select("doc_id", "done.text", "done.removed")
    )


def deduplicated_passages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return remove_repeated_passages(spark, read_table(spark, tables_dir, "documents"))

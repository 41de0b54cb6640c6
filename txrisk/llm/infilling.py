"""Fill-in-the-middle: documents reordered so that a model learns to complete a
gap from the text before and after it.

A document is cut at two drawn places into prefix, middle and suffix, and the
middle moves to the end behind marks. Texts are cut as UTF-8 bytes. Counting
their characters needs no decoding: a sparse index holds only the characters of
several bytes, and everything between them is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_IS_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])


class MultibyteIndex:
    """Places and excess bytes of the characters of a UTF-8 text that take more
    than one byte; converts cuts between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        first = data[self._bytes]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self._before = np.concatenate([[0], np.cumsum(excess)])
        self._chars = self._bytes - self._before[:-1]
        self.n_chars = len(data) - int(self._before[-1])

    def to_chars(self, cut: int) -> int:
        return int(cut - self._before[np.searchsorted(self._bytes, cut)])

    def to_bytes(self, cut: int) -> int:
        return int(cut + self._before[np.searchsorted(self._chars, cut)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte ends of the words of a text. White space belongs to the word behind
    it; at the end of the text it is a word of its own."""
    space = _IS_SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def _arranged(text: str | None, draws: list[int], unit: str, share: int, suffix_first: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8)
    index = MultibyteIndex(data)
    ends = word_ends(data) if unit == "word" else None
    n = index.n_chars if ends is None else len(ends)
    if not raw or draws[2] % 100 >= share or any(m in raw for m in _MARKS):
        return n, "plain", None, None, text or ""
    units = sorted(d % (n + 1) for d in draws[:2])
    cuts = [index.to_bytes(u) if ends is None else int(ends[u - 1]) if u else 0 for u in units]
    prefix, middle, suffix = raw[: cuts[0]], raw[cuts[0] : cuts[1]], raw[cuts[1] :]
    p, s, m = _MARKS
    psm = draws[3] % 100 >= suffix_first
    parts = [p, prefix, s, suffix, m, middle] if psm else [s, suffix, p, prefix, m, middle]
    before = index.to_chars(cuts[0])
    output = b"".join(parts).decode("utf-8", "surrogatepass")
    return n, "psm" if psm else "spm", before, index.to_chars(cuts[1]) - before, output


def _arrange_udf(unit: str, share: int, suffix_first: int):
    schema = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"

    @F.pandas_udf(schema)
    def arrange(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows = [_arranged(t, [int(x, 16) for x in d.split(",")], unit, share, suffix_first) for t, d in zip(texts, draws)]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return arrange


def fill_in_middle(
    docs: DataFrame, seed: int = 42, unit: str = "word", share: int = 50, suffix_first: int = 80
) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars, output of every document.

    About `share` percent of the texts are reordered, `suffix_first` percent of
    those as `spm` (suffix, prefix, middle) and the others as `psm`. n counts
    the units, words or characters (`unit` "char"), between which texts are cut.
    A text that is NULL, empty or holds one of the marks stays as it is (form
    `plain`, NULL as an empty text), with NULL lengths.

    All draws depend on seed and doc_id alone, so repeated rows give repeated
    results; a NULL doc_id draws like an empty one. `docs` needs doc_id and
    text and may have other columns. An empty table gives no rows."""
    if unit not in ("word", "char"):
        raise ValueError("unit must be word or char")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.concat_ws(",", *(F.substring(digest, 1 + 8 * i, 8) for i in range(4)))
    found = _arrange_udf(unit, share, suffix_first)(F.col("text"), draws)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def restored(output: Column, form: Column) -> Column:
    """The document of a reordered text."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infilling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder all documents and describe each result, and the text restored
    from it, by SHA-256."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

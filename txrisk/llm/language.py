"""Language identification: known words first, then shorter and shorter
character n-grams.

A language's model holds log frequencies of its words and of the character
n-grams of those words. A known word scores by its word frequencies. An unseen
word scores by its longest n-grams of which any is known: first those of
`max_gram` characters, then one fewer, down to single letters. A text takes
the language with the highest total.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.staging import staged
from txrisk.sources.tables import read_table

UNKNOWN = "und"
# Letters only: some number signs, such as fractions, count as word characters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_SMOOTHING = 0.5


def words(text: str) -> list[str]:
    """Maximal runs of letters with their accents, in lower case."""
    return _WORD.findall(text.lower())


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies: `rows[0]` maps words and `rows[n]` n-grams to a row of
    `weights`, which has one column per language."""

    languages: list[str]
    rows: list[dict[str, int]]
    weights: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        known = self.rows[0].get(word)
        if known is not None:
            return self.weights[known]
        for n in range(len(self.rows) - 1, 0, -1):
            table = self.rows[n]
            found = [table[g] for g in grams(word, n) if g in table]
            if found:
                return self.weights[found].sum(axis=0)
        return np.zeros(len(self.languages))


def _sample(labelled: DataFrame, sizes: dict[str, int], docs_per_language: int) -> DataFrame:
    """(lang, text, copies): about `docs_per_language` rows of each language,
    chosen by text hash; equal rows come as one."""
    limits = {lang: min(1_000_000, -(-docs_per_language * 1_000_000 // n)) for lang, n in sizes.items()}
    limit = F.create_map(*(F.lit(v) for pair in limits.items() for v in pair))[F.col("lang")]
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit).groupBy("lang", "text").agg(
        F.count("*").alias("copies")
    )


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text, copies in zip(batch["lang"], batch["text"], batch["copies"]):
            for word, n in Counter(words(text)).items():
                counts[lang, word] += n * copies
        yield pd.DataFrame(
            {"lang": [k[0] for k in counts], "word": [k[1] for k in counts], "n": list(counts.values())}
        ).astype({"n": "int64"})


def _with_grams(counted: DataFrame, max_gram: int) -> DataFrame:
    """(size, key, lang, n): the words, as size 0, and their n-grams."""
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    parts = [counted.select(F.lit(0).alias("size"), F.col("word").alias("key"), "lang", "n")]
    for size in range(1, max_gram + 1):
        starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
        cut = F.transform(starts, lambda at, size=size: F.substring(marked, at, F.lit(size)))
        long_enough = counted.where(F.length(marked) >= size)
        parts.append(long_enough.select(F.lit(size).alias("size"), F.explode(cut).alias("key"), "lang", "n"))
    return reduce(DataFrame.union, parts)


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 3000, min_count: int = 3, max_gram: int = 4
) -> LanguageModel:
    """Fit a model on rows (text, lang); rows without either are ignored.

    At most about `docs_per_language` texts of each language are read, which
    bounds the model; words seen fewer than `min_count` times count only
    through their n-grams. Spark counts, and the driver receives one row for
    each word and n-gram kept. No usable rows give a model without languages."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [{} for _ in range(max_gram + 1)], np.zeros((0, 0)))
    spark = labelled.sparkSession
    counted = (
        _sample(labelled, sizes, docs_per_language)
        .mapInPandas(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    names = [f"n{i}" for i in range(len(languages))]
    table = staged(
        spark, _with_grams(staged(spark, counted, "word-counts"), max_gram).groupBy("size", "key").agg(*per_language), "grams"
    )
    totals = {r["size"]: r for r in table.groupBy("size").agg(F.count("*").alias("keys"), *(F.sum(n).alias(n) for n in names)).collect()}
    kept = table.where((F.col("size") > 0) | (sum(F.col(n) for n in names) >= min_count)).toArrow()
    size = kept["size"].to_numpy()
    weights = np.log(np.stack([kept[n].to_numpy() for n in names], axis=1) + _SMOOTHING)
    for i, r in totals.items():
        weights[size == i] -= np.log(np.array([r[n] for n in names]) + _SMOOTHING * (r["keys"] + 1))
    rows: list[dict[str, int]] = [{} for _ in range(max_gram + 1)]
    for at, (i, key) in enumerate(zip(size.tolist(), kept["key"].to_pylist())):
        rows[i][key] = at
    return LanguageModel(languages, rows, weights)


def language_column(model: LanguageModel, text: str = "text", max_words: int = 500_000):
    """Column struct<lang, score>: the best language of the whole text and its
    posterior probability under equal priors. NULL, empty or letterless texts
    give `und` with score 0, as does a model without languages."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast((model.languages, model.rows, model.weights))

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = LanguageModel(*shared.value)
        scores: dict[str, np.ndarray] = {}
        for texts in batches:
            langs, best = [], []
            for value in texts:
                counts = Counter(words(value)) if value else None
                if not counts or not fitted.languages:
                    langs.append(UNKNOWN)
                    best.append(0.0)
                    continue
                if len(scores) > max_words:
                    scores.clear()
                for w in counts:
                    if w not in scores:
                        scores[w] = fitted.word_score(w)
                total = np.fromiter(counts.values(), float, len(counts)) @ np.array([scores[w] for w in counts])
                odds = np.exp(total - total.max())
                at = int(np.argmax(total))
                langs.append(fitted.languages[at])
                best.append(float(odds[at] / odds.sum()))
            yield pd.DataFrame({"lang": langs, "score": best})

    return predict(F.col(text))


def _is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """Model from the labelled documents outside the held-out quarter
    (crc32 of doc_id mod 4 is 2); rows without doc_id are not learned from."""
    return train_language_model(docs.where(F.col("doc_id").isNotNull() & ~_is_held_out()))


def predicted_languages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked.
    Repeated rows all come back; an empty table gives no rows."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_column(train_on_documents(docs))
    return docs.select("doc_id", _is_held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_known_languages(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`docs` with all its columns, without the documents whose text has no
    letters or no language with a posterior of at least `min_score`. The model
    learns from the labelled rows of `docs`. If no row has both text and
    language, nothing can be judged and only letterless texts go."""
    model = train_on_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_column(model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))

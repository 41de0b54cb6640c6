"""Nearest neighbours by inner product over shifted Hilbert curves.

1. Vectors are projected onto a few random directions, shifted and cut into a
   grid, and each cell gets its position on a Hilbert curve. Several curves
   with different directions and shifts are used, as points that are close in
   space may be far apart on one curve.
2. Spark range-partitions every curve by position. A query is compared with
   the vectors in its window on each curve; the best of all windows, merged
   and reranked, give a first answer and a lower bound for its k-th score.
3. Curve windows alone miss neighbours when vectors have no structure that a
   few directions can show. So query blocks then meet the remaining vectors in
   blocks, where only vectors that reach the bound survive. The final answer
   is therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.sources.tables import read_table, scratch_path

_SLACK = 1e-9  # matrix products may differ from the exact scores in the last digits
_FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (n, d) with coordinates below 2**bits on the
    d-dimensional Hilbert curve; d * bits is at most 62."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        p = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0]) ^ swap
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t = np.where(x[-1] & q, t ^ (q - 1), t)
        q >>= 1
    x ^= t
    position = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            position = (position << 1) | ((x[i] >> b) & 1)
    return position


def _curve_udf(curves: int, dims: int, bits: int, seed: int):
    @F.pandas_udf("array<bigint>")
    def positions(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        sizes = vectors.map(len)
        for size in sizes.unique():
            rows = np.flatnonzero(sizes == size)
            x = np.stack(vectors.iloc[rows]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            found = []
            for c in range(curves):
                rng = np.random.default_rng([seed, c])
                directions = rng.standard_normal((size, dims))
                shift = rng.uniform(0, 0.5, dims)
                # Projections of unit vectors are about standard normal: 6 units cover them.
                grid = np.clip((x @ directions + 3) / 6 + shift / 4, 0, 0.999999) * (1 << bits)
                found.append(hilbert_positions(grid.astype(np.int64), bits))
            for row, keys in zip(rows, np.stack(found, axis=1)):
                out[row] = keys
        return pd.Series(out, dtype=object)

    return positions


def _best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, exact scores): highest score first, then smallest id."""
    scores = (vectors * query).sum(axis=1)
    keep = ids != own
    ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        )
    return pd.DataFrame(
        {
            "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
            "vec_id": np.concatenate([i for _, i, _ in found]),
            "score": np.concatenate([s for _, _, s in found]),
        }
    )


def _window_search(k: int, window: int, query_every: int):
    """Search along sorted curve positions; the last `window` rows of a batch
    are carried into the next, so windows cross batch borders."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            fresh = len(tail) if tail is not None else 0
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            ids, sizes = rows["vec_id"].to_numpy(), rows["vector"].map(len).to_numpy()
            found = []
            for size in np.unique(sizes):
                of_size = np.flatnonzero(sizes == size)
                vectors, own_ids = _matrix(rows["vector"].iloc[of_size]), ids[of_size]
                for i in np.flatnonzero(own_ids % query_every == 0):
                    if of_size[i] < fresh - window:
                        continue
                    near = slice(max(0, i - window), i + window + 1)
                    found.append((own_ids[i], *_best(vectors[i], own_ids[near], vectors[near], own_ids[i], k)))
            yield _rows(found)
            tail = rows.tail(2 * window)

    return search


def _block_search(k: int):
    """Search one block of vectors for one block of queries with their bounds."""

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return _rows([])
        sizes, found = rows["vector"].map(len).to_numpy(), []
        for size, asked in queries.groupby(queries["vector"].map(len)):
            fitting = rows[sizes == size]
            if not len(fitting):
                continue
            vectors, ids = _matrix(fitting["vector"]), fitting["vec_id"].to_numpy()
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                wanted = _matrix(part["vector"])
                scores = wanted @ vectors.T
                bounds = part["bound"].fillna(-np.inf).to_numpy()
                if len(ids) > k + 1:  # the own vector may be among the best k + 1
                    bounds = np.maximum(bounds, np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)])
                slack = _SLACK * np.maximum(1.0, np.abs(scores).max(axis=1))
                for i, own in enumerate(part["query_id"]):
                    near = np.flatnonzero(scores[i] >= bounds[i] - slack[i])
                    found.append((own, *_best(wanted[i], ids[near], vectors[near], own, k)))
        return _rows(found)

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): vectors that are not NULL, empty, all zero or holding
    a NULL or non-finite number. Of rows that share a vec_id the smallest
    vector stays; rows without vec_id take no part."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)
    return (
        vectors.where(F.col("vec_id").isNotNull() & good).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    )


def nearest_neighbours(
    spark: SparkSession,
    vectors: DataFrame,
    k: int = 20,
    query_every: int = 20,
    curves: int = 4,
    dims: int = 6,
    bits: int = 8,
    window: int = 100,
    block_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id,
    rank, vec_id, score. Queries are the rows whose vec_id is divisible by
    `query_every`; all other rows and queries are candidates.

    `vectors` needs vec_id and embedding; `usable_vectors` says which rows take
    part. Vectors are only compared with vectors of the same length. Ties go to
    the smaller vec_id. A query with fewer than k candidates gets them all; an
    empty table gives no rows."""
    path = scratch_path(spark, "vectors")
    usable_vectors(vectors).write.parquet(path)
    rows = spark.read.parquet(path)

    positions = _curve_udf(curves, dims, bits, seed)(F.col("vector"))
    curve = rows.select("vec_id", "vector", F.posexplode_outer(positions).alias("curve", "position"))
    order = [F.col("curve"), F.col("position"), F.col("vec_id")]
    sorted_rows = curve.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector")
    near = _top(sorted_rows.mapInPandas(_window_search(k, window, query_every), _FOUND), k)
    near_path = scratch_path(spark, "near-vectors")
    near.write.parquet(near_path)
    near = spark.read.parquet(near_path)
    bounds = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))

    # Each query block meets each vector block in one group of bounded size.
    total = rows.count()
    row_blocks = max(1, -(-total // block_rows))
    query_blocks = max(1, -(-total // (query_every * block_rows)))
    queries = (
        spark.read.parquet(path)
        .where(F.col("vec_id") % query_every == 0)
        .select(F.col("vec_id").alias("query_id"), "vector")
        .join(bounds, "query_id", "left")
    )

    def block(key: str, count: int):
        return F.pmod(F.xxhash64(key), F.lit(count))

    asked = queries.select(
        "*", block("query_id", query_blocks).alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("rb")
    )
    held = rows.select(
        "*", block("vec_id", row_blocks).alias("rb"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("qb")
    )
    keys = ["qb", "rb"]
    exact = asked.withColumn("rb", F.col("rb").cast("long")).groupBy(*keys).cogroup(
        held.withColumn("qb", F.col("qb").cast("long")).groupBy(*keys)
    ).applyInPandas(_block_search(k), _FOUND)
    return _top(near.select("query_id", "vec_id", "score").unionByName(exact), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth row of `embeddings`."""
    return nearest_neighbours(spark, read_table(spark, tables_dir, "embeddings"))

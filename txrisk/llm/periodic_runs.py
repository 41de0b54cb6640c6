"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch with smallest period q, so that words q apart are equal,
which no neighbouring word extends. Every run holds a Lyndon root: a stretch of
q words that is smaller than all its own endings. For each place of a text the
longest Lyndon word starting there, under an order of the words and under its
reverse, is therefore a candidate. It is extended to both sides by the longest
common extension (LCE) of two places, which suffix trees of the text and of its
reversal answer in constant time: it is the depth of the lowest common ancestor
of two leaves, the lowest turn of a tour through the tree between them.

Only stretches in which a number of words in a row occurs again can belong
to a run, so trees are built for those stretches alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SuffixTree:
    """Suffix tree of a list of non-negative numbers (Ukkonen's algorithm). The
    last number must be 0 and stand nowhere else."""

    def __init__(self, symbols: list[int]):
        self._size = len(symbols)
        # An inner node is a number; suffix k ends at leaf ~k, of which only the
        # start of its edge is kept.
        start, end, link, leaf = [0], [0], [0], []
        edges: list[dict[int, int]] = [{}]
        node = edge = length = pending = 0
        for i, symbol in enumerate(symbols):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                first = symbols[edge]
                child = edges[node].get(first)
                if child is None:
                    made = node
                    edges[node][first] = ~len(leaf)
                else:
                    if child < 0:
                        begin = leaf[~child]
                    else:
                        begin = start[child]
                        span = end[child] - begin
                        if length >= span:
                            edge += span
                            length -= span
                            node = child
                            continue
                    middle = begin + length
                    other = symbols[middle]
                    if other == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    made = edges[node][first] = len(start)
                    start.append(begin)
                    end.append(middle)
                    link.append(0)
                    edges.append({other: child, symbol: ~len(leaf)})
                    if child < 0:
                        leaf[~child] = middle
                    else:
                        start[child] = middle
                leaf.append(i)
                if unlinked:
                    link[unlinked] = made
                unlinked = made
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1

        # The tour visits leaves in order and notes how deep it turned before each.
        order, turns, stack = [], [], [0]
        while stack:
            node, depth = stack.pop(), 0
            while node >= 0:
                depth += end[node] - start[node]
                below = edges[node]
                *later, first = sorted(below, reverse=True)
                stack += [below[s] for s in later]
                node = below[first]
            order.append(~node)
            turns.append(leaf[~node] - ~node - depth)
        self.rank = np.empty(self._size, dtype=np.int64)
        self.rank[order] = np.arange(self._size)
        self._low = [np.asarray(turns, dtype=np.int64)]
        while 2 ** len(self._low) <= self._size:
            last, half = self._low[-1], 2 ** (len(self._low) - 1)
            self._low.append(np.minimum(last[:-half], last[half:]))

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places `a` on equal those from places `b` on
        (a <> b)."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        out = np.zeros(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._low[k][low[at]], self._low[k][high[at] - 2**k + 1])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one of smaller rank, or else the end."""
    n = len(rank)
    out = [n] * n
    for i in range(n - 2, -1, -1):
        j, own = i + 1, rank[i]
        while j < n and rank[j] > own:
            j = out[j]
        out[i] = j
    return np.asarray(out, dtype=np.int64)


def stretch_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of a stretch, given as word numbers."""
    symbols = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    n = len(symbols)
    forward, backward = SuffixTree([*symbols, 0]), SuffixTree([*symbols[::-1], 0])
    found = []
    for sign in (1, -1):
        root_end = _next_smaller((sign * forward.rank[:n]).tolist())
        # In the reverse order the end of the text is no smaller than any word,
        # so what reaches it is no Lyndon word; the first order has those runs.
        here = np.arange(n) if sign > 0 else np.flatnonzero(root_end < n)
        root_end = root_end[here]
        start = here - backward.common_extension(n - here, n - root_end)
        end = root_end + forward.common_extension(here, root_end)
        period = root_end - here
        keep = end - start >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([start, end - start, period], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _seed_words(min_words: int, min_repeats: int) -> int:
    """A run of n >= max(min_words, min_repeats * q) words equals itself q words
    on over n - q of them: at least this many, whatever q is."""
    return max(1, min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1)))


def _repeating_stretches(words: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches covered by `size` words in a row that occur more than once."""
    if len(words) <= size:
        return
    hashes, done = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while done < size:
        step = min(done, size - done)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        done += step
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    gaps = np.flatnonzero(np.diff(starts) > size)
    yield from zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + size).tolist())


def word_runs(words: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period), by start and period, of all runs of at
    least `min_words` words and `min_repeats` periods."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    for start, end in _repeating_stretches(words, _seed_words(min_words, min_repeats)):
        if end - start >= min_words:
            found.append(stretch_runs(words[start:end], min_words, min_repeats) + [start, 0, 0])
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


class WordNumbers(dict):
    """Numbers words in the order in which they are asked for."""

    def of(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words of one text; they may change between texts."""
        if len(self) > 1_000_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _collapsed(text: str | None, numbers: WordNumbers, min_words: int, min_repeats: int) -> tuple[list[dict], str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs = word_runs(numbers.of(words), min_words, min_repeats)
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    rows = [{"start": s, "length": n, "period": q} for s, n, q in runs.tolist()]
    return rows, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """doc_id, runs (array of start, length, period in words) and collapsed of
    every document: the text, words joined by one blank, of which each run keeps
    its first period only.

    Words end at ASCII white space. A run has at least `min_words` words and
    `min_repeats` periods; runs are sorted by start, then period, and may
    overlap. A text that is NULL or has no words has no runs and collapses to
    an empty text. Each row stands for itself, also if rows or ids repeat; an
    empty table gives no rows. `docs` needs doc_id and text."""
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")

    @F.pandas_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = WordNumbers()
        for texts in batches:
            rows = [_collapsed(t, numbers, min_words, min_repeats) for t in texts]
            yield pd.DataFrame({"runs": pd.Series([r for r, _ in rows], dtype=object), "collapsed": [c for _, c in rows]})

    return docs.select("doc_id", collapse("text").alias("found")).select("doc_id", "found.*")


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row per row of `collapse_runs`: doc_id, n_runs, the start, length,
    period and exponent_milli (1000 * length / period) of the run that repeats
    most often, and the SHA-256 of all runs and of the collapsed text. Ties go
    to the smaller start, then period; without runs the four are NULL."""
    more = "x.length * top.period > top.length * x.period"
    top = f"reduce(runs, runs[0], (top, x) -> IF({more}, x, top))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapsed.select("*", F.expr(f"IF(size(runs) > 0, {top}, NULL)").alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

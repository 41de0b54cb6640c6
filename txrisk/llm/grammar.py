"""Re-Pair grammar compression of token-id arrays.

Frequent neighbouring pairs are replaced by new ids (nonterminals) again and
again, so a repeated phrase ends up as one id. `expansion_lengths` tells how
many token ids each rule stands for; with it any stretch of the original
array is decoded without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BIN_BITS = 20
_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """`sequence` holds token ids below `first_rule` and rules from there on;
    rule r stands for the pair `rules[r - first_rule]` of earlier symbols."""

    first_rule: int
    rules: np.ndarray  # (n, 2) uint32
    expansion_lengths: np.ndarray  # (n,) uint32
    sequence: np.ndarray  # uint32


def _frequent_pairs(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Positions of pair keys that occur at least `min_count` times. A cheap
    count of hashed pairs leaves few positions for the exact count."""
    bins = ((keys * _HASH) >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    at = np.flatnonzero((np.bincount(bins, minlength=1 << _BIN_BITS) >= min_count)[bins])
    _, which, counts = np.unique(keys[at], return_inverse=True, return_counts=True)
    return at[counts[which] >= min_count]


def _alternate(at: np.ndarray) -> np.ndarray:
    """Of each run of overlapping pair positions keep the 1st, 3rd, 5th, ..."""
    starts = np.ones(len(at), dtype=bool)
    starts[1:] = np.diff(at) > 1
    run_start = at[np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))]
    return at[(at - run_start) % 2 == 0]


def compress(ids: np.ndarray, first_rule: int, min_count: int = 8) -> Grammar:
    """Grammar of `ids` (all below `first_rule`). Each pass replaces every pair
    seen at least `min_count` times; it stops when no such pair is left."""
    symbols = np.asarray(ids, dtype=np.uint64)
    rules: list[np.ndarray] = []
    lengths = np.ones(0, dtype=np.uint64)
    next_rule = first_rule
    places = np.arange(max(len(symbols) - 1, 0))
    while len(places):
        frequent = places[_frequent_pairs((symbols[places] << np.uint64(32)) | symbols[places + 1], min_count)]
        if not len(frequent):
            break
        at = _alternate(frequent)
        used, rule = np.unique((symbols[at] << np.uint64(32)) | symbols[at + 1], return_inverse=True)
        pairs = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], axis=1)
        known = np.concatenate([np.ones(1, dtype=np.uint64), lengths])
        size = known[np.where(pairs >= first_rule, pairs - np.uint64(first_rule) + np.uint64(1), 0).astype(np.int64)]
        lengths = np.concatenate([lengths, size.sum(axis=1, dtype=np.uint64)])
        rules.append(pairs)
        symbols[at] = (rule + next_rule).astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        next_rule += len(used)
        # Every frequent pair lost a symbol, so only pairs with a new symbol can be frequent now.
        new = at - np.arange(len(at))
        places = np.union1d(new - 1, new)
        places = places[(places >= 0) & (places < len(symbols) - 1)]
    table = np.concatenate(rules) if rules else np.zeros((0, 2))
    return Grammar(first_rule, table.astype(np.uint32), lengths.astype(np.uint32), symbols.astype(np.uint32))


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """Token ids that `symbols` stand for."""
    symbols = np.asarray(symbols, dtype=np.int64)
    while True:
        compound = symbols >= grammar.first_rule
        if not compound.any():
            return symbols.astype(np.uint32)
        width = np.where(compound, 2, 1)
        at = np.cumsum(width) - width
        out = np.empty(int(width.sum()), dtype=np.int64)
        out[at[~compound]] = symbols[~compound]
        pairs = grammar.rules[symbols[compound] - grammar.first_rule]
        out[at[compound]] = pairs[:, 0]
        out[at[compound] + 1] = pairs[:, 1]
        symbols = out


def symbol_ends(grammar: Grammar) -> np.ndarray:
    """For each symbol of the sequence, the token position just after it."""
    sequence = grammar.sequence.astype(np.int64)
    compound = sequence >= grammar.first_rule
    width = np.ones(len(sequence), dtype=np.int64)
    width[compound] = grammar.expansion_lengths[sequence[compound] - grammar.first_rule]
    return np.cumsum(width)


def decode(grammar: Grammar, start: int = 0, stop: int | None = None, ends: np.ndarray | None = None) -> np.ndarray:
    """Token ids `start:stop` of the original array, expanding only the symbols
    that cover them. Pass `ends` from `symbol_ends` for many reads."""
    ends = symbol_ends(grammar) if ends is None else ends
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    first = int(np.searchsorted(ends, start, side="right"))
    last = int(np.searchsorted(ends, stop, side="left"))
    skipped = int(ends[first - 1]) if first else 0
    return expand(grammar, grammar.sequence[first : last + 1])[start - skipped : stop - skipped]

from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txrisk.llm.fingerprints import fingerprint, group_by_fingerprint, keys, link_fingerprints
from txrisk.llm.staging import staged


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """Smallest position reachable over links of at most 4 bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(values)), 2):
            if (values[a] ^ values[b]).bit_count() <= 4 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


TEXTS = [None, "", " \n", "One", "one two THREE", "a b c d", "A b C d e", "É é b c d e", "x " * 30, "a b c d e f", "w " * 250_000]


def test_fingerprints_count_every_shingle():
    for text in TEXTS:
        assert fingerprint(text) == plain_fingerprint(text)


def test_up_to_four_errors_leave_a_common_key():
    rng = np.random.default_rng(5)
    for errors in range(5):
        a = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
        flips = [sum(1 << int(b) for b in rng.choice(64, errors, replace=False)) for _ in a]
        b = a ^ np.array(flips, dtype=np.uint64)
        found = [set(zip(*(x.tolist() for x in keys(v.view(np.int64))))) for v in (a, b)]
        assert {row for row, _ in found[0] & found[1]} == set(range(3000))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_comparing_all_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    values = set()
    for _ in range(12):
        group = [int(rng.integers(0, 1 << 64, dtype=np.uint64))]
        for _ in range(25):
            near = group[rng.integers(len(group))]
            for b in rng.choice(64, rng.integers(1, 8), replace=False):
                near ^= 1 << int(b)
            group.append(near)
        values |= set(group)
    values = sorted(np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist())
    table = staged(spark, spark.createDataFrame([(v,) for v in values], "fingerprint long"), "made-fingerprints")
    found = {r["node"]: r["component"] for r in link_fingerprints(spark, table).collect()}
    want = plain_components([v % (1 << 64) for v in values])
    assert [found.get(v, v) for v in values] == [values[i] for i in want]


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(i + 10, t) for i, t in enumerate(TEXTS)]
    rows += [(5, base), (4, base.upper()), (7, base + " more"), (None, base), (7, base + " more")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component long")
    got = group_by_fingerprint(spark, docs).withColumn("fingerprint", F.hex("fingerprint")).collect()
    values = [plain_fingerprint(t) for _, t in rows]
    label = plain_components(values)
    want = []
    for (doc_id, _), value, group in zip(rows, values, label):
        ids = [i for (i, _), g in zip(rows, label) if g == group and i is not None]
        want.append((doc_id, f"{value:X}", min(ids)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert group_by_fingerprint(spark, docs.where("doc_id = 0")).count() == 0

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm.periodic_runs import SuffixTree, collapse_runs, stretch_runs, word_runs


def plain_runs(words, min_words, min_repeats):
    """All runs, found by trying every period."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(min_words, min_repeats * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
@settings(max_examples=300, deadline=None)
def test_common_extensions(symbols):
    tree = SuffixTree([*(s + 1 for s in symbols), 0])
    n = len(symbols)
    pairs = [(a, b) for a in range(n + 1) for b in range(n + 1) if a != b]
    got = tree.common_extension(*np.array(pairs).T)
    for (a, b), length in zip(pairs, got.tolist()):
        want = 0
        while max(a, b) + want < n and symbols[a + want] == symbols[b + want]:
            want += 1
        assert length == want


@given(st.lists(st.integers(0, 2), min_size=2, max_size=60))
@settings(max_examples=300, deadline=None)
def test_runs_of_any_length_equal_trying_every_period(words):
    assert [tuple(r) for r in stretch_runs(np.array(words), 2, 2).tolist()] == plain_runs(words, 2, 2)


@given(st.data())
@settings(max_examples=300, deadline=None)
def test_runs_inside_longer_texts(data):
    words = []
    for _ in range(data.draw(st.integers(1, 6))):
        root = data.draw(st.lists(st.integers(0, 40), min_size=1, max_size=14))
        words += (root * 12)[: data.draw(st.integers(1, 12 * len(root)))]
    assert [tuple(r) for r in word_runs(np.array(words)).tolist()] == plain_runs(words, 24, 3)


def test_collapsed_texts(spark):
    unit = "the same few words"
    texts = {
        1: f"start {' '.join([unit] * 10)} end",
        2: " ".join(["x"] * 23),
        3: " ".join(["x"] * 24),
        4: None,
        5: " \t\n",
        6: "nothing to  find",
        7: " ".join(["very", "long"] * 60_000),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert got[1]["collapsed"] == f"start {unit} end"
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 40, 4)]
    assert (got[2]["runs"], got[2]["collapsed"]) == ([], texts[2])
    assert got[3]["collapsed"] == "x"
    assert [got[i]["collapsed"] for i in (4, 5, 6)] == ["", "", "nothing to find"]
    assert [tuple(r) for r in got[7]["runs"]] == [(0, 120_000, 2)]
    assert collapse_runs(docs.where("doc_id = 0")).count() == 0

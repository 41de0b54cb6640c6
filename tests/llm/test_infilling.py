import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm.infilling import MultibyteIndex, fill_in_middle, restored, word_ends
import numpy as np
from pyspark.sql import functions as F

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, unit, seed=42):
    """The same result, cut directly in characters."""
    text = text or ""
    units = TOKEN.findall(text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_equals_cutting_in_characters(spark, unit):
    texts = [
        None, "", " ", "one", " two  words ", "a b c\x1cd", "日本語 の 文章 です", "smile 😀 and\n\tmore é è", "has <M> in it",
        "a <P", "x" * 50_000, "long é " * 20_000, "\x0b\x0c", "über ß \x85 end\n",
    ]
    rows = [(i, t) for i in range(12) for t in texts] + [(None, "no id here"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string")
    done = fill_in_middle(docs, unit=unit)
    got = done.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    want = sorted(((i, *expected(i, t, unit), t or "") for i, t in rows), key=repr)
    assert sorted((tuple(r) for r in got), key=repr) == want
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text(alphabet=" \t\nab é日😀\x1c", max_size=30))
@settings(max_examples=200, deadline=None)
def test_cuts_agree_between_bytes_and_characters(text):
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    index = MultibyteIndex(data)
    assert index.n_chars == len(text)
    for i in range(len(text) + 1):
        cut = len(text[:i].encode())
        assert (index.to_bytes(i), index.to_chars(cut)) == (cut, i)
    assert np.diff(word_ends(data), prepend=0).tolist() == [len(t.encode()) for t in TOKEN.findall(text)]

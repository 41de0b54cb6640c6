"""Tokenisation, grammar compression, token datasets and packing: exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.support import data_dir
from txrisk.llm import grammar
from txrisk.llm.packing import binary_lengths, pack_documents, write_buckets
from txrisk.llm.token_output import read_token_dataset, write_token_dataset
from txrisk.llm.tokens import ID_TYPE, TextEncoder, tokenizer_spec

# Made-up fragments that meet at word, line and special-token borders.
PIECES = [
    "a", "foo", "Bar", "'s", "don't", " ", "  ", "\n", "\n\n", ".", ",", "12", "é", "é", "\t", "<|endoftext|>",
    "\0", "%%", "　", "中文", "Σ", "ß", " ",
]
ROWS = [(3, "one two two"), (1, None), (2, ""), (3, "one two two"), (None, "lost id"), (9, "word " * 5000), (4, " \n ")]


def _plain(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _ids(tokenizer, text, end):
    return np.asarray(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype=ID_TYPE)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_tokenizer(name):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    plain = _plain(name)
    got = TextEncoder(tokenizer_spec(name), max_words=500).encode(texts)
    want = plain.encode_batch(texts, add_special_tokens=False)
    assert all(a == np.asarray(b.ids, dtype=ID_TYPE).tobytes() for a, b in zip(got, want))


@pytest.mark.parametrize("size", [0, 1, 2, 7, 3000])
@pytest.mark.parametrize("symbols", [1, 3, 400])
def test_grammar_round_trip_and_random_access(size, symbols):
    rng = np.random.default_rng(size + symbols)
    ids = rng.zipf(1.3, size) % symbols if size else np.zeros(0, dtype=int)
    packed = grammar.compress(ids, 1000)
    assert np.array_equal(grammar.decode(packed), ids)
    for _ in range(20):
        a, b = sorted(rng.integers(0, size + 1, 2))
        assert np.array_equal(grammar.decode(packed, a, b), ids[a:b])
    if size == 3000 and symbols == 3:
        assert len(packed.sequence) < size / 3
        whole = [len(grammar.expand(packed, [1000 + i])) for i in range(len(packed.rules))]
        assert whole == packed.expansion_lengths.tolist()


def test_grammar_ends_when_no_pair_is_frequent():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 900, 5000)
    for ids in (np.tile(text, 9), np.concatenate([rng.zipf(1.2, 9000) % 40, np.tile(text, 12), np.zeros(700, dtype=int)])):
        packed = grammar.compress(ids, 1000)
        assert np.array_equal(grammar.decode(packed), ids)
        symbols = packed.sequence.tolist()
        places = {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            places.setdefault(pair, []).append(i)
        assert max(map(len, places.values()), default=0) < 8
    assert grammar.compress(np.tile(text[:512], 64), 1000).expansion_lengths.max() >= 512


@pytest.mark.parametrize("shard_tokens", [3, 1_000_000])
def test_token_dataset_round_trip(spark, scratch, shard_tokens):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, part string")
    path = f"{scratch}/tokens-{shard_tokens}"
    write_token_dataset(docs, path, tokenizer_spec("word_bpe_49k.json"), end_id=2, shard_tokens=shard_tokens)
    got = sorted(read_token_dataset(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 2, 3, 3, 4, 9]
    plain, start = _plain("word_bpe_49k.json"), 0
    texts = {i: t for i, t in ROWS}
    for r in got:
        want = _ids(plain, texts[r["doc_id"]], 2)
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(want), want.tobytes())
        start += len(want)


def test_binary_lengths():
    assert binary_lengths(1, 8) == [1]
    assert binary_lengths(23, 8) == [8, 8, 4, 2, 1]
    assert binary_lengths(16, 8) == [8, 8]
    assert all(sum(binary_lengths(n)) == n for n in range(1, 5000, 37))


def test_packed_pieces_cover_every_document_once(spark, scratch):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, length int")
    packed = pack_documents(docs, tokenizer_spec("byte_bpe_50k.json"), end_id=1)
    write_buckets(packed, f"{scratch}/buckets")
    rows = spark.read.parquet(f"{scratch}/buckets").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] == r["bucket"] == len(r["ids"]) // 4 and r["length"].bit_count() == 1 for r in rows)
    by_bucket = [r["length"] for r in sorted(rows, key=lambda r: r["sequence_id"])]
    assert by_bucket == sorted(by_bucket)
    plain = _plain("byte_bpe_50k.json")
    for doc_id, text in {i: t for i, t in ROWS}.items():
        want = _ids(plain, text, 1).tobytes()
        copies = sum(i == doc_id for i, _ in ROWS)
        pieces = sorted(((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id))
        assert b"".join(p for _, p in pieces[::copies]) == want
        assert sum(len(p) for _, p in pieces) == copies * len(want)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_spec("byte_bpe_50k.json"), end_id=1).count() == 0
    write_token_dataset(none, f"{scratch}/no-tokens", tokenizer_spec("word_bpe_49k.json"), end_id=2)
    assert read_token_dataset(spark, f"{scratch}/no-tokens").count() == 0


def test_given_documents_round_trip(spark):
    from txrisk.llm.packing import packed_documents_table
    from txrisk.llm.token_output import token_dataset_table

    tables = data_dir("odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    plain = _plain("word_bpe_49k.json")
    got = token_dataset_table(spark, tables).collect()
    want = sorted((str(d["doc_id"]), zlib.crc32(_ids(plain, d["text"], 2).tobytes())) for d in docs)
    assert sorted((str(r["doc_id"]), r["ids_crc32"]) for r in got) == want
    plain = _plain("byte_bpe_50k.json")
    pieces = packed_documents_table(spark, tables).collect()
    assert sum(p["length"] for p in pieces) == sum(len(_ids(plain, d["text"], 1)) for d in docs)

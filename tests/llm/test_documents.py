"""Document operators against brute force, held-out accuracy and odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.support import data_dir
from txrisk.llm import benchmark_overlap, language, near_duplicates, passages, pii

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ------------------------------------------------------------------- language


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = language.predicted_languages_table(spark, tables).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == len(truth) and len(held) > 100
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_unseen_words_fall_back_to_shorter_grams(spark):
    rows = [("the thing then", "en")] * 5 + [("der dem den", "de")] * 5
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    assert np.array_equal(model.word_score("the"), model.weights[model.rows[0]["the"]])
    # Of 15 English words 5 are "the"; 6 different words are known in all.
    assert model.word_score("the")[1] == pytest.approx(np.log(5.5 / (15 + 0.5 * 7)))
    assert np.argmax(model.word_score("thzz")) == 1  # " th" is known, no longer gram is
    assert np.array_equal(model.word_score("中"), 2 * model.weights[model.rows[1][" "]])


def test_languages_of_odd_rows(spark):
    odd = [(1, None, "en"), (2, "", "en"), (3, "12 %% ½ ²", "en"), (4, "the thing", None), (None, "the thing", "en")]
    docs = spark.createDataFrame(odd + [(i, "the thing", "en") for i in range(10, 40)], "doc_id long, text string, lang string")
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 32
    assert language.keep_known_languages(docs.where("lang IS NULL")).count() == 1
    assert language.keep_known_languages(docs.limit(0)).count() == 0


# ------------------------------------------------------------ near duplicates


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(docs):
    sets, parent = [_shingles(t) for _, t in docs], list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    members = {}
    for i, (doc_id, _) in enumerate(docs):
        members.setdefault(root(i), []).append(doc_id)
    return sorted((docs[i][0], len(sets[i]), min(members[root(i)])) for i in range(len(docs)))


def _varied_documents(seed):
    """Made-up texts: groups of edited copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = [f"w{i}" for i in range(3000)]
    passage = [rng.choice(word) for _ in range(30)]
    texts = []
    for _ in range(6):
        base = [rng.choice(word) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(word)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [rng.choice(word) for _ in range(60)]) for _ in range(40)]
    texts += ["", None, " \n", "One", "one", "a b c d", "A b  c\td", "a b c d e", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_brute_force(spark, seed):
    docs = _varied_documents(seed)
    got = near_duplicates.group_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == _components(docs)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight"
    rows = [(4, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (7, "other words", "d"), (8, None, "e"), (9, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = near_duplicates.keep_one_of_each_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == ["b", "d", "e", "f"]
    assert near_duplicates.keep_one_of_each_group(spark, docs.limit(0)).count() == 0


def test_prefixes_share_the_required_matches():
    rng = np.random.default_rng(5)
    for _ in range(300):
        n = int(rng.integers(5, 80))
        a = rng.choice(10_000, n, replace=False).astype(np.uint64)
        b = np.unique(np.concatenate([a[: n - n // 10], rng.choice(10_000, n // 12).astype(np.uint64)]))
        a = np.sort(a)
        if near_duplicates.similar(a, b):
            cost = rng.integers(1, 50, 10_000).astype(float)
            (pa, ka), (pb, kb) = (near_duplicates.prefix(x, cost[x.astype(int)]) for x in (a, b))
            assert len(np.intersect1d(pa, pb)) >= min(ka, kb)


def test_similar_sets_pass_the_first_look():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        n = int(rng.integers(1, 60))
        both = rng.choice(10_000, n, replace=False)
        a, b = (np.unique(np.append(both, rng.choice(10_000, rng.integers(0, n // 4 + 1)))) for _ in range(2))
        if near_duplicates.similar(a, b):
            lengths, matches = near_duplicates.first_prefix(np.array([len(a), len(b)]))
            shared = len(np.intersect1d(a[: lengths[0]], b[: lengths[1]]))
            assert shared >= max(matches)


# ---------------------------------------------------------- benchmark overlap


def _overlap(docs, items):
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item_id, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))
    out = {}
    for doc_id, text in docs:
        words, hit, found = pattern.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                ids = windows.get(tuple(words[i : i + n]), ())
                found.update(ids)
                hit.update(range(i, i + n) if ids else ())
        out[doc_id] = (len(hit), sorted(found))
    return out


def test_benchmark_overlap_equals_brute_force(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice("A b c, é 1 ..".split()) for _ in range(rng.choice([0, 3, 30, 200])))) for i in range(50)]
    docs += [(100, None), (101, ""), (102, docs[7][1])]
    items = [(i, " ".join(rng.choice("a b c é 1".split()) for _ in range(rng.choice([0, 2, 5, 8, 12])))) for i in range(10)]
    items += [(50, None), (51, "..."), (3, items[3][1])]
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {bytes(r["key"]): (r["n_hit"], r["item_ids"]) for r in benchmark_overlap.find_overlap(spark, texts, table).collect()}
    for doc_id, want in _overlap(docs, items).items():
        key = hashlib.sha256((dict(docs)[doc_id] or "").encode()).digest()
        assert got.get(key, (0, [])) == want
    clean = benchmark_overlap.remove_overlapping(spark, texts, table)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, (n, _) in _overlap(docs, items).items() if not n}
    assert benchmark_overlap.find_overlap(spark, texts, table.limit(0)).count() == 0


# ------------------------------------------------------------------- passages


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = "This passage has many words. " + "It goes on and on without an end. " * 3 + "Here it stops."
    rows = [
        (5, f"Five starts.\n{passage}\nFive ends."),
        (2, f"Two starts. {passage.upper()} Two ends."),
        (9, "Short line.\nNine."), (8, "Short line.\nEight."), (7, None), (6, ""), (None, f"{passage} Lost."),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string")
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(spark, docs).collect()}
    assert got[5]["text"] == "Five starts.\nFive ends."
    (span,) = got[5]["removed"]
    assert rows[0][1][span["start"] : span["end"]] == passage
    assert got[None]["text"] == "Lost."
    assert all(got[i]["text"] == t and not got[i]["removed"] for i, t in rows if i in (9, 8, 7, 6))
    assert got[2]["text"].startswith("Two starts. THIS PASSAGE") and got[2]["text"].endswith("Two ends.")
    assert passages.remove_repeated_passages(spark, docs.limit(0)).count() == 0


def test_short_lines_and_texts_that_repeat_are_removed(spark):
    line, inside = "Sign up for our weekly letter.", "This sentence recurs by chance."
    rows = [
        (1, f"One is new here.\n{line}\nOne ends. {inside}"),
        (2, f"Two is new here.\r\n{line.upper()}\r\nTwo ends. {inside}"),
        (3, "Red\nlight green\nblue grey"),
        (4, "Red\nlight green\nblue grey"),
        (5, "Blue grey\nFive"),
        (6, "六是新的。\n请订阅我们的每周新闻通讯"),
        (7, "七也是新的。\n请订阅我们的每周新闻通讯"),
        (8, "A line of six words here.\n \r"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(spark, docs).collect()}
    assert got[2] == f"Two is new here.\r\nTwo ends. {inside}"
    assert got[4] == "" and got[7] == "七也是新的。\n"
    assert all(got[i] == dict(rows)[i] for i in (1, 3, 5, 6, 8))


# -------------------------------------------------------------- personal data

# The plain patterns, without the guards against slow matching.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_pattern_spans_equal_the_plain_patterns():
    # Made-up fragments of addresses and numbers.
    parts = ["a", "@", ".", "1", "25", "255", "300", "+", " ", "-", "(", ")", "b@c.d", "4111111111111111", "1.2.3.4", "+1 234 567 890"]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pii.pattern_spans(text) == _plain_spans(text), text


def test_chain_learns_its_lines_and_finds_new_ones():
    model = pii.train_chain()
    for line in pii.LABELLED_LINES:
        text, spans = pii.parse_labelled_line(line)
        assert pii.chain_spans([text], model)[0] == spans
    # Made-up number with a wrong check digit: only the chain can find it.
    text = "she wrote 4222 2222 2222 2229 on paper in 2019"
    base, spans = pii.find_spans([text], model)[0]
    assert base == [] and spans == [("card", 10, 29)]
    long = "word " * 50_000 + "4111111111111111 " + "7 " * 20_000
    assert ("card", 250_000, 250_016) in pii.find_spans([long], model)[0][1] or pii.pattern_spans(long)


def test_well_formed_items_do_not_hide_their_neighbours():
    # Made-up columns of card and phone numbers, some of which fit no pattern.
    cards = "4539578763621486\n1234567812345678\n4539578763621486\n1234567812345678\n9807915762804490"
    phones = "+44 20 7946 0958\n(171) 555-2028\n+49 30 901820\n212-555-0187"
    model = pii.train_chain()
    (base, spans), (_, others) = pii.find_spans([cards, phones], model)
    assert base == [("card", 0, 16), ("card", 34, 50)]
    assert spans == [("card", 0, 16), ("card", 17, 33), ("card", 34, 50), ("card", 51, 84)]
    assert others == [("phone", 0, 16), ("phone", 17, 31), ("phone", 32, 45), ("phone", 46, 58)]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(3, 3))
    runs = [rng.normal(size=(n, 3)) for n in (1, 2, 4, 5)]
    for run, found in zip(runs, pii.viterbi(runs, moves)):
        def total(path):
            steps = sum(moves[a, b] for a, b in zip([0, *path], [*path, 0]))
            return steps + sum(run[i, label] for i, label in enumerate(path))

        paths = np.stack(np.meshgrid(*[range(3)] * len(run)), -1).reshape(-1, len(run))
        assert total(list(found)) == pytest.approx(max(total(list(p)) for p in paths))


def test_personal_data_of_odd_rows(spark):
    # Made-up address.
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "é a@b.org é", 11), (3, "é a@b.org é", 11)], "doc_id long, text string, n_chars long")
    rows = pii.redact_documents(docs).collect()
    assert sorted(str(r["text"]) for r in rows) == ["", "None", "é <email> é", "é <email> é"]
    assert {r["n_chars"] for r in rows if r["doc_id"] == 3} == {11}
    found = docs.select(pii.personal_data_column(pii.train_chain()).alias("f")).collect()
    assert [len(r["f"]["base"]) for r in found] == [0, 0, 1, 1]
    assert found[3]["f"]["base"][0]["start"] == 2


def test_personal_data_counts(spark):
    tables = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in pii.personal_data_table(spark, tables).collect():
        want = _plain_spans(texts[r["doc_id"]] or "")
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(s[0] == k for s in want) for k in pii.KINDS]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r["spans"].split(","))

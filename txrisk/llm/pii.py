"""Personal data in text: exact patterns plus a linear-chain conditional random
field (CRF) over word shapes.

The patterns find well-formed e-mail and IP addresses, card numbers that pass
the Luhn check and international phone numbers. The CRF adds what they miss,
such as card numbers with a wrong check digit or phone numbers without a
country code. It is trained on the small table of labelled lines below and
decoded by Viterbi for many word runs at once.

Only a word with a digit or an at sign can carry a label, and every other word
is outside. Given that, the words on both sides of such an outside word are
independent in the chain, so decoding each run of possible words by itself
gives exactly the best labelling of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Labelled training lines: {kind:text} marks personal data. All values are made up.
LABELLED_LINES = """
write to {email:ann.lee@mail.example.com} for details
my address is {email:j_doe99@example.org} thanks
contact {email:info@shop.example.net} or call {phone:+44 20 7946 0958} today
{email:bob@example.com} sent it on 2021-03-04
mail {email:x.y+z@sub.example.co.uk} before 17:30
follow @someone and @other_1 for news
meet @ 5 pm in room 12
logged in from {ip:192.168.10.7} at 10:22
server {ip:10.0.0.254} answered in 35 ms
blocked {ip:203.0.113.99} and {ip:198.51.100.4} again
host {ip:172.16.254.1} is down
client {ip:8.8.4.4} asked 3 times
update to version 2.0.1 or 3.14.2 now
release 10.4.3 fixes 12 bugs
Apache License, Version 2.0.
licensed under CC BY-NC 4.0.
the GNU General Public License, version 3.
card {card:4539578763621486} was charged 20.50
pay with {card:5500 0000 0000 0004} please
number {card:1234567812345678} has expired
use {card:4000-1234-5678-9010} at the desk
old card {card:9807915762804490} was stolen
{card:378282246310005} is on file
the long number {card:6011000990139424} on the front
account {card:2669109448945250} on the form
call {phone:+1 (212) 555-0143} after 6
phone {phone:+49 30 901820} or write
ring {phone:(171) 555-2028} at noon
tel {phone:555-0199} extension 12
my number is {phone:+33 1 23 45 67 89} at home
text {phone:212-555-0187} now
reach me on {phone:+15550172233} tonight
call {phone:(415) 555-0101} or {phone:(415) 555-0102} please
in 1999 and 2004 there were 35 of 120
the year 2020 had 366 days
it costs 1,299.00 or 15% less
pages 120-134 of volume 7
on 2024-05-17 at 09:45:10 we met
on 17.05.2024 or 5/17/2024 we met
order 483920 has 3 items
invoice 20240517 is for 1,250 euro
chapter 3.2.1 and figure 4.5
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" was used
commit a3f5c9d2e17b was made in 2018
row 1 2 3 4 5 6 7 8 9 10
scores 10 20 30 and 3-2 in the end
isbn 978-3-16-148410-0 is a book
mp3 files and h2o with co2
the 2nd of 3 parts, 50mm by 70mm
12 345 678 people live there
population 1234567 in 1990
speed 3.5e10 and mass 9.1e-31
plain words without any number at all
""".strip().splitlines()

_MARK = re.compile(r"\{(\w+):([^}]*)\}")
_WORD = re.compile(r"\S+")
# A run of words that may carry labels.
_POSSIBLE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+")
_EDGES = "\"'`.,;:!?<>[]{}|"


# ------------------------------------------------------------------ patterns

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEAD_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    doubled = [v * 2 - 9 if v > 4 else v * 2 for v in values[1::2]]
    return (sum(values[::2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with a host behind it takes the address characters in front
    of it, back to the previous address at most."""
    free = 0
    for m in _EMAIL_TAIL.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _HEAD_CHARS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every well-formed item, by kind, then start."""
    spans = []
    if "@" in text:
        spans += [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                spans.append(("phone", m.start(), m.end()))
    return spans


# ------------------------------------------------------------------------ CRF


def word_shape(word: str) -> str:
    """Digits, letters and other characters as runs: "+1" is "+d1", "(171)" is
    "(d3)", "a@b.org" is "a@a.a". Letter runs lose their length; digit runs of
    20 or more are alike."""
    shape = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: f"d{min(len(m.group()), 20)}", shape)[:40]


def _features(words: list[str], i: int) -> list[str]:
    word = words[i].strip(_EDGES)
    digits = len(_digits(word[:64]))
    kinds = re.sub(r"d[0-9]+", "d", word_shape(word))
    return [
        "bias",
        f"shape {word_shape(word)}",
        f"kinds {kinds}",
        f"digits {min(digits, 20)}",
        f"first {kinds[:1]}",
        f"at {'@' in word[1:-1] and '.' in word}",
        f"before {word_shape(words[i - 1].strip(_EDGES)) if i else '-'}",
        f"after {word_shape(words[i + 1].strip(_EDGES)) if i + 1 < len(words) else '-'}",
    ]


@dataclass
class ChainModel:
    """Label 0 is outside; label k is KINDS[k - 1]."""

    weights: dict[str, np.ndarray]
    transitions: np.ndarray  # [from, to]; runs start and end in label 0

    def emissions(self, words: list[str]) -> np.ndarray:
        none = np.zeros(len(KINDS) + 1)
        return np.array([sum((self.weights.get(f, none) for f in _features(words, i)), none) for i in range(len(words))])


def _pad(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(r) for r in runs])
    scores = np.zeros((len(runs), sizes.max(), runs[0].shape[1]))
    for i, r in enumerate(runs):
        scores[i, : len(r)] = r
    return scores, sizes


def viterbi(runs: list[np.ndarray], transitions: np.ndarray) -> list[np.ndarray]:
    """Best label sequence of every run of emission scores, decoded together."""
    scores, sizes = _pad(runs)
    count, steps, _ = scores.shape
    best = scores[:, 0] + transitions[0]
    back = np.zeros((steps, count, best.shape[1]), dtype=np.int8)
    keep = np.arange(best.shape[1], dtype=np.int8)
    for t in range(1, steps):
        paths = best[:, :, None] + transitions[None]
        live = (t < sizes)[:, None]
        back[t] = np.where(live, paths.argmax(axis=1), keep)
        best = np.where(live, paths.max(axis=1) + scores[:, t], best)
    labels = np.zeros((steps, count), dtype=np.int8)
    labels[-1] = (best + transitions[:, 0]).argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        labels[t - 1] = back[t][np.arange(count), labels[t]]
    return [labels[: sizes[i], i] for i in range(count)]


def parse_labelled_line(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Text without marks, and the (kind, start, end) of the marked stretches."""
    text, spans, at = "", [], 0
    for m in _MARK.finditer(line):
        text += line[at : m.start()]
        spans.append((m.group(1), len(text), len(text) + len(m.group(2))))
        text += m.group(2)
        at = m.end()
    return text + line[at:], spans


def _runs(text: str) -> Iterator[list[re.Match]]:
    for run in _POSSIBLE.finditer(text):
        yield list(_WORD.finditer(text, run.start(), run.end()))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def train_chain(lines: list[str] = LABELLED_LINES, steps: int = 400, rate: float = 0.5, decay: float = 0.002) -> ChainModel:
    """Fit the chain by gradient ascent on the conditional log-likelihood of
    labelled lines, with exact forward-backward expectations."""
    names: dict[str, int] = {}
    runs, truth = [], []
    for line in lines:
        text, spans = parse_labelled_line(line)
        for run in _runs(text):
            words = [w.group() for w in run]
            runs.append([[names.setdefault(f, len(names)) for f in _features(words, i)] for i in range(len(words))])
            truth.append(
                [next((KINDS.index(k) + 1 for k, a, b in spans if w.start() < b and a < w.end()), 0) for w in run]
            )
    labels = len(KINDS) + 1
    steps_max = max(map(len, runs))
    active = np.zeros((len(runs), steps_max, len(names)))
    gold = np.zeros((len(runs), steps_max, labels))
    gold_moves = np.zeros((labels, labels))
    for i, (run, marks) in enumerate(zip(runs, truth)):
        for t, features in enumerate(run):
            active[i, t, features] = 1
            gold[i, t, marks[t]] = 1
        for a, b in zip([0, *marks], [*marks, 0]):
            gold_moves[a, b] += 1
    sizes = np.array([len(r) for r in runs])
    weights, moves = np.zeros((len(names), labels)), np.zeros((labels, labels))
    rows = np.arange(len(runs))
    for _ in range(steps):
        scores = active @ weights
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + moves[0]
        for t in range(1, steps_max):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + moves[None], 1) + scores[:, t]
        backward[rows, sizes - 1] = moves[:, 0]
        for t in range(steps_max - 2, -1, -1):
            step = _log_sum(moves[None] + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t < sizes - 1)[:, None], step, backward[:, t])
        total = _log_sum(forward[rows, sizes - 1] + moves[:, 0], 1)
        live = np.arange(steps_max)[None, :] < sizes[:, None]
        share = np.exp(forward + backward - total[:, None, None]) * live[:, :, None]
        expected = np.zeros_like(moves)
        expected[0] += share[:, 0].sum(axis=0)
        expected[:, 0] += share[rows, sizes - 1].sum(axis=0)
        for t in range(1, steps_max):
            pair = forward[:, t - 1, :, None] + moves[None] + (scores[:, t] + backward[:, t])[:, None, :]
            expected += (np.exp(pair - total[:, None, None]) * live[:, t, None, None]).sum(axis=0)
        weights += rate * (np.einsum("itf,itl->fl", active, gold - share) / len(runs) - decay * weights)
        moves += rate * ((gold_moves - expected) / len(runs) - decay * moves)
    return ChainModel({name: weights[i] for name, i in names.items()}, moves)


def _without_edges(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGES:
        start += 1
    while end > start and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def chain_spans(texts: list[str], model: ChainModel, max_steps: int = 2000) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of labelled stretches of every text, found by the
    chain alone. Runs of up to `max_steps` words are padded to a common length
    and decoded together; longer ones are decoded one by one."""
    places, scores = [], []
    for n, text in enumerate(texts):
        for run in _runs(text):
            places.append((n, run))
            scores.append(model.emissions([w.group() for w in run]))
    labels: list[np.ndarray] = [np.zeros(0)] * len(scores)
    order = sorted(range(len(scores)), key=lambda i: len(scores[i]))
    at = 0
    while at < len(order):
        size = max(1, max_steps // len(scores[order[min(at + 63, len(order) - 1)]])) * 64
        group = order[at : at + (size if len(scores[order[at]]) <= max_steps else 1)]
        for i, found in zip(group, viterbi([scores[i] for i in group], model.transitions)):
            labels[i] = found
        at += len(group)
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (n, run), marks in zip(places, labels):
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1), len(marks)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if marks[a]:
                start, end = _without_edges(texts[n], run[a].start(), run[b - 1].end())
                if start < end:
                    out[n].append((KINDS[marks[a] - 1], start, end))
    return out


def _remaining(text: str, added: list[tuple[str, int, int]], base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """What is left of the `added` spans without the words that overlap a `base` span."""
    starts, ends = [], []
    for _, start, end in sorted(base, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, start, end in added:
        pieces, joined = [], False
        for word in _WORD.finditer(text, start, end):
            at = bisect_right(ends, word.start())
            free = at == len(ends) or word.end() <= starts[at]
            if free and joined:
                pieces[-1] = (pieces[-1][0], word.end())
            elif free:
                pieces.append(word.span())
            joined = free
        for piece in pieces:
            start, end = _without_edges(text, *piece)
            if start < end:
                yield kind, start, end


def find_spans(texts: list[str], model: ChainModel) -> list[tuple[list, list]]:
    """For every text its pattern spans and all its spans: the pattern spans
    and the words that only the chain labels, by kind, then start."""
    out = []
    for text, added in zip(texts, chain_spans(texts, model)):
        base = pattern_spans(text)
        free = list(_remaining(text, added, base))
        out.append((base, sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def personal_data_column(model: ChainModel, text: str = "text"):
    """Column struct<base, spans> of arrays of (kind, start, end), in code
    points with the end exclusive. A NULL or empty text has no spans."""
    span = "array<struct<kind: string, start: bigint, end: bigint>>"

    @F.pandas_udf(f"struct<base: {span}, spans: {span}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = find_spans([t or "" for t in texts], model)
        rows = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in pair] for pair in found]
        return pd.DataFrame({"base": [r[0] for r in rows], "spans": [r[1] for r in rows]})

    return find(F.col(text))


def redacted_text_column(model: ChainModel, text: str = "text"):
    """The text with every span replaced by its kind, such as `<email>`; NULL
    stays NULL. Of overlapping spans the one that starts first is replaced and
    the rest of the others is removed with it."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for value, (_, spans) in zip(texts, find_spans([t or "" for t in texts], model)):
            if spans:
                parts, at = [], 0
                for kind, start, end in sorted(spans, key=lambda s: s[1]):
                    if start >= at:
                        parts += [value[at:start], f"<{kind}>"]
                    at = max(at, end)
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pd.Series(out, dtype=object)

    return redact(F.col(text))


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns, personal data in `text` replaced by its kind
    and `n_chars`, where there is one, set to the new length."""
    done = docs.withColumn("text", redacted_text_column(train_chain()))
    return done.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else done


def _joined(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern spans,
    and all spans as text. Rows without text have none."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", personal_data_column(train_chain()).alias("found")
    )

    def count(kind: str):
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    digest = F.sha2(_joined(F.col("found.base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _joined(F.col("found.spans")).alias("spans"))

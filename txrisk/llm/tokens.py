"""Fast exact tokenisation of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np

ID_TYPE = np.dtype("<u4")  # ids are stored as little-endian unsigned 32-bit integers

_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_GAPS = ("  ", " \n", "\n ", "\n\n")
_ENDINGS = (".", ",")
_GROUP_CHARS = 2_000_000
# White space other than blank and line feed, and NUL: such texts are encoded in one piece.
_OTHER_SPACE = re.compile(r"[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokenizer_spec(file_name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; `folder` defaults to $TOKENIZER_DIR. The
    caller reads it once and ships the text, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to id bytes, remembering the ids of words seen before.

    Valid for tokenizers whose pre-tokenizer always cuts in front of white
    space (word-level and byte-level BPE do): the ids of a text are then the
    ids of its space-led words in a row. Texts holding other white space or
    special-token strings are encoded in one piece."""

    def __init__(self, spec: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        # The fast form skips character offsets, which nothing here needs.
        found = [e.ids for e in self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]
        ends = list(accumulate(len(ids) * ID_TYPE.itemsize for ids in found))
        joined = np.fromiter(chain.from_iterable(found), dtype=ID_TYPE).tobytes()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Keys of the space-led words of a text: "x" stands for " x", a key
        with a line feed in front for itself, and "\\0x" for "x"."""
        if any(gap in text for gap in _GAPS):
            return ["\0" + c for c in _CHUNK.findall(text)]
        first, *rest = text.replace("\n", " \n").split(" ")
        return ["\0" + first, *rest] if first else rest

    @staticmethod
    def _spelled(key: str) -> str:
        return key[1:] if key[:1] == "\0" else key if key[:1] == "\n" else " " + key

    def _learn(self, new: set[str]) -> None:
        """Add the ids of unseen words. A full stop or comma after a letter is
        always a token of its own, so such words are put together."""
        words = self._words
        ended = {w for w in new if w[-1:] in _ENDINGS and w[-2:-1].isalpha()}
        plain = list((new - ended | {w[:-1] for w in ended} | {"\0" + e for e in _ENDINGS}).difference(words))
        words.update(zip(plain, self._encode([self._spelled(w) for w in plain])))
        words.update((w, words[w[:-1]] + words["\0" + w[-1]]) for w in ended)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        split = [
            None if _OTHER_SPACE.search(t) or any(s in t for s in self._special) else self._chunks(t) for t in texts
        ]
        used = set().union(*(c for c in split if c))
        new = used.difference(self._words)
        if len(self._words) + len(new) > self._max_words:
            # Frequent words are in nearly every group, so they stay.
            self._words = {w: self._words[w] for w in used.difference(new)}
        if new:
            self._learn(new)
        ids = self._words.__getitem__
        for text, chunks in zip(texts, split):
            yield self._encode([text])[0] if chunks is None else b"".join(map(ids, chunks))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of whole texts, each as bytes; no text has no ids."""
        group, held = [], 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= _GROUP_CHARS:
                yield from self._encode_group(group)
                group, held = [], 0
        yield from self._encode_group(group)


def worker_encoder(spec: str) -> TextEncoder:
    """The encoder of this Python worker process, kept between its tasks so
    that later tasks profit from the words of earlier ones."""
    kept = sys.modules.setdefault("_kept_text_encoders", types.ModuleType("_kept_text_encoders")).__dict__
    if spec not in kept:
        kept[spec] = TextEncoder(spec)
    return kept[spec]

"""Byte-level BPE token ids, with the ids of each distinct word kept for reuse.

A byte-level BPE tokenizer never lets a token run across the gap between a
word and the space after it, nor from a letter to a sign after it.  A text can
therefore be cut there, and the ids of each part joined again.  Words repeat, so
most of a text is looked up rather than encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"

# How a byte-level vocabulary writes a space.
SPACE = "\u0120"

# A space inside a longer run of white space: the tokenizer may join it to the rest of the run.
_WIDE_GAP = re.compile(r"\s \s|\s \Z")
_PLAIN_GAP = re.compile(r"(?<=\S) (?=\S)")

# A sign right after a letter.  The part that it starts is marked: no space stands before it.
_SIGNS = re.compile(r"[.,;:!?#$%&*)\n](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)", re.DOTALL)
JOINED = "\0"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content, to be shipped to the tasks.

    ``path`` is the file, by default the byte-level one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def vocabulary_size(model: str) -> int:
    """One more than the largest id that a tokenizer file's content can give."""
    content = json.loads(model)
    return 1 + max([*content["model"]["vocab"].values(), *(x["id"] for x in content["added_tokens"])])


class WordEncoder:
    """Encodes whole texts to ids, as little-endian unsigned 32-bit integers.

    Strings of special tokens that stand in a text are ordinary text.  About
    twice ``keep`` words stay in memory at most: beyond ``keep`` those not met
    since the last time are forgotten.
    """

    def __init__(self, model: str, keep: int = 180_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model)
        self._tokenizer.encode_special_tokens = True
        self._spaced = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._spaced[[i for token, i in self._tokenizer.get_vocab().items() if token[0] == SPACE]] = True
        self._keep = keep
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        line = " " + " ".join(words)
        if _WIDE_GAP.search(line) or line.count(" ") > len(words):
            return self._encode([" " + word for word in words])
        # One call for all: a word starts where a token starts with a space.
        ids = np.array(self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, "<u4")
        starts = (4 * np.flatnonzero(self._spaced[ids])).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]

    def encode(self, texts: Iterable[str | None], at_once: int = 500_000) -> Iterator[bytes]:
        """The ids of each text; a null text counts as empty.

        Unseen words are encoded together for about ``at_once`` characters of text.
        """
        held, size = [], 0
        for text in texts:
            text = text or ""
            size += len(text)
            if JOINED in text:
                held.append([text])
            else:
                cut = _SIGNS.sub(f" {JOINED}\\g<0>", text)
                held.append(_PLAIN_GAP.split(cut) if _WIDE_GAP.search(text) else cut.split(" "))
            if size >= at_once:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, held: list[list[str]]) -> Iterator[bytes]:
        firsts = self._encode([parts.pop(0) for parts in held])
        met = set().union(*held)
        new = met.difference(self._words)
        if new and len(self._words) + len(new) > self._keep:
            self._words, self._older, new = {}, self._words, met
        words = self._words
        known = self._older.keys() & new
        words.update((word, self._older[word]) for word in known)
        new -= known
        joined = [word for word in new if word.startswith(JOINED)]
        words.update(zip(joined, self._encode([word[1:] for word in joined]), strict=True))
        if new := list(new.difference(joined)):
            words.update(zip(new, self._encode_words(new), strict=True))
        for first, parts in zip(firsts, held):
            yield first + b"".join(map(words.__getitem__, parts))


_encoders: dict[int, WordEncoder] = {}


def encoder(model: str) -> WordEncoder:
    """This process's encoder for ``model``: one task's words serve the next."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(model)
    return _encoders[key]

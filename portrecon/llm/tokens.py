"""Token ids of whole texts, encoding each distinct word only once per task process."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Where such texts may be cut: at a lone blank or line end between two visible characters.
_CUTS = re.compile(r"(?<=\S)(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")


def words(text: str) -> list[str]:
    """``text`` cut where a byte-level tokenizer never joins the two sides."""
    regular = " ".join(text.split()) == text.replace("\n", " ") and "\0" not in text
    if not regular:  # other white space than single blanks and line ends between words
        return _CUTS.split(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if text else []


# How a byte-level vocabulary writes bytes: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BLANK = chr(_WRITTEN[32])


class _Places(dict):
    """The place of each word; a word not met before gets the next one and is noted as new."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words already met.

    Texts repeat most of their words, so this does a small part of the
    tokenizer's work and gives the same ids as encoding whole texts. What is
    remembered is dropped once it holds ``room`` ids. A special token written out
    in a text is that token's id, or with ``special_as_text`` ordinary text.
    """

    def __init__(self, path: str, room: int = 4_000_000, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.room = room
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _word_ids(self, word: str) -> list[int]:
        """Letters of the Latin blocks, with or without a blank before them, are one unit of the vocabulary's
        model, and a mark after them is the next; anything else takes the tokenizer's whole way."""
        stem = word[:-1] if word[-1:] in ".," else word
        letters = stem.removeprefix(" ")
        if letters.isalpha() and max(letters) < "\u0250":
            if stem.isascii():
                written = stem.replace(" ", _BLANK)
            else:
                written = stem.encode().decode("latin-1").translate(_WRITTEN)
            ids = [t.id for t in self.model.tokenize(written)]
            return ids if stem is word else [*ids, self.model.token_to_id(word[-1])]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self) -> None:
        found = [self._word_ids(w) for w in self.places.new]
        self.places.new.clear()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it (one more entry than texts)."""
        if len(self.ids) > self.room:
            self._forget()
        cut = [words(t) for t in texts]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))])
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(cut)), np.int64, bounds[-1])
        self._learn()
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[take], ends[bounds]


@lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = False) -> WordEncoder:
    """One encoder for each vocabulary and task process, on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, special_as_text=special_as_text)

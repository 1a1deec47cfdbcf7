"""Token ids of texts, from the JSON file of a tokenizer."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import filterfalse

import numpy as np

_CACHED_WORDS = 1_000_000
_TEXTS_AT_ONCE = 200
# White space other than the space and the line break.
_RARE_SPACES = tuple(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
# Marks that a byte-level tokenizer cuts off the Latin word before them, and the names they then
# have among words.  No word has such a name: texts with this rare white space are encoded whole.
_MARKS = {",": "\x1f,", ".": "\x1f."}
_OTHER_MARK = re.compile("[^0-9A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F][,.] ")


class TextEncoder:
    """Encodes texts, and with a byte-level tokenizer encodes each distinct word only once.

    Such a tokenizer never joins a word to the white space after it, so the ids of a text
    whose words stand between single spaces or line breaks are those of "white space and
    word" in a row.  Other texts, texts with special tokens, and texts for other kinds of
    tokenizers are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        about = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        split = about.get("pre_tokenizer") or {}
        self._by_word = (about.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        self._whole = (*(t["content"] for t in about.get("added_tokens", [])), *_RARE_SPACES)
        self.vocabulary = ["" for _ in range(max(self._tokenizer.get_vocab().values()) + 1)]
        for token, i in self._tokenizer.get_vocab().items():
            self.vocabulary[i] = token
        self._bytes = np.array([len(t) for t in self.vocabulary])  # one character stands for a byte
        self._marks = dict(zip(_MARKS.values(), self._encode_whole(list(_MARKS))))
        self._known = self._marks.copy()  # by word, or by line break and word

    def token_texts(self) -> list[str]:
        """The text of each token id; bytes that are no whole character become a question mark sign."""
        return self._tokenizer.decode_batch([[i] for i in range(len(self.vocabulary))], skip_special_tokens=False)

    def _encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _words(self, text: str) -> list[str] | None:
        """The words, with the line break before them but not the space, and marks between words;
        None to encode whole."""
        if not self._by_word or any(c in text for c in self._whole):
            return None
        if not _OTHER_MARK.search(text):
            for mark, name in _MARKS.items():
                text = text.replace(f"{mark} ", f" {name} ")
        words = text.replace("\n", " \n").split(" ")
        return None if "" in words or "\n" in words else words

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text, and cut its ids up again."""
        text = "".join([w if w[0] == "\n" else " " + w for w in words])
        data = self._encode_whole([text])[0]
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        ends = np.append(np.flatnonzero((raw == 32) | (raw == 10))[1:], len(raw))
        cuts = np.searchsorted(np.cumsum(self._bytes[np.frombuffer(data, dtype="<u4")]), ends) + 1
        start = 0
        for word, end in zip(words, (4 * cuts).tolist()):
            self._known[word] = data[start:end]
            start = end

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for first in range(0, len(texts), _TEXTS_AT_ONCE):
            some = texts[first:first + _TEXTS_AT_ONCE]
            split = [self._words(t) for t in some]
            if len(self._known) > _CACHED_WORDS:
                self._known = self._marks.copy()
            new: set[str] = set()
            for words in filter(None, split):
                new.update(filterfalse(self._known.__contains__, words[1:]))
            if new:
                self._learn(list(new))
            # Whole texts, and the first words of the others, which no space precedes.
            openings = self._encode_whole([t if w is None else w[0] for t, w in zip(some, split)])
            for opening, words in zip(openings, split):
                yield opening if words is None else opening + b"".join(map(self._known.__getitem__, words[1:]))


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer file's text, kept for later tasks of the same worker."""
    return TextEncoder(definition)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, which tasks then carry with them."""
    with open(path, encoding="utf-8") as file:
        return file.read()

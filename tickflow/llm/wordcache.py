"""Tokenizing by a cache of space-separated parts, since most parts of a corpus repeat."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from tickflow.llm.textarrays import spans

#: A part begins at each space that follows something else than white space.  No split pattern
#: of the byte-level vocabularies joins across that place, so parts are tokenized on their own.
_UNSAFE = re.compile(r"\s ")
#: Parts and characters kept; when there are more of either, the cache starts anew.
CACHE_PARTS, CACHE_CHARACTERS = 1 << 19, 1 << 24


class _Numbered(dict):
    """Numbers keys in the order in which they are met; ``new`` gathers those that nobody has taken yet."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


class CachedEncoder:
    """Encodes texts with ``encode``, which turns a list of strings into a list of id lists."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode_strings = encode
        self._clear()

    def _clear(self) -> None:
        self.parts, self.characters = _Numbered(), 0
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start."""
        if len(self.parts) > CACHE_PARTS or self.characters > CACHE_CHARACTERS:
            self._clear()
        numbered = self.parts.__getitem__
        numbers = []
        for text in texts:
            first, *rest = text.split(" ") if not _UNSAFE.search(text) else (text,)
            numbers.append([numbered((first,)), *map(numbered, rest)])
        new = [k[0] if isinstance(k, tuple) else " " + k for k in self.parts.new]
        self.parts.new.clear()
        self.characters += sum(map(len, new))
        found = self.encode_strings(new)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        self.ids = np.concatenate([self.ids, *(np.asarray(x, np.uint32) for x in found)]) if len(found) else self.ids
        flat = np.fromiter((n for part in numbers for n in part), np.int64)
        sizes = self.starts[flat + 1] - self.starts[flat]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spans(self.starts[flat], sizes)], ends[np.cumsum([0, *map(len, numbers)])]

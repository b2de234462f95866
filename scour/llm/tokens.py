"""Token ids of many texts with a tokenizer file of the ``tokenizers`` library.

Texts repeat most of their words, so each distinct space-separated unit is
tokenized once and looked up afterwards. A unit is a space with what follows it
up to the next space. Both supported kinds of tokenizer (byte-level BPE and BPE
with word ends) never join tokens across the start of such a unit, except where
the space stands inside a longer run of white space; those texts are tokenized
directly.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

SEPARATOR = "<|endoftext|>"
# Distinct units kept per Python worker, at about 250 bytes each.
MAX_UNITS = 1_000_000
# Units tokenized in one text; the library's time per unit grows with longer texts.
JOINED_UNITS = 50
# A space with white space, or an end of the text, on both sides.
LONGER_BLANK = re.compile(r" (?!\S)(?<!\S )")


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all ranges [start, start + length), one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    def __init__(self, path: str, max_units: int = MAX_UNITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.splitting = Tokenizer.from_file(path)
        self.separator = self.splitting.token_to_id(SEPARATOR)
        self.spaces_count = self._direct("a  b").tolist() != self._direct("a b").tolist()
        self.max_units = max_units
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def _direct(self, text: str) -> np.ndarray:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)

    def _add(self, new: list) -> None:
        """Tokenize units seen for the first time. A tuple holds a text's first
        unit, which has no space before it."""
        texts = [u[0] if isinstance(u, tuple) else " " + u for u in new]
        ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(texts), JOINED_UNITS):
            part = texts[i:i + JOINED_UNITS]
            if any(SEPARATOR in t for t in part):
                each = [self._direct(t) for t in part]
                ids += each
                lengths.append(np.array([len(x) for x in each]))
                continue
            found = np.array(self.splitting.encode_batch_fast([SEPARATOR.join(part)], add_special_tokens=False)[0].ids,
                             np.uint32)
            cuts = np.flatnonzero(found == self.separator)
            ids.append(np.delete(found, cuts))
            lengths.append(np.diff(cuts, prepend=-1, append=len(found)) - 1)
        lengths = np.concatenate(lengths)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens."""
        if len(self.numbers) > self.max_units:
            self._clear()
        known, units = len(self.numbers), []
        for text in texts:
            first, *rest = text.split(" ")
            units.append(np.fromiter(map(self.numbers.__getitem__, [(first,), *rest]), np.int64, len(rest) + 1))
        if len(self.numbers) > known:
            self._add(list(islice(self.numbers, known, None)))
        out = []
        for text, u in zip(texts, units, strict=True):
            if self.spaces_count and LONGER_BLANK.search(text):
                out.append(self._direct(text))
            else:
                out.append(self.ids[ranges(self.starts[u], self.lengths[u])])
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker, which keeps it from task to task."""
    return TextEncoder(path)


def release_encoders() -> None:
    """Free the encoders of this Python worker. Spark gives idle workers to later steps, so a step
    that needs much memory itself calls this before it starts."""
    encoder.cache_clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts, max_chars: int = 2_000_000):
    """Cut a sequence of texts into runs (start, end) of at most ``max_chars``
    characters, or of one longer text, so that work arrays stay small."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)

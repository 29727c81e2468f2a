"""Token ids of many texts with a public tokenizer file, encoding each distinct word of a batch once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "'<")
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_AT_ONCE = 4_000_000  # bytes of text; encoding takes many times as much memory
# Byte-level vocabularies show a byte as its own character if that is visible, and else as the next one from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that begin at ``starts`` and have ``sizes`` items, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return pool[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class TextEncoder:
    """``Tokenizer.encode(text, add_special_tokens=False)`` for arrays of texts.

    A vocabulary with word ends never merges across a space or between letters and marks, so the distinct words of
    a batch are encoded once and their ids put together. Any other vocabulary encodes whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 2**16 else "<u4")
        self.by_word = getattr(self.tokenizer.model, "end_of_word_suffix", None) is not None

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(i) for i in ids], np.int64)
        return np.fromiter((i for some in ids for i in some), self.dtype, sizes.sum()), sizes

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for lower-case words of ``_LETTERS``: each is one unit, so the model alone suffices."""
        ids, sizes = [], []
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            found = tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS))
            ids += [token.id for token in found]
            sizes.append(len(found))
        return np.array(ids, self.dtype), np.array(sizes, np.int64)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bare = pc.utf8_rtrim(words, characters=_MARKS)
        plain = pc.match_substring_regex(bare, f"^[{_LETTERS}]+$")
        small = pc.utf8_lower(bare.filter(plain)).dictionary_encode()
        marks = pa.array([w[len(b):] for w, b in zip(_strings(words.filter(plain)), _strings(bare.filter(plain)))],
                         pa.string()).dictionary_encode()
        known = [self._letters(_strings(small.dictionary)), self._whole(_strings(marks.dictionary)),
                 self._whole(_strings(words.filter(pc.invert(plain))))]
        pool, sizes = (np.concatenate(k) for k in zip(*known))
        starts = np.cumsum(sizes) - sizes
        plain = plain.to_numpy(zero_copy_only=False)
        first, second = np.zeros(len(words), np.int64), np.full(len(words), -1)
        first[plain] = small.indices.to_numpy()
        second[plain] = marks.indices.to_numpy() + len(small.dictionary)
        first[~plain] = np.arange((~plain).sum()) + len(small.dictionary) + len(marks.dictionary)
        both = np.stack([first, second], 1).ravel()
        lengths = np.where(both >= 0, sizes[both], 0)
        return _gather(pool, starts[both], lengths), lengths.reshape(-1, 2).sum(1)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order. ``texts`` holds no nulls."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _AT_ONCE, "right")))
            some, at = texts.slice(at, stop - at), stop
            if not self.by_word:
                ids, sizes = self._whole(some.to_pylist())
                yield from np.split(ids, np.cumsum(sizes)[:-1])
                continue
            split = pc.split_pattern(pc.replace_substring(some, "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            pool, sizes = self._distinct(words.dictionary)
            used = words.indices.to_numpy()
            ids = _gather(pool, (np.cumsum(sizes) - sizes)[used], sizes[used])
            upto = np.concatenate([[0], np.cumsum(sizes[used])])
            yield from np.split(ids, upto[np.cumsum(pc.list_value_length(split).to_numpy())[:-1]])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return TextEncoder(path)

"""Vectorised 64-bit fingerprints of byte strings and of word sequences, the same in every process."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
AT_ONCE = 4_000_000  # bytes of text
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_BYTE_CODES = np.frombuffer(
    b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), "<u8")


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-sensitive mix of two equally long arrays of fingerprints."""
    mixed = left * _ODD
    mixed += right
    mixed ^= mixed >> _HALF
    mixed *= _ODD_2
    mixed ^= mixed >> _HALF
    return mixed


def widen(codes: np.ndarray, have: int, want: int) -> np.ndarray:
    """Fingerprints of runs of ``want`` items from those of runs of ``have`` items.

    The identifier at an offset is refined by the identifier found further along, so each step at most
    doubles the length (``have < want <= 2 * have``) and reuses every identifier of the step before.
    """
    shift = want - have
    return combine(codes[:-shift], codes[shift:])


def byte_runs(data: bytes, length: int) -> np.ndarray:
    """The fingerprint of every ``length``-byte string of ``data``, by doubling."""
    codes = _BYTE_CODES[np.frombuffer(data, np.uint8)]
    have = 1
    while have < length:
        want = min(2 * have, length)
        if len(codes) <= want - have:
            return codes[:0]
        codes = widen(codes, have, want)
        have = want
    return codes


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of each text, A to Z lower-cased, as fingerprints: for some texts at a time, the distinct
    fingerprints, the index among these of every word in order, and each text's number of words."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, "right")))
        some, at = pc.ascii_lower(texts.slice(at, stop - at)), stop
        for blank in "\t\n\v\f\r":
            some = pc.replace_substring(some, blank, " ")
        split = pc.split_pattern(some, " ")
        words = split.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        upto = np.concatenate([[0], np.cumsum(filled)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        words = words.filter(pa.array(filled)).dictionary_encode()
        codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        yield codes, words.indices.to_numpy(), np.diff(upto, prepend=0)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct fingerprints of each text's ``width``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    for codes, at, sizes in text_words(texts):
        for words in np.split(codes[at], np.cumsum(sizes)[:-1]):
            have, wanted = 1, min(width, len(words))
            while have < wanted:
                want = min(2 * have, wanted)
                words, have = widen(words, have, want), want
            yield np.unique(words)

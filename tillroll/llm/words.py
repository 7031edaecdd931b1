"""Splitting text into words, the same way in every operator of the package.

Only ASCII letters are lower-cased and only ASCII characters separate words,
so a word may hold letters of any script. Words are UTF-8 byte strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_LOWER = bytes(range(256)).lower()
_ALPHANUMERIC = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in _LOWER)
_IN_WORD = np.array([not bytes([c]).isspace() for c in range(256)])


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.encode().translate(_LOWER).split() if text else []


def number_spaced_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct ``spaced_words`` of encoded texts, the number of each word in turn, and how many words each text has."""
    data = np.frombuffer(b" ".join(texts).translate(_LOWER), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return words.dictionary, words.indices.to_numpy(), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of all non-ASCII characters."""
    return text.encode().translate(_ALPHANUMERIC).split() if text else []


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit affects all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sort_order(codes: np.ndarray) -> np.ndarray:
    """The order that sorts unsigned 64-bit codes, equal ones by place.

    Numbers are sorted much faster than places by number, so each place takes
    the last bits of its code. These bits rarely decide; if they do, places
    are sorted after all.
    """
    bits = np.uint64(len(codes).bit_length())
    packed = np.sort(codes >> bits << bits | np.arange(len(codes), dtype=np.uint64))
    order = (packed & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    found = codes[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(codes, kind="stable")

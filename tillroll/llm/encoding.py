"""Fast exact encoding of whole texts with a public subword vocabulary.

White space only separates words for the vocabularies used here, so a text's
ids are its words' ids in a row. Each process remembers the ids of the words
it has met, and the tokenizer's model only runs on new ones.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept in memory by a process before it starts afresh.
REMEMBERED_WORDS = 800_000

#: Letters of the words handled here without the tokenizer's own text processing: they have one normal form and one lower case.
_LETTERS = "a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
_SIMPLE = re.compile(f"[!-~\u00d7\u00f7{_LETTERS}]+")

#: The vocabulary's own split of a lower-case word: English endings, letters, single digits, other signs.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Maps a UTF-8 word to its ids as little-endian unsigned 32-bit integers.

    It works for vocabularies of lower-case words with the split above; a
    tokenizer of another kind is refused.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}
        trial = "It's 42 \u00c9l\u00e9ments, HERE!? no\u00ebl"
        if self.encode(trial).tolist() != self.tokenizer.encode(trial, add_special_tokens=False).ids:
            raise ValueError("this tokenizer does not encode texts word by word")

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            ids = struct.pack(f"<{len(tokens := self.model.tokenize(spelled))}I", *[t.id for t in tokens])
            self.pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _SIMPLE.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self._piece, _PIECES.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for null."""
        if not text:
            return np.empty(0, "<u4")
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())), "<u4")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder for a tokenizer definition (JSON text)."""
    return WordEncoder(definition)

"""Token ids of whole texts by a word-level BPE tokenizer.

Such a tokenizer never looks across blanks, nor across the border between ASCII letters
and ASCII punctuation. So each distinct piece between such borders is encoded once and
its ids are looked up from then on.
"""

from __future__ import annotations

from tokenizers import Tokenizer

import numpy as np

from quoteflow.llm.symbols import BLANKS, Texts

KNOWN_PIECES = 300_000
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = 2


class WordTokens:
    """Encodes texts with the tokenizer in a file; one for each task."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _plain(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode letter-only pieces in one call: the ids of each end with a word-end token."""
        words = [p for p in pieces if p.decode().isalpha()]
        if words:
            ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                cut = [0, *ends.tolist()]
                self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(words, cut, cut[1:]))
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = self._plain(piece)

    def encode(self, rows: Texts) -> list[bytes]:
        """The ids of each row as little-endian 32-bit numbers."""
        whole = rows.data.tobytes()
        bounds = rows.bounds
        if any(token in whole for token in self.special):
            return [self._plain(whole[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        kind = _KIND[rows.data]
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        spaced = np.insert(rows.data, cut, BLANKS[0]).tobytes().lower()
        bounds = (bounds + np.searchsorted(cut, bounds, "left")).tolist()
        texts = [spaced[a:b].split() for a, b in zip(bounds, bounds[1:])]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = {piece for text in texts for piece in text} - self.known.keys()
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]
